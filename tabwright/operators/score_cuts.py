"""Choose a local outlier factor score threshold by visual inspection, fixed rank or elbow."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, log, posexplode, sort_array

from tabwright.functions.columns import column
from tabwright.operators.density import OUTLIER_THRESHOLD
from tabwright.operators.ranking import with_rank
from tabwright.session import checkpoint

# Relative tolerance within which scores are treated as equal.
SCORE_TOLERANCE = 1e-9


def rank_lowest_scores(scores_df: DataFrame, max_rank: int = 50) -> DataFrame:
    """Return the lowest scores in ascending order with a zero-based ``rank``."""
    lowest_df = scores_df.orderBy("score").limit(max_rank + 1)
    curve_df = lowest_df.agg(sort_array(collect_list("score")).alias("curve"))
    return curve_df.select(posexplode("curve").alias("rank", "score"))


def filter_below_rank(scores_df: DataFrame, rank: int) -> DataFrame:
    """Return the rows scoring below ``threshold``, the score at a small zero-based ``rank``.

    Scores within ``SCORE_TOLERANCE`` of the threshold count as ties and are excluded.
    """
    lowest_df = checkpoint(scores_df.orderBy("score").limit(rank + 1))
    count, threshold = lowest_df.agg(F.count("*"), F.max("score")).first()
    threshold = lit(threshold if count > rank else None).cast("double")
    is_below_threshold = col("score") < threshold * (1 + SCORE_TOLERANCE)
    return lowest_df.filter(is_below_threshold).withColumn("threshold", threshold)


def filter_below_elbow(scores_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows below the elbow of the sorted outlier scores, with ``rank`` and ``cut_score``.

    Scores span many orders of magnitude, so the curve uses a log scale. It runs from the lowest
    score to the outlier threshold, and the elbow is the point farthest from the chord between
    those endpoints (Satopaa et al., "Finding a Kneedle in a Haystack", 2011). If the curve has no
    elbow, the outlier threshold is used as the cutoff.
    """
    outliers_df = scores_df.filter(col("score") < OUTLIER_THRESHOLD).select(
        column(id_column), "score"
    )
    ranked_df = with_rank(outliers_df, ["score", column(id_column)], "rank")
    count, min_score = ranked_df.agg(F.count("*"), F.min("score")).first()
    cutoff = OUTLIER_THRESHOLD
    if count:
        scaled_log_score = log(col("score") / OUTLIER_THRESHOLD) / math.log(
            min_score / OUTLIER_THRESHOLD
        )
        chord_distance = 1 - col("rank") / count - scaled_log_score
        elbow_rows = (
            ranked_df.filter(chord_distance > SCORE_TOLERANCE)
            .orderBy(chord_distance.desc(), "rank")
            .take(1)
        )
        cutoff = elbow_rows[0].score if elbow_rows else cutoff
    return ranked_df.filter(col("score") < cutoff).withColumn("cut_score", lit(cutoff))
