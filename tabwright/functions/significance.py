"""The two-proportion z-test as column expressions, so any number of tests run in one query."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

# Above this z-score the tail probability is below 2e-15. Up to it, SERIES_TERMS terms are enough
# for double precision.
MAX_Z_SCORE = 8.0
SERIES_TERMS = 120


def pooled_z_score(x_a: Column, n_a: Column, x_b: Column, n_b: Column) -> Column:
    """Compute the z-score for ``x_a`` successes in ``n_a`` trials versus ``x_b`` in ``n_b``.

    Returns null if either group is empty or all trials have the same outcome.
    """
    pooled = try_divide(x_a + x_b, n_a + n_b)
    variance = (
        pooled * (1 - pooled) * (try_divide(lit(1), n_a) + try_divide(lit(1), n_b))
    )
    return try_divide(try_divide(x_a, n_a) - try_divide(x_b, n_b), sqrt(variance))


def two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution.

    Spark has no error function, so this sums the series from Marsaglia, "Evaluating the Normal
    Distribution" (2004): Phi(x) = 1/2 + phi(x) * (x + x^3/3 + x^5/(3*5) + ...).
    """
    x = F.abs(z)
    series = aggregate(
        sequence(lit(SERIES_TERMS), lit(1)),
        lit(1.0),
        lambda acc, k: 1 + acc * x * x / (2 * k + 1),
    )
    central_prob = x * series * exp(-x * x / 2) * math.sqrt(2 / math.pi)
    return when(x > MAX_Z_SCORE, 0.0).when(
        x <= MAX_Z_SCORE, greatest(1 - central_prob, lit(0.0))
    )
