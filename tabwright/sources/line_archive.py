"""CSV files archived as a table with one row per line: ``file_id``, ``line_no``, ``line_text``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, pmod, when

from tabwright.operators.lookup import join_lookup
from tabwright.session import SMALL_INPUT_BYTES, checkpoint, parallelism
from tabwright.sources.tables import create_small_df

PARTITION_BYTES = 128 << 20
# Lines are assigned to partitions in chunks of this size, so adjacent lines mostly stay together.
LINES_PER_RUN = 256
MAX_HEADERS = 1000


def write_files(
    lines: DataFrame, folder: str, part_bytes: int = PARTITION_BYTES
) -> None:
    """Write the lines to a flat directory of CSV files with headers, each up to about ``part_bytes``.

    Source files with the same header share output partitions, which avoids both oversized and
    small files.
    """
    spark = lines.sparkSession
    file_stats = lines.groupBy("file_id").agg(
        expr("max(IF(line_no = 1, line_text, '')) AS header"),
        expr("sum(octet_length(line_text) + 1) AS bytes"),
    )
    bytes_by_header = sorted(
        file_stats.groupBy("header").agg(F.sum("bytes")).take(MAX_HEADERS + 1)
    )
    if len(bytes_by_header) > MAX_HEADERS:
        raise ValueError(f"The files have more than {MAX_HEADERS} different headers")

    headers = []
    partition_expr = lit(None).cast("int")
    chunk_hash = expr(f"xxhash64(file_id, line_no DIV {LINES_PER_RUN})")
    for header, size in bytes_by_header:
        num_partitions = max(
            math.ceil(size / part_bytes),
            min(parallelism(spark), size // SMALL_INPUT_BYTES),
        )
        partition_id = (len(headers) + pmod(chunk_hash, lit(num_partitions))).cast(
            "int"
        )
        partition_expr = (
            when(col("header") == header, partition_id).otherwise(partition_expr)
            if headers
            else partition_id
        )
        headers += [header] * num_partitions
    if len(bytes_by_header) > 1:
        lines = join_lookup(
            lines, checkpoint(file_stats), ["file_id"], spread_by="line_no"
        )
    header_df = create_small_df(spark, enumerate(headers), "part int, line_text string")
    (
        lines.filter("line_no > 1")
        .select(partition_expr.alias("part"), "file_id", "line_no", "line_text")
        .unionByName(header_df, allowMissingColumns=True)
        .repartitionById(max(len(headers), 1), "part")
        .sortWithinPartitions(asc_nulls_first("file_id"), "line_no")
        .select("line_text")
        .write.option("maxRecordsPerFile", 0)
        .text(folder)
    )
