"""Synthetic text and reference implementations for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

# Disable partition coalescing and shrink Arrow batches so small inputs exercise distributed paths.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def random_text(seed: int, n_words: int, letters: str = "abcdefghij") -> str:
    """Generate ``n_words`` random space-separated words from ``letters``."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words))
    return " ".join(words)


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_or_rdd(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python operator or an RDD scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow|ExistingRDD", plan))
