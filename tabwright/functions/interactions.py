"""Indicator and interaction features. Inputs must use null, not NaN, for missing values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, when


def presence_flag(value: Column) -> Column:
    """Return 1 for non-null values and 0 otherwise."""
    return value.isNotNull().cast("int")


def zero_flag(count: Column) -> Column:
    """Return ``YES`` for a zero count, ``NO`` for a positive count and null otherwise."""
    return when(count == 0, "YES").when(count > 0, "NO")


def age_band(age: Column, young_up_to: float = 21, senior_from: float = 50) -> Column:
    """Bucket age as ``young``, ``mature`` or ``senior``. Boundary ages fall in the outer bands."""
    return (
        when(age <= young_up_to, "young")
        .when(age < senior_from, "mature")
        .when(age >= senior_from, "senior")
    )


def cross_features(band: Column, category: Column, levels: Sequence[str]) -> Column:
    """Concatenate band and category, or return null if the category is not in ``levels``."""
    return when(category.isin(*levels), concat(band, category))
