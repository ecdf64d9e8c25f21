"""Helpers for rolling up pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


def sums(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum ``weight`` over the rows matching ``condition``; other rows contribute 0."""
    return F.sum(when(condition, weight).otherwise(0))


def weighted_mode(value: Column | str, weight: str) -> Column:
    """Return the value of the row with the highest weight, breaking ties by lowest value."""
    return min_by(value, struct(-col(weight), value))
