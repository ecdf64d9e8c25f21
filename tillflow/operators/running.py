"""Running totals and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize

MEDIAN = Fraction(1, 2)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over the preceding rows of each row's group. ``order_by`` must be a total order.

    Adds ``NAME_before`` (0 in the first row) and ``NAME_total`` for each column in ``sums``, and
    ``NAME_before`` (null in the first row) for each column in ``maxima``.

    Rows are range-partitioned evenly, regardless of group boundaries, and each partition is scanned
    independently. Only groups that span partitions need carry-over values. These take at most two
    rows per partition, which bounds the size of the broadcast.
    """
    # Range boundaries are sampled, so materialize to keep them stable across the two reads.
    partitioned = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*per, "_range"]
    aggs = {name: F.sum(name) for name in sums} | {name: F.max(name) for name in maxima}

    group_window = Window.partitionBy(*per)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy(*range_keys)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(
            *range_keys,
            *(
                agg.over(preceding_ranges).alias(f"_carried_{name}")
                for name, agg in aggs.items()
            ),
            *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in sums),
            count("*").over(group_window).alias("_ranges"),
        )
        .where(col("_ranges") > 1)
    )

    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_range = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name in sums:
        local_sum = zeroifnull(F.sum(name).over(preceding_rows))
        new_cols[f"{name}_before"] = local_sum + zeroifnull(f"_carried_{name}")
        new_cols[f"{name}_total"] = coalesce(
            f"_total_{name}", F.sum(name).over(full_range)
        )
    for name in maxima:
        new_cols[f"{name}_before"] = greatest(
            F.max(name).over(preceding_rows), f"_carried_{name}"
        )
    joined = lookup_join(partitioned, broadcast(carryover), range_keys, "left")
    return joined.withColumns(new_cols).select(*df.columns, *new_cols)


def value_ranks(
    df: DataFrame, value_col: str, per: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, ranked in ascending order with nulls first.

    ``n`` counts rows with that value, ``n_before`` rows with a lower one and ``n_total`` all rows.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    return running_totals(
        df.groupBy(*per, value_col).agg(frequency.alias("n")),
        [value_col],
        per,
        sums=["n"],
    )


def quantile_of_ranks(value_col: str, quantile: Fraction) -> Column:
    """Aggregate ``value_ranks`` to the lowest value whose cumulative share reaches ``quantile``."""
    cumulative_count = col("n_before") + col("n")
    reaches_quantile = (
        cumulative_count * quantile.denominator >= col("n_total") * quantile.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    per: Sequence[str],
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute the named quantiles per group, ignoring nulls. The median is the lower median."""
    ranks = value_ranks(df.where(col(value_col).isNotNull()), value_col, per, weight)
    return ranks.groupBy(*per).agg(
        *(
            quantile_of_ranks(value_col, quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
