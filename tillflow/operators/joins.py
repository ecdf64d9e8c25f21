"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from tillflow.operators.rows import hash_repartition

ROWS_PER_SALT = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a lookup table using null-safe equality on the join keys.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions. Splitting requires that both sides come directly from a
    shuffle and that nothing else relies on the join's partitioning, which rules out a plain join
    next to an aggregation on the same keys. Null-safe keys hash differently, so this join always
    gets its own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_col: str,
    stripe_size: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many join, salting hot keys to spread their output across tasks.

    On both sides, ``size_col`` must hold the row count of the key. Each key's left rows are hashed
    into salt buckets of about ``stripe_size`` rows and its right rows are replicated to every
    bucket, so small keys are not replicated at all.
    """
    num_salts = ceil(col(size_col) / stripe_size)
    join_keys = [*keys, "_stripe"]
    salted = left.withColumn("_stripe", pmod(xxhash64(*left.columns), num_salts))
    replicated = right.withColumn(
        "_stripe", explode(sequence(lit(0), num_salts - 1))
    ).drop(size_col)
    return (
        hash_repartition(salted, *join_keys)
        .join(hash_repartition(replicated, *join_keys), join_keys)
        .drop("_stripe")
    )
