"""Helpers to create, union and repartition DataFrames, and to repeat and rank rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from tillflow.session import shuffle_partitions

_REPEATS_PER_CHUNK = 10_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def stacked(datasets: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union datasets that share a schema, adding each dataset's name as the first column."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def hash_repartition(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step with high fan-out.

    AQE sizes partitions by their input and would otherwise coalesce these into just a few.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *cols)


def repeat_rows(df: DataFrame, count_col: str, index: str = "copy_no") -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0.

    Large counts are split into chunks first, so the copies are generated across many tasks.
    """
    last_index = col(count_col).cast("bigint") - 1
    chunk_starts = sequence(lit(0).cast("bigint"), last_index, lit(_REPEATS_PER_CHUNK))
    chunks = df.where(last_index >= 0).withColumn("_chunk", explode(chunk_starts))
    indices = sequence(
        "_chunk", least(col("_chunk") + (_REPEATS_PER_CHUNK - 1), last_index)
    )
    return (
        hash_repartition(chunks, *chunks.columns)
        .withColumn(index, explode(indices))
        .drop("_chunk")
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only
    ``n`` rows per task.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
