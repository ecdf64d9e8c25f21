"""Expressions for prices and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    reflect,
    replace,
    trim,
    when,
)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding half away from zero; null becomes 0."""
    return coalesce(F.round(price * 100).cast("bigint"), lit(0))


def composite_key(*column_names: str) -> Column:
    """Concatenate string columns into a collision-free composite key.

    Delimiters within values are escaped, and nulls use a sentinel that no escaped value can match.
    """

    def escape_column(name: str) -> Column:
        escaped = replace(col(name), lit("\\"), lit("\\\\"))
        return coalesce(replace(escaped, lit("|"), lit("\\|")), lit("\\N"))

    return concat_ws("|", *map(escape_column, column_names))


def normalize_label(label: Column) -> Column:
    """Trim, lowercase and NFC-normalize a label; an empty result becomes null.

    Spark has no Unicode normalization function, so this calls the ICU library bundled for
    collations. The call uses reflection, so apply it after aggregating rather than to every event.
    """
    lowercased = lower(trim(label))
    normalizer = lit("com.ibm.icu.text.Normalizer")
    normalized = reflect(normalizer, lit("compose"), lowercased, lit(False))
    return when(lowercased != "", normalized)
