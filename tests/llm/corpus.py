"""Small synthetic corpora and reference implementations for testing the operators."""

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts covering nulls, blanks, irregular whitespace, repetition and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  words ",
    "É é İ ß ΟΔΟΣ 日本語 🙂🙂 e\u0301 \u0301a no\u00a0break\u2028here \x00 \x1c\x85 \ufeffmark",
    "it's 12,345.6 -- they'll\r\nsee <|endoftext|> x<|startoftext|>y",
    "again " * 40,
    "line one\nline one\n\n\n \n \nline two\nline one",
    "x" * 900,
    " ".join(f"w{i % 7919}" for i in range(60_000)),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER_CASE) if lower else text
    )


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words, making repeated n-grams unlikely."""
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
