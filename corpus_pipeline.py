"""Build packed training sequences from raw documents: filter, deduplicate, redact, pack.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized as Parquet for the next stage to read, so losing an executor recomputes only part
of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tillflow.llm import jaccard, packing, quality, secrets
from tillflow.llm.queries import WORD_TOKENIZER
from tillflow.llm.tasks import materialize
from tillflow.llm.tokenizer import tokenizer_path
from tillflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on the labels table."""
    quality_df = quality.evaluate_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(docs, quality_df)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs, jaccard.find_duplicate_groups(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the resulting change in text length."""
    text_length = zeroifnull(length("text"))
    redacted_df = secrets.redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count the tokens in each document and pack them into training sequences."""
    return packing.pack(packing.count_tokens(docs, tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
