"""Queries that run each operator with its standard parameters on a full table in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from tillflow.llm import (
    jaccard,
    lattice,
    maxent,
    packing,
    quality,
    secrets,
    token_files,
    warc,
)
from tillflow.llm.multi_index import find_nearest_neighbours
from tillflow.llm.piece_model import PieceModel
from tillflow.llm.tokenizer import tokenizer_path
from tillflow.sources.tables import read_table
from tillflow.storage.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate group (Jaccard >= 0.8)."""
    return jaccard.find_duplicate_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdict, using label-certified per-language thresholds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
        "stratum",
        "false_rejection_bound",
    )


def archived_pages(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    path = path or f"{scratch_path(spark)}/archives"
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.read_warc(spark, path).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "url",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(col("vec_id") % 100 == 0))


def stored_token_ids(
    spark: SparkSession, data_dir: str, path: str = "", tokenizer_dir: str = ""
) -> DataFrame:
    """Write token ids, read them back and return each document's offset, length and checksum."""
    path = path or f"{scratch_path(spark)}/tokens"
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, EOS_TOKEN_ID
    )
    tokens_df = token_files.read_documents(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 tokens."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return packing.pack(
        packing.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = maxent.train(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def encode_sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    digest = xxhash64(coalesce("text", lit("")))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("digest")
    )
    encoded_df = lattice.encode(docs, model).withColumn("piece_ids", col("ids"))
    return lattice.decode(encoded_df, model).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_tokens"),
        "piece_ids",
        (digest == col("digest")).alias("round_trip"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base-rule counts and a digest.

    Base-rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    whole_match_rules = [replace(rule, whole_match=True) for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secrets.find_secrets(
        docs, [*whole_match_rules, *secrets.FORMAT_RULES]
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
