"""Store a corpus on disk as a single sequence of token ids with random access.

A token store contains ``shards`` and a Parquet ``manifest`` with each shard's sequence offset.
Each shard consists of eight magic bytes; the document count, document ids and token counts as
little-endian 64-bit integers; and the tokens as directly addressable codes (DACs).
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from tillflow.llm import addressable_codes
from tillflow.llm.files import creating, open_input_file, read_at
from tillflow.llm.ragged import Ragged
from tillflow.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    iter_rows,
    materialize,
)
from tillflow.llm.tokenizer import broadcast_tokenizer
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition
from tillflow.operators.running import running_totals
from tillflow.storage.folder import Folder

SHARD_TOKENS = 1 << 21

_MAGIC = b"TOKDAC01"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered by
    text; rows with null ids are dropped. A shard is closed after the batch that brings it to at
    least ``shard_tokens``. The output directory must not exist and is published only when complete.
    The manifest lists only shards from successful tasks, so failed attempts add no data.
    """
    spark = docs.sparkSession
    valid_df = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with Folder(spark, path).appearing() as staging_dir:
        shards_uri = (staging_dir / "shards").create().uri
        tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
        write_partition = partial(
            _write_shards, shards_uri, tokenizer_bc, end_id, shard_tokens
        )
        shards_df = materialize(
            map_partitions(
                sorted_df, write_partition, "shard string, n_docs long, n_tokens long"
            )
        )
        offsets_df = running_totals(shards_df, ["shard"], sums=["n_tokens"])
        manifest = offsets_df.select(
            *shards_df.columns, col("n_tokens_before").alias("start")
        )
        manifest.write.parquet((staging_dir / "manifest").path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    shards_uri, manifest = _open_token_store(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in iter_rows(batches):
            with open_input_file(f"{shards_uri}/{shard['shard']}") as file:
                doc_metadata = read_at(file, 16, 16 * shard["n_docs"])
                doc_ids, lengths = np.frombuffer(doc_metadata, "<i8").reshape(2, -1)
                ids = Ragged.of_lengths(
                    _open_shard_codes(file).decode().astype("<u4", copy=False), lengths
                )
            starts = shard["start"] + ids.offsets[:-1]
            yield {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids.to_binary(),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(hash_repartition(manifest), read_shards, schema)


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each in-range ``position`` without decoding whole blocks."""
    shards_uri, manifest = _open_token_store(positions.sparkSession, path)
    end = col("start") + col("n_tokens")
    range_bins = sequence(shiftright("start", 20), shiftright(end - 1, 20))
    requested_df = positions.select(col("position").cast("long"))
    joined_df = lookup_join(
        requested_df.withColumn("stretch", shiftright("position", 20)),
        manifest.withColumn("stretch", explode(range_bins)),
        ["stretch"],
    ).where(col("position").between(col("start"), end - 1))

    def read_tokens(batch: pa.RecordBatch) -> Columns:
        token_ids = []
        for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
            with open_input_file(f"{shards_uri}/{shard}", buffer_bytes=128) as file:
                codes = _open_shard_codes(file)
                token_ids += [codes[row["position"] - row["start"]] for row in rows]
        return {"position": batch["position"], "token_id": token_ids}

    sorted_df = joined_df.select("shard", "start", "position").sortWithinPartitions(
        "shard"
    )
    return map_batches(sorted_df, read_tokens, "position long, token_id long")


def _open_token_store(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    folder = Folder(spark, path)
    return (folder / "shards").uri, spark.read.parquet((folder / "manifest").path)


def _open_shard_codes(file: BinaryIO) -> addressable_codes.AddressableCodes:
    header = read_at(file, 0, 16)
    if not header.startswith(_MAGIC):
        raise ValueError("this is not a token shard")
    return addressable_codes.AddressableCodes(
        file, 16 + 16 * int.from_bytes(header[8:], "little")
    )


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition as shards whose names sort in data order and are unique per attempt."""

    def iter_shards() -> Iterator[tuple[list[np.ndarray], list[Ragged]]]:
        doc_ids, token_batches = [], []
        for batch in batches:
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            token_batches.append(
                tokenizer.value.encode(batch["text"]).ending_with(end_id)
            )
            if (
                sum(len(token_batch.values) for token_batch in token_batches)
                >= shard_tokens
            ):
                yield doc_ids, token_batches
                doc_ids, token_batches = [], []
        if doc_ids:
            yield doc_ids, token_batches

    for shard_index, (doc_ids, token_batches) in enumerate(iter_shards()):
        tokens = Ragged.stacked(token_batches)
        shard_name = f"{TaskContext.get().partitionId():08d}-{shard_index:08d}-{uuid.uuid4().hex}.dac"
        with creating(folder, shard_name) as file:
            doc_metadata = np.concatenate(
                [[len(tokens)], *doc_ids, tokens.lengths], dtype="<i8"
            )
            file.write(
                _MAGIC
                + doc_metadata.tobytes()
                + addressable_codes.encode(tokens.values)
            )
        yield {
            "shard": [shard_name],
            "n_docs": [len(tokens)],
            "n_tokens": [len(tokens.values)],
        }
