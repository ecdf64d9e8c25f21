"""A sharded weight table of any size, where each task handles only the rows it accesses.

The table is sharded by row range. Small tables are also broadcast. For larger tables, each block
of texts requests its rows from the shards and receives them through a shuffle. Both paths return
the same weights. Stored and shuffled weights are losslessly compressed. The table is bucketed by
shard, and requests and gradients are routed to those buckets, so the table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillflow.llm.byte_planes import compress_records, decompress_records
from tillflow.llm.class_softmax import FAN_OUT
from tillflow.llm.tasks import (
    Columns,
    Row,
    batch_rows,
    map_partitions,
    iter_rows,
    materialize,
    materialize_bucketed,
)
from tillflow.operators.rows import hash_repartition
from tillflow.session import settings
from tillflow.storage.folder import Folder, generate_run_scoped_name
from tillflow.storage.scratch import scratch_folder, scratch_path

BROADCAST_ROWS = 1 << 20
BLOCK_BYTES = 1 << 20

CHUNK_SCHEMA = "shard long, data binary"

_SHARDS = 256
_FEWEST_SHARD_ROWS = 1 << 17
_MAX_SHARD_ROWS = 1 << 20

# A delta-encoded row index, the row's visit count, and its weights or mean gradient.
_RECORD_DTYPE = np.dtype(
    [("gap", np.int32), ("visits", np.float32), ("values", np.int16, FAN_OUT)]
)
_REQUEST_DTYPE = np.dtype([("gap", np.int32)])
_RESPONSE_DTYPE = np.dtype([("values", np.int16, FAN_OUT)])
_GRADIENT_SCALE = np.iinfo(np.int16).max
_RECORDS_PER_CHUNK = 1024
_MESSAGE_SCHEMA = f"{CHUNK_SCHEMA}, block long"

# Messages can be megabytes each, and by default a window buffers 4,096 rows before it can spill.
_WINDOW_SPILL_CONF = {"spark.sql.windowExec.buffer.in.memory.threshold": "4"}


@dataclass(frozen=True)
class ShardedWeights:
    """A ``size`` by ``FAN_OUT`` weight table. Rows missing from ``pieces`` are zero."""

    size: int
    pieces: DataFrame | None = None
    whole: Broadcast | None = None
    _folder: Folder | None = None

    @property
    def shard_rows(self) -> int:
        """Rows per shard. Scales with the table because longer messages compress better."""
        return min(max(self.size // _SHARDS, _FEWEST_SHARD_ROWS), _MAX_SHARD_ROWS)

    @property
    def _is_at_hand(self) -> bool:
        return self.pieces is None or self.whole is not None

    @contextmanager
    def map_blocks(
        self,
        docs: DataFrame,
        get_row_indices: Callable[[pa.RecordBatch], np.ndarray],
        process_block: Callable[
            [pa.RecordBatch, Callable[[np.ndarray], np.ndarray]], Iterable[Columns]
        ],
        schema: str,
        num_passes: int = 1,
    ) -> Iterator[DataFrame]:
        """Call ``process_block`` with each block of ``docs`` and a weight lookup for that block.

        ``get_row_indices`` must return the weight rows the block will access, as distinct indices
        in ascending order. Requests are spread over ``num_passes`` passes, with only one pass's
        responses on disk at a time. A result with ``CHUNK_SCHEMA`` is bucketed like the table. The
        result is only valid inside the ``with`` block.
        """
        broadcast_weights = self.whole
        shard_rows = self.shard_rows

        def lookup_local_weights(indices: np.ndarray) -> np.ndarray:
            return (
                _zero_weights(len(indices))
                if broadcast_weights is None
                else broadcast_weights.value.take(indices, axis=0)
            )

        def process_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in _split_into_blocks(batches):
                yield from process_block(block, lookup_local_weights)

        def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block_index, block in enumerate(_split_into_blocks(batches)):
                yield {**_serialize_block(block), "turn": [block_index]}

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
            for block in iter_rows(batches):
                indices = get_row_indices(_deserialize_block(block["data"]))
                for chunk in _split_by_shard(
                    shard_rows, indices, np.empty(len(indices), _REQUEST_DTYPE)
                ):
                    yield chunk | {"block": block["block"]}

        def process_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, messages in groupby(iter_rows(batches), itemgetter("block")):
                block = _deserialize_block(next(messages)["data"])
                responses = (
                    decompress_records(message["data"], _RESPONSE_DTYPE)
                    for message in messages
                )
                weights = np.concatenate([response["values"] for response in responses])
                yield from process_block(block, lambda _, weights=weights: weights)

        def process_pass(blocks: DataFrame) -> DataFrame:
            repartitioned = hash_repartition(blocks, "block")
            serve_requests = partial(_serve_weight_requests, shard_rows)
            requests = map_partitions(
                repartitioned,
                lambda batches: batch_rows(build_requests(batches)),
                _MESSAGE_SCHEMA,
            )
            colocated = _colocate_by_shard(
                self.pieces, hash_repartition(requests, "shard"), "block"
            )
            responses = map_partitions(colocated, serve_requests, _MESSAGE_SCHEMA)
            return map_partitions(
                _colocate_by_block(blocks, responses), process_responses, schema
            )

        if self._is_at_hand:
            yield map_partitions(docs, process_locally, schema)
            return
        pass_index = (col("turn") + spark_partition_id()) % num_passes
        blocks = map_partitions(docs, serialize_blocks, "data binary, turn long")
        blocks = blocks.withColumns(
            {"block": monotonically_increasing_id(), "turn": pass_index}
        )
        spark = docs.sparkSession
        with scratch_folder(spark) as folder, settings(spark, _WINDOW_SPILL_CONF):
            blocks = materialize(blocks, (folder / "blocks").path)
            results = [
                process_pass(blocks.where(col("turn") == i).drop("turn"))
                for i in range(num_passes)
            ]
            if schema == CHUNK_SCHEMA:
                repartitioned = [
                    hash_repartition(result, "shard") for result in results
                ]
                results = [
                    materialize_bucketed(
                        repartitioned, "shard", (folder / "pieces").path
                    )
                ]
            elif num_passes > 1:
                results = [
                    materialize(result, (folder / str(i)).path)
                    for i, result in enumerate(results)
                ]
            yield reduce(DataFrame.union, results)

    def updated(
        self, gradients: DataFrame, update_fn: Callable[..., np.ndarray]
    ) -> ShardedWeights:
        """Sum and apply the output of ``encode_gradient_chunks`` per shard, returning a new table.

        ``update_fn`` computes new weights from the old weights, gradients and total visit counts.
        Gradients already bucketed by ``map_blocks`` are read without a shuffle.
        """
        shard_rows = self.shard_rows

        def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
            for shard, chunks in groupby(iter_rows(batches), itemgetter("shard")):
                weights = _zero_weights(shard_rows)
                visits = np.zeros(shard_rows)
                gradient_sums = np.zeros(weights.shape)
                for chunk in chunks:
                    records = decompress_records(chunk["data"], _RECORD_DTYPE)
                    indices = _decode_row_indices(records)
                    chunk_visits = records["visits"].astype(float)
                    visits[indices] += chunk_visits
                    if chunk["is_gradient"]:
                        gradient_sums[indices] = (
                            gradient_sums.take(indices, axis=0)
                            + records["values"] * chunk_visits[:, None]
                        )
                    else:
                        weights[indices] = records["values"]
                visited_indices = np.flatnonzero(visits)
                for start in range(0, len(visited_indices), _RECORDS_PER_CHUNK):
                    indices = visited_indices[start : start + _RECORDS_PER_CHUNK]
                    new_weights = update_fn(
                        weights[indices],
                        gradient_sums[indices] / _GRADIENT_SCALE,
                        visits[indices, None],
                    )
                    yield _encode_chunk(
                        shard, indices, _build_records(visits[indices], new_weights)
                    )

        tagged_gradients = gradients.withColumn("is_gradient", lit(True))
        if self._is_at_hand:
            tagged_gradients = hash_repartition(tagged_gradients, "shard")
        colocated = _colocate_by_shard(self.pieces, tagged_gradients, "is_gradient")
        shards = map_partitions(
            colocated, lambda batches: batch_rows(update_shards(batches)), CHUNK_SCHEMA
        )
        spark = gradients.sparkSession
        folder = (
            Folder(spark, scratch_path(spark, "weights")) / generate_run_scoped_name()
        )
        with settings(spark, _WINDOW_SPILL_CONF):
            chunks = materialize_bucketed([shards], "shard", folder.path)
        if self.size > BROADCAST_ROWS:
            return ShardedWeights(self.size, chunks, None, folder)
        dense_weights = _zero_weights(self.size)
        for chunk in iter_rows(chunks.toArrow().to_batches()):
            records = decompress_records(chunk["data"], _RECORD_DTYPE)
            dense_weights[
                chunk["shard"] * shard_rows + _decode_row_indices(records)
            ] = records["values"]
        return ShardedWeights(
            self.size, chunks, spark.sparkContext.broadcast(dense_weights), folder
        )

    def release(self) -> None:
        """Free the files and broadcast created by ``updated``. The table is unusable afterwards."""
        if self.whole is not None:
            self.whole.destroy()
        if self._folder is not None:
            self._folder.discard()


def encode_gradient_chunks(
    shard_rows: int, indices: np.ndarray, gradient_sums: np.ndarray, visits: np.ndarray
) -> Iterator[Columns]:
    """Encode the gradients for ascending row indices as chunks with ``CHUNK_SCHEMA``.

    Each row's mean gradient is in [-1, 1] and is quantized to 16 bits. Shards therefore sum
    integers, so the result does not depend on arrival order.
    """
    means = gradient_sums * (_GRADIENT_SCALE / visits).astype(np.float32)[:, None]
    np.rint(means, out=means).clip(-_GRADIENT_SCALE, _GRADIENT_SCALE, out=means)
    return batch_rows(
        _split_by_shard(shard_rows, indices, _build_records(visits, means))
    )


def _serve_weight_requests(
    shard_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_responses() -> Iterator[Row]:
        for _, messages in groupby(iter_rows(batches), itemgetter("shard")):
            weights = _zero_weights(shard_rows)
            for message in messages:
                if message["block"] is None:
                    records = decompress_records(message["data"], _RECORD_DTYPE)
                    weights[_decode_row_indices(records)] = records["values"]
                else:
                    indices = _decode_row_indices(
                        decompress_records(message["data"], _REQUEST_DTYPE)
                    )
                    yield message | {
                        "data": compress_records(
                            weights.view(_RESPONSE_DTYPE).take(indices)
                        )
                    }

    return batch_rows(iter_responses())


def _colocate_by_shard(
    stored_chunks: DataFrame | None, messages: DataFrame, order_col: str
) -> DataFrame:
    """Group rows by shard, with stored chunks first and then messages sorted by ``order_col``.

    Unlike a repartition, a window avoids the shuffle if both inputs are co-partitioned by shard.
    """
    combined = (
        messages
        if stored_chunks is None
        else messages.unionByName(stored_chunks, allowMissingColumns=True)
    )
    return combined.withColumn(
        "place", row_number().over(Window.partitionBy("shard").orderBy(order_col))
    )


def _colocate_by_block(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Partition and sort so that each block is followed by its responses in shard order."""
    combined = responses.unionByName(blocks, allowMissingColumns=True)
    return hash_repartition(combined, "block").sortWithinPartitions("block", "shard")


def _split_by_shard(
    shard_rows: int, indices: np.ndarray, records: np.ndarray
) -> Iterator[Row]:
    shards = indices // shard_rows
    for start, end in pairwise([0, *np.flatnonzero(np.diff(shards)) + 1, len(indices)]):
        shard = int(shards[start])
        yield _encode_chunk(
            shard, indices[start:end] - shard * shard_rows, records[start:end]
        )


def _encode_chunk(shard: int, indices: np.ndarray, records: np.ndarray) -> Row:
    """Delta-encode a shard's ascending row indices into ``records`` and compress the records."""
    records["gap"] = indices
    records["gap"][1:] -= indices[:-1]
    return {"shard": shard, "data": compress_records(records)}


def _decode_row_indices(records: np.ndarray) -> np.ndarray:
    return records["gap"].cumsum(dtype=np.intp)


def _build_records(visits: np.ndarray, values: np.ndarray) -> np.ndarray:
    records = np.empty(len(visits), _RECORD_DTYPE)
    records["visits"], records["values"] = visits, values
    return records


def _zero_weights(num_rows: int) -> np.ndarray:
    return np.zeros((num_rows, FAN_OUT), np.int16)


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller blocks, since a text needs weights many times its own size."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > BLOCK_BYTES:
            yield from _split_into_blocks(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]]
            )
        else:
            yield batch


def _serialize_block(block: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as stream:
        stream.write_batch(block)
    return {"data": [sink.getvalue().to_pybytes()]}


def _deserialize_block(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()
