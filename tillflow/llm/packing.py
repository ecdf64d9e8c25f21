"""Variable-size bin packing of documents into training sequences."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.llm.tasks import Columns, map_batches, map_groups, materialize
from tillflow.llm.tokenizer import broadcast_tokenizer
from tillflow.operators.rows import repeat_rows

# Training cost per sequence, in tokens: fixed overhead + length + quadratic attention cost.
SEQUENCE_COSTS = {
    size: 256 + size + size**2 / 65536 for size in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = (
    "doc_id long, token_start long, n_tokens long, bin_id long, bin_offset long, "
    "bin_tokens long, capacity long"
)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including one end token. Null text counts as 1."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokenizer_bc.value.count(batch["text"]) + 1,
        }

    return map_batches(
        docs.select("doc_id", "text"), count_batch, "doc_id long, n_tokens long"
    )


def pack(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 16384,
) -> DataFrame:
    """Pack all tokens of the documents, given as ``doc_id`` and ``n_tokens``, into bins.

    The keys of ``costs`` are the allowed capacities. Only documents longer than the largest are
    split. Each output row is a piece: ``n_tokens`` tokens from ``token_start`` of its document,
    placed at ``bin_offset`` in bin ``bin_id``, which uses ``bin_tokens`` of its ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``. Each shard has the corpus's
    length distribution and is packed independently, at a cost of about one partially filled bin per
    shard. Ties are broken by id, so the result does not depend on input order or partitioning.
    Duplicate rows and null ids are packed too. Rows with a null count or no tokens are dropped.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one capacity is needed, and all must be positive")
    max_capacity = max(costs)
    valid_rows = lengths.selectExpr("bigint(doc_id)", "bigint(n_tokens)").where(
        col("n_tokens") > 0
    )
    row_counts = valid_rows.groupBy("doc_id", "n_tokens").agg(
        count("*").alias("copies")
    )
    starts = sequence(lit(0), col("n_tokens") - 1, lit(max_capacity))
    pieces = materialize(
        repeat_rows(row_counts, "copies", "copy")
        .withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_capacity))
        )
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    shard = pmod(xxhash64("doc_id", "copy", "token_start", "n_tokens"), n_shards)
    sharded = pieces.select(
        "doc_id", "token_start", "n_tokens", shard.cast("int").alias("shard")
    )
    return map_groups(
        sharded, "shard", partial(_pack_shard, dict(costs)), _PLACEMENT_SCHEMA
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin and each bin's capacity. ``sizes`` must be in descending order.

    Each item goes to the open bin with the least free space that fits it, regardless of capacity.
    If none fits, a new bin is opened with the capacity that costs least per token available to fill
    it, counting only tokens that the open bins have no space for. Finally, each bin is downsized to
    the cheapest capacity that holds its contents.
    """
    assignments, loads = [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    overflow_tokens = sum(sizes)
    for size in sizes:
        if (idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[idx]
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        else:
            free_space = _choose_cheapest_capacity(
                costs, size, max(size, overflow_tokens)
            )
            bin_idx = len(loads)
            overflow_tokens -= free_space
            loads.append(0)
        assignments.append(bin_idx)
        loads[bin_idx] += size
        if (free_space := free_space - size) < sizes[-1]:
            overflow_tokens += free_space
        else:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(bin_idx)
    return assignments, [_choose_cheapest_capacity(costs, load, load) for load in loads]


def _choose_cheapest_capacity(
    costs: Mapping[int, float], min_capacity: int, available_tokens: int
) -> int:
    candidates = (capacity for capacity in costs if capacity >= min_capacity)
    return min(
        candidates,
        key=lambda capacity: (
            costs[capacity] / min(capacity, available_tokens),
            capacity,
        ),
    )


def _pack_shard(costs: Mapping[int, float], pieces: pa.Table) -> Columns:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    sizes = pieces["n_tokens"].to_pylist()
    assignments, capacities = best_fit_decreasing(sizes, costs)
    offsets, loads = [], [0] * len(capacities)
    for size, bin_idx in zip(sizes, assignments):
        offsets.append(loads[bin_idx])
        loads[bin_idx] += size
    return {name: pieces[name] for name in ("doc_id", "token_start", "n_tokens")} | {
        "bin_id": (pieces["shard"][0].as_py() << 32) + np.array(assignments),
        "bin_offset": offsets,
        "bin_tokens": np.take(loads, assignments),
        "capacity": np.take(capacities, assignments),
    }
