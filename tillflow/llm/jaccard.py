"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Following Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(2017), the global shingle ordering is partitioned into fragments. A pair's overlap is computed per
fragment and summed, so no task compares whole sets. Candidate pairs come from buckets of sets that
share one of their rarest shingles (prefix filtering) and are pruned without false negatives.

Two documents match if their Jaccard similarity is at least ``threshold``. Only ASCII letters are
lowercased for comparison. A text with fewer than ``width`` words yields one shingle; null or blank
text yields no shingles and no matches. Rows with a null id are ignored, and rows with the same id
are treated as one document, using the maximum text value. Other columns are not read.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.ragged import Ragged
from tillflow.llm.shingles import SIGNATURE_BITS, build_ranked_sets
from tillflow.llm.tasks import Columns, map_partitions, materialize
from tillflow.operators.graph import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition, top_n_rows

WIDTH = 5
THRESHOLD = Fraction(4, 5)
FRAGMENTS = 8
TILE_SIDE = 4096

_PAIRS_AT_ONCE = 1 << 16
_QUOTA_GROWTH = 32
_MEMBER = np.dtype(
    [
        *((name, np.int64) for name in ("node", "component", "size", "lone", "rest")),
        ("probes", bool),
        ("signature", np.uint64, SIGNATURE_BITS // 64),
    ]
)


class JaccardJoin(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into equivalence classes.

    ``members`` holds each ``doc_id``, its ``n_shingles`` and its ``class_id`` (the smallest id with
    the same set). ``links`` holds matching classes ``a`` < ``b``, with ``overlap`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: Fraction = THRESHOLD,
    num_fragments: int = FRAGMENTS,
) -> JaccardJoin:
    """Find all matching pairs of distinct shingle sets. Output can be quadratic in group size."""
    shingle_sets, classes = _build_sets_and_classes(
        docs, width, threshold, num_fragments
    )
    singleton_components = classes.withColumn("component", col("node"))
    candidates = _generate_candidate_pairs(
        singleton_components, threshold, quota=TILE_SIDE**2
    )
    class_ids = classes.select("fingerprint", col("node").alias("class_id"))
    return JaccardJoin(
        _propagate_to_documents(shingle_sets, class_ids, "class_id"),
        _verify_candidate_pairs(candidates, classes, threshold),
    )


def find_duplicate_groups(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: Fraction = THRESHOLD,
    num_fragments: int = FRAGMENTS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id`` (smallest connected id).

    The groups are exactly the connected components of the full join, but pairs already in the same
    component are skipped. Each bucket's members are first compared with a representative, which
    resolves most groups in linear time. Buckets that still span multiple components then generate
    candidate pairs. If these exceed a quota, the most likely matches are verified first. The rest
    are retried with a larger quota if they still span components, until none are deferred.
    """
    shingle_sets, classes = _build_sets_and_classes(
        docs, width, threshold, num_fragments
    )
    labels = classes.select("node", col("node").alias("component"))
    labels = _merge_components(
        labels,
        _verify_candidate_pairs(
            _pair_with_representatives(classes), classes, threshold
        ),
    )
    quota, has_deferred = 2, True
    while has_deferred:
        candidates = materialize(
            _generate_candidate_pairs(classes.join(labels, "node"), threshold, quota)
        )
        has_deferred = candidates.agg(F.max("held_back")).first()[0]
        if has_deferred is not None:
            edges = _verify_candidate_pairs(candidates, classes, threshold)
            for side in ("a", "b"):
                edges = lookup_join(edges, labels.toDF(side, f"group_{side}"), [side])
            labels = _merge_components(
                labels, edges.select("group_a", "group_b").toDF("a", "b").distinct()
            )
        quota *= _QUOTA_GROWTH
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labeled_classes = lookup_join(
        classes.join(labels, "node"), component_ids, ["component"]
    )
    return _propagate_to_documents(
        shingle_sets,
        labeled_classes.select("fingerprint", "component_id"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with the smallest id, for each group from ``find_duplicate_groups``.

    All columns are preserved. Rows with a null id belong to no group and are always kept.
    """
    canonical_ids = materialize(
        groups.where(col("doc_id") == col("component_id")).select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    canonical_rows = rows.join(canonical_ids, "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    null_id_rows = rows.where(col("doc_id").isNull())
    return (
        canonical_rows.where(col("place") == 1)
        .drop("place")
        .union(null_id_rows)
        .select("row.*")
    )


def _build_sets_and_classes(
    docs: DataFrame, width: int, threshold: Fraction, num_fragments: int
) -> tuple[DataFrame, DataFrame]:
    """Return all shingle sets, and one ``node`` per distinct set that could have a match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    shingle_sets = materialize(build_ranked_sets(docs, width, threshold, num_fragments))
    matchable = shingle_sets.where(col("fingerprint").isNotNull()).withColumnRenamed(
        "doc_id", "node"
    )
    return shingle_sets, materialize(
        top_n_rows(matchable, [col("node")], 1, ["fingerprint"]).drop("place")
    )


def _propagate_to_documents(
    shingle_sets: DataFrame, classes: DataFrame, name: str
) -> DataFrame:
    """Join the class column ``name`` onto documents; those without a class get their own id."""
    unmatched = shingle_sets.where(col("fingerprint").isNull()).withColumn(
        name, col("doc_id")
    )
    matchable = lookup_join(
        shingle_sets.where(col("fingerprint").isNotNull()), classes, ["fingerprint"]
    )
    return unmatched.unionByName(matchable).select(
        "doc_id", col("size").alias("n_shingles"), name
    )


def _verify_candidate_pairs(
    candidates: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep pairs that meet the similarity threshold."""
    segments = classes.select("node", "size", posexplode("segments")).where(
        size("col") > 0
    )
    left, right = (
        segments.toDF(side, f"size_{side}", "fragment", f"segment_{side}")
        for side in "ab"
    )
    segment_pairs = lookup_join(
        lookup_join(candidates.select("a", "b").distinct(), left, ["a"]),
        right,
        ["b", "fragment"],
    )
    partial_overlap = size(array_intersect("segment_a", "segment_b"))
    pair_overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    overlap = col("overlap")
    union_size = col("size_a") + col("size_b") - overlap
    matches = pair_overlaps.where(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "a", "b", "overlap", (overlap / union_size).alias("similarity")
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components ``a`` and ``b`` of each edge and return the updated labels."""
    component_mapping = connected_components(edges).toDF("component", "into")
    mapped_labels = lookup_join(labels, component_mapping, ["component"], "left")
    return materialize(
        mapped_labels.select("node", coalesce("into", "component").alias("component"))
    )


def _pair_with_representatives(classes: DataFrame) -> DataFrame:
    """Pair each bucket's members with the member that has the fewest unshared shingles."""
    postings = classes.select("node", "lone", explode("prefix").alias("bucket"))
    rank = shiftleft("lone", 32) + shiftrightunsigned(xxhash64("node"), 32)
    representatives = postings.groupBy("bucket").agg(min_by("node", rank).alias("a"))
    pairs = lookup_join(postings, representatives, ["bucket"]).select(
        "a", col("node").alias("b")
    )
    return pairs.where(col("a") != col("b"))


def _generate_candidate_pairs(
    classes: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Generate cross-component candidate pairs that pass all pruning filters.

    Within a bucket, only members outside the largest component need to probe the others. Large
    buckets are split into tiles of about ``TILE_SIDE`` probes by ``TILE_SIDE`` members.
    """
    postings = classes.select("*", posexplode("prefix").alias("position", "bucket"))
    largest_component = F.max(struct("count", "component")).alias("largest")
    buckets = (
        postings.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("members"), largest_component)
        .where(col("members") > col("largest.count"))
    )
    num_rows = ceil((col("members") - col("largest.count")) / TILE_SIDE)
    num_cols = ceil(col("members") / TILE_SIDE)
    tile_row, tile_col = (
        pmod(xxhash64("node"), count) for count in (num_rows, num_cols)
    )

    def visits(
        first_tile: Column, last_tile: Column, step: Column, probes: bool
    ) -> Column:
        tile_ids = sequence(first_tile, last_tile, step)
        is_probe = lit(probes).alias("probes")
        return transform(
            tile_ids, lambda tile_id: struct(tile_id.alias("tile"), is_probe)
        )

    member_tiles = visits(tile_col, num_rows * num_cols - 1, num_cols, probes=False)
    probe_tiles = visits(
        tile_row * num_cols, (tile_row + 1) * num_cols - 1, lit(1), probes=True
    )
    should_probe = col("component") != col("largest.component")
    tiled_postings = lookup_join(postings, buckets, ["bucket"]).select(
        "*",
        (col("size") - col("lone") - col("position")).alias("rest"),
        inline(
            when(should_probe, concat(member_tiles, probe_tiles)).otherwise(
                member_tiles
            )
        ),
    )
    tiles = (
        hash_repartition(tiled_postings, "bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(collect_list(struct(*_MEMBER.names)).alias("members"))
    )
    search = partial(_search_tiles, threshold, quota)
    return map_partitions(
        tiles.select("members"), search, "a long, b long, held_back boolean"
    )


def _search_tiles(
    threshold: Fraction, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pair_chunks, num_buffered = [], 0
        for tile in _decode_tiles(batch["members"]):
            probes = tile[tile["probes"]]
            members = tile[~tile["probes"]]
            chunk_size = max(1, _PAIRS_AT_ONCE // max(1, len(members)))
            for start in range(0, len(probes), chunk_size):
                pair_chunks.append(
                    _find_candidates(
                        probes[start : start + chunk_size], members, threshold, quota
                    )
                )
                num_buffered += len(pair_chunks[-1])
                if num_buffered > 8 * _PAIRS_AT_ONCE:
                    yield _deduplicate_pairs(pair_chunks)
                    pair_chunks, num_buffered = [], 0
        if num_buffered:
            yield _deduplicate_pairs(pair_chunks)


def _decode_tiles(member_lists: pa.ListArray) -> Ragged:
    member_structs = member_lists.flatten()
    members = np.empty(len(member_structs), _MEMBER)
    for name in _MEMBER.names[:-1]:
        members[name] = member_structs.field(name).to_numpy(zero_copy_only=False)
    signatures = Ragged.of_binary(member_structs.field("signature"), np.uint64).values
    members["signature"] = signatures.reshape(len(members), -1)
    return Ragged.of_lengths(members, member_lists.value_lengths().to_numpy())


def _find_candidates(
    probes: np.ndarray, members: np.ndarray, threshold: Fraction, quota: int
) -> np.ndarray:
    """Return candidate node pairs, each with a flag indicating whether other pairs were deferred.

    Positional filter: if the bucket's shingle is the first that two sets share, their overlap is
    bounded by the shorter suffix length (``rest``). Otherwise, an earlier bucket covers the pair.
    """
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    size_sums = probes["size"][:, None] + members["size"]
    positional_mask = (
        np.minimum(probes["rest"][:, None], members["rest"]) * overlap_denom
        >= size_sums * overlap_num
    )
    left, right = np.nonzero(
        positional_mask & (probes["component"][:, None] != members["component"])
    )
    differing_bits = np.bitwise_count(
        probes["signature"][left] ^ members["signature"][right]
    )
    min_distance = (
        differing_bits.sum(axis=1, dtype=np.int64)
        + probes["lone"][left]
        + members["lone"][right]
    )
    slack = (
        size_sums[left, right] * (overlap_denom - 2 * overlap_num)
        - min_distance * overlap_denom
    )
    left, right, slack = left[slack >= 0], right[slack >= 0], slack[slack >= 0]

    has_deferred = len(left) > quota * max(len(probes), _QUOTA_GROWTH)
    if has_deferred:
        # Keep two candidates per probe: the nearest, which is the most likely match, and the one
        # with the lowest component label, which merges a clique in a single iteration.
        probe_offsets = np.flatnonzero(np.diff(left, prepend=-1))
        sort_orders = (
            np.lexsort((-slack, *extra_keys, left))
            for extra_keys in ((), (members["component"][right],))
        )
        selected = np.concatenate([order[probe_offsets] for order in sort_orders])
        left, right = left[selected], right[selected]
    endpoints = probes["node"][left], members["node"][right]
    return np.column_stack(
        [
            np.minimum(*endpoints),
            np.maximum(*endpoints),
            np.full(len(left), has_deferred),
        ]
    )


def _deduplicate_pairs(pair_chunks: list[np.ndarray]) -> Columns:
    pairs = pa.table(list(np.concatenate(pair_chunks).T), ["a", "b", "held_back"])
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    return {name: pairs[name].combine_chunks() for name in pairs.column_names}
