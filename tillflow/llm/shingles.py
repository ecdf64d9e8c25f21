"""Shingle sets, vertically partitioned into fragments and ranked by document frequency.

A shingle is the 64-bit hash of a word n-gram. Hash order is the global order, and each fragment is
a hash range. Document frequencies are computed in two shuffles of packed arrays: each document
block sends partial counts to the reducer (``owner``) of each hash range, which returns the totals
greater than one. A shingle that occurs in every document costs only one entry per block.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from tillflow.llm.ragged import ArrowColumn, Ragged
from tillflow.llm.tasks import Columns, map_groups
from tillflow.llm.words import lower_case_words, window_hashes
from tillflow.session import shuffle_partitions

BLOCK_BYTES = 6 << 20
SIGNATURE_BITS = 1024

_COUNTS_SCHEMA = "owner int, block int, keys binary, counts binary"
_SETS_SCHEMA = (
    "doc_id long, size long, fingerprint binary, lone long, prefix array<long>, "
    "signature binary, segments array<array<long>>"
)
_HALF_HASH_BITS = np.uint64(32)


def build_shingle_sets(texts: ArrowColumn, width: int) -> Ragged:
    """Return each text's sorted, distinct shingles. Texts of 1 to ``width`` words yield one."""
    codes, vocabulary = lower_case_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    counts = np.maximum(codes.lengths - width + 1, codes.lengths > 0)
    shingles = window_hashes(codes.holding(hashes[codes.values]), width, counts)
    for row in shingles:
        row.sort()
    distinct_mask = np.ones(len(shingles.values), bool)
    distinct_mask[1:] = shingles.values[1:] != shingles.values[:-1]
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(distinct_mask)


def build_ranked_sets(
    docs: DataFrame, width: int, threshold: Fraction, fragments: int
) -> DataFrame:
    """Return the shingle set ``size`` and similarity join metadata for each ``doc_id``.

    ``lone`` counts the shingles unique to the document. If these alone make the threshold
    unreachable, the remaining columns are null. Otherwise they describe the shared shingles:
    ``segments`` splits them by fragment; ``prefix`` holds the rarest, and must overlap for any two
    similar sets; and the Hamming distance between two ``signature`` values is a lower bound on the
    size of the sets' symmetric difference. Identical sets have the same 128-bit ``fingerprint``.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    total_bytes = (
        texts_df.agg(F.sum(zeroifnull(octet_length("text")) + 64)).first()[0] or 0
    )
    n_blocks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / BLOCK_BYTES)
    )
    texts_df = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id"), n_blocks).cast("int")
    )
    counts_df = map_groups(
        texts_df,
        "block",
        partial(_count_block_shingles, width, n_blocks),
        _COUNTS_SCHEMA,
    )
    totals_df = map_groups(counts_df, "owner", _merge_counts, _COUNTS_SCHEMA)
    summarize = partial(_summarize_block, width, n_blocks, threshold, fragments)
    return map_groups(texts_df, "block", summarize, _SETS_SCHEMA, beside=totals_df)


def _hash_range_index(shingles: np.ndarray, n_ranges: int) -> np.ndarray:
    return (shingles >> _HALF_HASH_BITS) * np.uint64(n_ranges) >> _HALF_HASH_BITS


def _counting_keys(shingles: np.ndarray, owners: int) -> np.ndarray:
    """Pack the owner id and low 32 hash bits into a key. Collisions only inflate frequencies."""
    return _hash_range_index(shingles, owners) << _HALF_HASH_BITS | shingles.astype(
        np.uint32
    )


def _count_block_shingles(width: int, owners: int, texts: pa.Table) -> Columns:
    shingles = build_shingle_sets(texts["text"], width).values
    keys, counts = np.unique(_counting_keys(shingles, owners), return_counts=True)
    owner_ids, lengths = np.unique(keys >> _HALF_HASH_BITS, return_counts=True)
    keys_by_owner = Ragged.of_lengths(keys.astype(np.uint32), lengths)
    return {
        "owner": owner_ids.astype(np.int32),
        "block": pa.repeat(texts["block"][0], len(keys_by_owner)),
        "keys": keys_by_owner.to_binary(),
        "counts": keys_by_owner.holding(counts.astype(np.float32)).to_binary(),
    }


def _merge_counts(parcels: pa.Table) -> Columns:
    keys = Ragged.of_binary(parcels["keys"], np.uint32)
    key_codes = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        key_codes, Ragged.of_binary(parcels["counts"], np.float32).values
    )[key_codes]
    shared_keys = keys.where(totals > 1)
    has_shared_keys = shared_keys.lengths > 0
    columns = {
        "owner": parcels["owner"],
        "block": parcels["block"],
        "keys": shared_keys.to_binary(),
        "counts": shared_keys.holding(
            totals[totals > 1].astype(np.float32)
        ).to_binary(),
    }
    return {name: column.filter(has_shared_keys) for name, column in columns.items()}


def _lookup_frequencies(
    shingles: np.ndarray, owners: int, totals: pa.Table
) -> np.ndarray:
    totals = totals.sort_by("owner")
    keys = Ragged.of_binary(totals["keys"], np.uint32)
    owner_ids = totals["owner"].to_numpy().astype(np.uint64)
    shared_keys = np.append(
        np.repeat(owner_ids, keys.lengths) << _HALF_HASH_BITS | keys.values,
        ~np.uint64(0),
    )
    counts = np.append(
        Ragged.of_binary(totals["counts"], np.float32).values, np.float32(1)
    )
    lookup_keys = _counting_keys(shingles, owners)
    indices = np.searchsorted(shared_keys, lookup_keys)
    return np.where(shared_keys[indices] == lookup_keys, counts[indices], 1)


def _summarize_block(
    width: int,
    owners: int,
    threshold: Fraction,
    fragments: int,
    texts: pa.Table,
    totals: pa.Table,
) -> Columns:
    texts = texts.sort_by([("doc_id", "ascending"), ("text", "descending")])
    doc_ids, first_indices = np.unique(texts["doc_id"].to_numpy(), return_index=True)
    shingle_sets = build_shingle_sets(texts["text"].take(first_indices), width)
    frequencies = shingle_sets.holding(
        _lookup_frequencies(shingle_sets.values, owners, totals)
    )
    singleton_counts = shingle_sets.sums(frequencies.values == 1)
    min_overlap = -(
        -shingle_sets.lengths * threshold.numerator // threshold.denominator
    )
    prefix_lengths = shingle_sets.lengths - min_overlap + 1 - singleton_counts
    fragment_boundaries = np.arange(1, fragments, dtype=np.uint64)

    def summarize_set(
        shingles: np.ndarray, counts: np.ndarray, prefix_length: int
    ) -> tuple:
        if prefix_length <= 0 or not len(shingles):
            return None, None, None, None
        shared = shingles[counts > 1]
        counts = counts[counts > 1]
        prefix = shared[np.argsort(counts, kind="stable")[:prefix_length]]
        parities = (
            np.bincount(
                shared.view(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS
            )
            & 1
        )
        split_indices = np.searchsorted(
            _hash_range_index(shared, fragments), fragment_boundaries
        )
        return (
            xxhash.xxh3_128_digest(shingles),
            prefix.view(np.int64),
            np.packbits(parities).tobytes(),
            np.split(shared.view(np.int64), split_indices),
        )

    summary_columns = zip(
        *map(summarize_set, shingle_sets, frequencies, prefix_lengths.tolist())
    )
    return {
        "doc_id": doc_ids,
        "size": shingle_sets.lengths,
        "lone": singleton_counts,
    } | dict(zip(("fingerprint", "prefix", "signature", "segments"), summary_columns))
