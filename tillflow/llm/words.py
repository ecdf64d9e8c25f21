"""Tokenize, hash and count words delimited by ASCII whitespace (space and characters 9 to 13)."""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log, octet_length

from tillflow.llm.ragged import ArrowColumn, Ragged, to_contiguous_array, concat_ranges
from tillflow.llm.tasks import Columns, map_partitions

MAX_COMMON_WORD_BYTES = 64

_BATCHES_PER_AGGREGATION = 10
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. ``codes`` holds each text's indices into ``vocabulary``."""

    codes: Ragged
    vocabulary: pa.Array


def split_words(texts: ArrowColumn) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    return dictionary_encode(pc.ascii_split_whitespace(to_contiguous_array(texts)))


def lower_case_words(texts: ArrowColumn) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def dictionary_encode(token_lists: pa.Array) -> Words:
    """Dictionary-encode lists of strings, dropping empty and whitespace-only strings."""
    encoded = token_lists.flatten().dictionary_encode()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), token_lists.value_lengths().fill_null(0)
    )
    codes = codes.where(is_nonblank[codes.values])
    remapped_codes = (np.cumsum(is_nonblank, dtype=np.int32) - 1)[codes.values]
    return Words(codes.holding(remapped_codes), encoded.dictionary.filter(is_nonblank))


def mixed(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix values into order-sensitive, unsigned 64-bit hashes."""
    state = (state + values) * _GOLDEN_RATIO
    state ^= state >> np.uint64(29)
    return state


def window_hashes(hashes: Ragged, width: int, counts: np.ndarray) -> Ragged:
    """Hash the first ``counts`` sliding windows of each row, zero-padding past the row's end."""
    starts = hashes.offsets[:-1] + np.arange(len(hashes)) * (width - 1)
    padded = np.zeros(len(hashes.values) + (len(hashes) + 1) * (width - 1), np.uint64)
    padded[concat_ranges(starts, hashes.lengths)] = hashes.values
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        windows = mixed(windows, padded[shift : shift + len(windows)])
    return Ragged.of_lengths(windows[concat_ranges(starts, counts)], counts)


def word_counts(docs: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Return each ``word`` and its count ``n`` across all texts.

    Each task pre-aggregates several batches at a time in Arrow, which is faster at this than Spark.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        codes, vocabulary = tokenize(batch["text"])
        return pa.table(
            {"word": vocabulary.cast(pa.string()), "n": np.bincount(codes.values)}
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        while counts := [*map(count_batch, islice(batches, _BATCHES_PER_AGGREGATION))]:
            groups = pa.concat_tables(counts).group_by("word", use_threads=False)
            for sums in groups.aggregate([("n", "sum")]).to_batches():
                yield {"word": sums["word"], "n": sums["n_sum"]}

    partial_counts = map_partitions(
        docs.select("text"), pre_aggregate, "word string, n long"
    )
    return partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))


def collect_common_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent words that occur more than once, sorted by descending count.

    The result has at most ``max_words`` words of at most ``MAX_COMMON_WORD_BYTES`` bytes, so it can
    be broadcast. The frequency cutoff comes from a log-scale histogram with bins 1% wide.
    """
    eligible = counts.where(
        (col("n") > 1) & (octet_length("word") <= MAX_COMMON_WORD_BYTES)
    )
    frequency_bin = floor(log(1.01, "n"))
    histogram = sorted(eligible.groupBy(frequency_bin).count().collect(), reverse=True)
    num_bins = int(
        np.searchsorted(
            np.cumsum([num_words for _, num_words in histogram]), max_words, "right"
        )
    )
    top_words = eligible.where(
        frequency_bin >= histogram[num_bins - 1][0] if num_bins else lit(False)
    )
    return (
        top_words.toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
        .combine_chunks()
    )


def lookup_word_indices(words: pa.Array, vocabulary: ArrowColumn) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if absent. ``words`` must be distinct."""
    matches = (
        pc.index_in(to_contiguous_array(vocabulary).cast(words.type), words)
        .fill_null(-1)
        .to_numpy()
    )
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices
