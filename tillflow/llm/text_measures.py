"""Per-document word, character, line and repetition metrics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillflow.llm.ragged import Ragged, concat_ranges
from tillflow.llm.tasks import Columns, map_batches
from tillflow.llm.words import dictionary_encode, split_words, window_hashes

REPEAT_WIDTH = 5

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``COUNT_COLUMNS``, which are all 0 for null or blank text.

    ``n_words`` counts words and ``word_chars`` counts their code points, which include
    ``n_symbols``, ``n_capitals`` and ``n_non_letters``. ``n_lines`` counts non-blank lines, of
    which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts words within repeated
    5-grams, and ``n_top_word`` is the count of the most frequent word. Other columns pass through,
    except that existing columns with these names are overwritten.
    """
    docs = docs.drop(*COUNT_COLUMNS)
    passthrough_fields = [field for field in docs.schema if field.name != "text"]

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            field.name: batch[field.name] for field in passthrough_fields
        } | _compute_counts(batch["text"])

    column_defs = [
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in passthrough_fields
    ]
    return map_batches(
        docs,
        process_batch,
        ", ".join(column_defs + [f"{name} long" for name in COUNT_COLUMNS]),
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    per_word_counts = {"word_chars": pc.utf8_length(vocabulary)} | {
        name: pc.count_substring_regex(vocabulary, pattern)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    lines = dictionary_encode(pc.split_pattern(texts, "\n")).codes
    frequencies = _code_frequencies(words)
    top_word_counts = np.zeros(len(words), np.int64)
    np.maximum.at(top_word_counts, frequencies.owners(), frequencies.values)
    char_counts = {
        name: words.sums(n.to_numpy()[words.values])
        for name, n in per_word_counts.items()
    }
    return char_counts | {
        "n_words": words.lengths,
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - _code_frequencies(lines).lengths,
        "n_repeat_words": words.sums(_repeated_ngram_mask(words)),
        "n_top_word": top_word_counts,
    }


def _code_frequencies(codes: Ragged) -> Ragged:
    """Count the occurrences of each distinct code within each row."""
    keys, counts = np.unique(codes.owners() << 32 | codes.values, return_counts=True)
    return Ragged.of_lengths(counts, np.bincount(keys >> 32, minlength=len(codes)))


def _repeated_ngram_mask(words: Ragged) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within the same text.

    Candidates are found by hash, then compared exactly to rule out collisions.
    """
    keys = words.owners() << 32 | words.values
    ngram_counts = np.maximum(words.lengths - REPEAT_WIDTH + 1, 0)
    hashes = window_hashes(
        words.holding(keys.view(np.uint64)), REPEAT_WIDTH, ngram_counts
    ).values
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    is_candidate = pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(
        zero_copy_only=False
    )
    positions = concat_ranges(words.offsets[:-1], ngram_counts)[
        is_candidate, None
    ] + np.arange(REPEAT_WIDTH)
    candidate_ngrams = Ragged(
        keys[positions].ravel(), np.arange(len(positions) + 1) * REPEAT_WIDTH
    )
    ngram_codes = candidate_ngrams.to_binary().dictionary_encode().indices.to_numpy()
    mask = np.zeros(len(keys), bool)
    mask[positions[np.bincount(ngram_codes)[ngram_codes] > 1]] = True
    return mask
