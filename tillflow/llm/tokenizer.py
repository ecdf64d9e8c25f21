"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillflow.llm.ragged import Ragged
from tillflow.llm.words import MAX_COMMON_WORD_BYTES, lookup_word_indices, split_words

REMEMBERED_WORDS = 1 << 20

_SPACING_PROBE = " The cat's\t12 é\n\n(x).  \r\ny\x0bz\x0c-- "


class BatchTokenizer:
    """Encode texts with ``tokenizers``, adding no special tokens and treating nulls as empty.

    A tokenizer that discards whitespace encodes each word independently. In that case each distinct
    word is encoded once, and the first ``REMEMBERED_WORDS`` results are cached across batches.
    Other tokenizers encode the full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._ids = Ragged.of_rows([], np.uint32)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._encodes_words_alone:
            return self._ask_library(texts.fill_null("").to_pylist())
        codes, word_token_ids = self._by_word(texts)
        return codes.expand(word_token_ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._encodes_words_alone:
            return self.encode(texts).lengths
        codes, word_token_ids = self._by_word(texts)
        return codes.sums(word_token_ids.lengths[codes.values])

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        added_tokens = self._library.get_added_tokens_decoder().values()
        full_text_ids, per_word_ids = map(
            self._ask_library, ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        whitespace_free = all(
            token.content.split() == [token.content] for token in added_tokens
        )
        return whitespace_free and np.array_equal(
            full_text_ids.values, per_word_ids.values
        )

    def _ask_library(self, texts: list[str]) -> Ragged:
        encodings = (
            encoding.ids
            for start in range(0, len(texts), 1024)
            for encoding in self._library.encode_batch_fast(
                texts[start : start + 1024], add_special_tokens=False
            )
        )
        return Ragged.of_rows(list(encodings), np.uint32)

    def _by_word(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the texts as dictionary-encoded words, and the token ids for each word code."""
        codes, vocabulary = split_words(texts.cast(pa.string()))
        cache_indices = lookup_word_indices(vocabulary, self._words)
        is_miss = cache_indices < 0
        new_words = vocabulary.filter(is_miss)
        new_ids = self._ask_library(new_words.to_pylist())
        ids = Ragged.stacked([self._ids.take(cache_indices[~is_miss]), new_ids])
        order = (
            np.where(
                is_miss,
                np.cumsum(is_miss) + np.count_nonzero(~is_miss),
                np.cumsum(~is_miss),
            )
            - 1
        )

        cacheable_indices = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= MAX_COMMON_WORD_BYTES
        )
        if len(
            indices_to_cache := cacheable_indices[: REMEMBERED_WORDS - len(self._words)]
        ):
            self._words = pa.concat_arrays(
                [self._words, new_words.take(indices_to_cache)]
            )
            self._ids = Ragged.stacked([self._ids, new_ids.take(indices_to_cache)])
        return codes, ids.take(order)


def tokenizer_path(name: str, tokenizer_dir: str = "") -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``BatchTokenizer`` so each Python worker reuses one instance across tasks."""
    return spark.sparkContext.broadcast(BatchTokenizer(path))
