"""Text scoring with a hashed maximum-entropy language model trained on the corpus.

A text is tokenized into its words, with A-Z lowercased, plus one end token; a null or blank text
has only the end token. The base model is an add-one smoothed unigram, ``(c + 1) / (N + V + 1)``,
where ``c`` is the token's count, ``N`` the number of training tokens and ``V`` the vocabulary size.
The maximum-entropy model learns adjustments to the base model from n-gram and skip-gram contexts.

The weight tables grow in proportion to the number of training tokens, and contexts are hashed from
the words themselves, however rare. The most common words are broadcast. All other words share one
softmax output class, whose probability is split between them according to the base model, using an
exact join with the word counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tillflow.llm.class_softmax import (
    FAN_OUT,
    FEATURE_LAGS,
    MAX_WEIGHT,
    WEIGHT_UNIT,
    ClassTree,
    Gradient,
    compute_feature_rows,
    compute_log_probabilities,
)
from tillflow.llm.ragged import Ragged, to_contiguous_array
from tillflow.llm.tasks import Columns, materialize
from tillflow.llm.weight_shards import (
    CHUNK_SCHEMA,
    ShardedWeights,
    encode_gradient_chunks,
)
from tillflow.llm.words import (
    Words,
    collect_common_words,
    lower_case_words,
    lookup_word_indices,
    word_counts,
)
from tillflow.operators.joins import lookup_join

_TOKENS_PER_ROW = 2
_MIN_ROWS = 1 << 16
_LEARNING_RATE = 0.6
_DAMPING = 8.0

# More passes keep less intermediate data on disk at a time, but each scans the whole weight table.
_TRAINING_PASSES = 3
_SCORING_PASSES = 3


@dataclass(frozen=True)
class _OutputVocabulary:
    """The softmax outputs, in id order: common words, the end token and the rare-word class."""

    words: pa.Array
    counts: np.ndarray
    tree: ClassTree

    @property
    def rare(self) -> int:
        return len(self.words) + 1

    def tokens(self, words: Words) -> Ragged:
        indices = lookup_word_indices(words.vocabulary, self.words)
        token_ids = np.where(indices < 0, self.rare, indices)[words.codes.values]
        return words.codes.holding(token_ids).ending_with(len(self.words))


@dataclass(frozen=True)
class _FeatureExtractor:
    """Extracts words, token ids and feature row indices from a block of texts."""

    outcomes: Broadcast
    hashed_rows: int

    def read(self, block: pa.RecordBatch) -> tuple[Words, Ragged, np.ndarray]:
        vocab: _OutputVocabulary = self.outcomes.value
        words = lower_case_words(block["text"])
        tokens = vocab.tokens(words)
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64).view(np.int64)
        contexts = words.codes.holding(hashes[words.codes.values]).ending_with(0)
        return (
            words,
            tokens,
            compute_feature_rows(vocab.tree, self.hashed_rows, tokens, contexts),
        )

    def touched(self, block: pa.RecordBatch) -> np.ndarray:
        rows = np.sort(self.read(block)[-1], axis=None)
        return rows[np.diff(rows, prepend=-1) > 0]


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by ``train``, valid for the lifetime of the Spark session."""

    counts: DataFrame
    train_tokens: int
    total_mass: int
    rare_mass: int
    outcomes: Broadcast
    weights: ShardedWeights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's text, including duplicates and null ids.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score``
        and the maximum-entropy model's ``score``.
        """
        schema = (
            "doc_id long, n_tokens long, n_known long, log_counts double, log_chance double, "
            "rare array<string>"
        )
        reader = _FeatureExtractor(
            self.outcomes, self.weights.size // len(FEATURE_LAGS)
        )
        score_fn = partial(_score_block, reader)
        texts = docs.select("doc_id", "text")
        extra_columns = {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        with self.weights.map_blocks(
            texts, reader.touched, score_fn, schema, _SCORING_PASSES
        ) as sums:
            scored = materialize(sums.withColumns(extra_columns))
        rare_stats = (
            lookup_join(
                scored.select("row", explode("rare").alias("word")),
                self.counts,
                ["word"],
            )
            .groupBy("row")
            .agg(
                count("*").alias("known"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_rare = zeroifnull("log_rare")
        base_score = (
            col("log_counts") + log_rare - col("n_tokens") * math.log10(self.total_mass)
        )
        maxent_score = (
            col("log_chance") + log_rare - col("n_rare") * math.log10(self.rare_mass)
        )
        return scored.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("known")).alias("n_known"),
            base_score.alias("base_score"),
            maxent_score.alias("score"),
        )


def train(
    docs: DataFrame,
    common: int = 1 << 18,
    hashed_rows: int | None = None,
    updates: int = 4,
) -> LanguageModel:
    """Train for one epoch on the ``text`` column. Empty input gives an untrained model.

    Documents are hash-partitioned into ``updates`` mini-batches. For each, tasks sum the gradient
    over their texts, a shuffle aggregates the affected rows by shard, and the weights are updated.
    ``common`` is the maximum number of words with their own softmax output. ``hashed_rows`` is the
    size of each feature's weight table, by default one row for every two training tokens.
    The weights are stored in bucketed tables, so the session must be able to create and drop tables.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    counts = materialize(word_counts(texts, lower_case_words))
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    n_docs = texts.count()
    total_mass = n_words + n_docs + n_distinct + (n_docs > 0) + 1

    top_words = collect_common_words(counts, common)
    frequencies = np.append(top_words["n"].to_numpy(), [n_docs, 0])
    rare_mass = max(total_mass - int((frequencies[:-1] + 1).sum()), 1)
    tree = ClassTree.of_masses(np.append(frequencies[:-1] + 1, rare_mass))
    vocab_bc = spark.sparkContext.broadcast(
        _OutputVocabulary(to_contiguous_array(top_words["word"]), frequencies, tree)
    )

    hashed_rows = hashed_rows or max((n_words + n_docs) // _TOKENS_PER_ROW, _MIN_ROWS)
    reader = _FeatureExtractor(vocab_bc, hashed_rows)
    weights = ShardedWeights(len(FEATURE_LAGS) * hashed_rows)
    gradient_fn = partial(_compute_gradient, reader, weights.shard_rows)
    for step in range(updates):
        batch = docs.where(pmod(xxhash64("doc_id"), updates) == step).select("text")
        with weights.map_blocks(
            batch, reader.touched, gradient_fn, CHUNK_SCHEMA, _TRAINING_PASSES
        ) as gradients:
            old_weights, weights = weights, weights.updated(gradients, _update_weights)
        old_weights.release()
    return LanguageModel(
        counts, n_words + n_docs, total_mass, rare_mass, vocab_bc, weights
    )


def _compute_gradient(
    reader: _FeatureExtractor,
    shard_rows: int,
    block: pa.RecordBatch,
    weights_of: Callable,
) -> Iterator[Columns]:
    _, tokens, rows = reader.read(block)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    gradient = Gradient(weights_of(unique_rows))
    gradient.add(reader.outcomes.value.tree, tokens, inverse)
    return encode_gradient_chunks(
        shard_rows, unique_rows, gradient.sums, gradient.visits
    )


def _update_weights(
    weights: np.ndarray, gradient: np.ndarray, visits: np.ndarray
) -> np.ndarray:
    # Outcomes are about equally likely, so visits / FAN_OUT approximates the accumulated curvature.
    step = _LEARNING_RATE * gradient / (visits / FAN_OUT + _DAMPING)
    new_weights = weights + np.rint(np.clip(step, -1, 1) / WEIGHT_UNIT)
    return np.clip(new_weights, -MAX_WEIGHT, MAX_WEIGHT)


def _score_block(
    reader: _FeatureExtractor, block: pa.RecordBatch, weights_of: Callable
) -> Iterator[Columns]:
    vocab: _OutputVocabulary = reader.outcomes.value
    words, tokens, rows = reader.read(block)
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    log_probs = compute_log_probabilities(
        vocab.tree, weights_of(unique_rows), tokens, inverse
    )
    is_rare = np.delete(tokens.values, tokens.offsets[1:] - 1) == vocab.rare
    rare_codes = words.codes.where(is_rare)
    yield {
        "doc_id": block["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": tokens.sums((vocab.counts > 0)[tokens.values]),
        "log_counts": tokens.sums(np.log10(vocab.counts + 1)[tokens.values]),
        "log_chance": tokens.sums(log_probs),
        "rare": pa.LargeListArray.from_arrays(
            rare_codes.offsets, words.vocabulary.take(rare_codes.values)
        ),
    }
