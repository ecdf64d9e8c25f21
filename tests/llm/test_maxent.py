"""Test base scores against a Python reference and the trained model on held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tillflow.llm import class_softmax, maxent, queries
from tillflow.llm.ragged import Ragged
from tillflow.llm.weight_shards import (
    CHUNK_SCHEMA,
    ShardedWeights,
    encode_gradient_chunks,
)
from tillflow.session import settings
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import scratch_path

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def expected_base_rows(train_rows, eval_rows):
    def tokenize(text):
        return [*split_words(text, lower=True), None]

    token_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = token_counts.total() + len(token_counts) + 1
    doc_counts = [
        (doc_id, [token_counts[token] for token in tokenize(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((n + 1) / smoothed_total) for n in counts),
        )
        for doc_id, counts in doc_counts
    ]


def random_model(vocab_size):
    rng = np.random.default_rng(vocab_size)
    masses = rng.integers(1, 1000, vocab_size)
    shape = len(class_softmax.FEATURE_LAGS), 8, class_softmax.FAN_OUT
    weights = rng.integers(-1500, 1500, shape, np.int16)
    return masses, class_softmax.ClassTree.of_masses(masses), weights


@pytest.mark.parametrize("size", [2, 16, 17, 700])
def test_next_token_distribution_is_normalized_and_matches_base_with_zero_weights(size):
    masses, tree, weights = random_model(size)
    tokens = Ragged.of_rows(
        [[1, 0, next_token] for next_token in range(size)], np.int64
    )

    def compute_probabilities(weight_table):
        return (
            10
            ** class_softmax.compute_log_probabilities(tree, weight_table, tokens)[2::3]
        )

    assert compute_probabilities(weights).sum() == pytest.approx(1, rel=1e-5)
    assert compute_probabilities(0 * weights) == pytest.approx(
        masses / masses.sum(), rel=1e-4
    )


def test_gradient_matches_finite_difference():
    _, tree, weights = random_model(40)
    rng = np.random.default_rng(0)
    tokens = Ragged.of_rows(list(rng.integers(0, 40, (5, 20))), np.int64)
    gradient = class_softmax.Gradient(weights)
    gradient.add(tree, tokens)
    perturbation = rng.integers(-5, 6, weights.shape, np.int16)
    log_prob_plus, log_prob_minus = (
        class_softmax.compute_log_probabilities(tree, weights + delta, tokens).sum()
        for delta in (perturbation, -perturbation)
    )
    derivative = (
        gradient.totals()[:, :-1].transpose(0, 2, 1) * perturbation
    ).sum() * class_softmax.WEIGHT_UNIT
    assert (log_prob_plus - log_prob_minus) / 2 * math.log(10) == pytest.approx(
        derivative, rel=0.01
    )


@pytest.mark.parametrize("common", [0, 3, 10_000])
def test_base_scores_are_exact_for_any_common_word_limit(spark, common):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE one Two"),
        (20, "ONE one Two"),
        (None, "two"),
    ]
    eval_rows = [*train_rows, (30, "never seen, but one")]
    docs = with_conflicting_columns(make_documents_df(spark, train_rows), "word", "n")
    model = maxent.train(docs, common, 64, updates=2)
    scores_df = model.score(
        with_conflicting_columns(make_documents_df(spark, eval_rows), "row", "score")
    )
    assert_rows_equal(
        scores_df.select(*BASE_COLUMNS), expected_base_rows(train_rows, eval_rows)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )


def test_learns_word_predicted_only_by_skip_feature(spark):
    rng = random.Random(9)

    def make_text():
        return " ".join(
            f"a{n} x{rng.randrange(200)} y b{n}" for n in rng.choices(range(30), k=20)
        )

    model = maxent.train(
        make_documents_df(spark, [(doc_id, make_text()) for doc_id in range(1500)])
    )
    held_out_rows = [(0, make_text()), (1, "a3 new y b3"), (2, "a3 new y b4")]
    full_doc, correct, incorrect = sorted(
        collect_rows(model.score(make_documents_df(spark, held_out_rows)))
    )
    assert full_doc[-1] > 0.7 * full_doc[-2]
    assert correct[-1] > incorrect[-1] + 1


def test_large_corpus_gets_larger_weight_tables_and_lower_perplexity(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    train_df = docs.where("doc_id % 7 != 0")
    held_out_df = docs.where("doc_id % 7 = 0")

    def compute_perplexity(model):
        return (
            10
            ** -model.score(held_out_df)
            .selectExpr("sum(score) / sum(n_tokens)")
            .first()[0]
        )

    baseline_perplexity = compute_perplexity(
        maxent.train(train_df, hashed_rows=1 << 16)
    )
    assert (
        compute_perplexity(large_model := maxent.train(train_df))
        < 0.8 * baseline_perplexity
    )
    assert (
        large_model.weights.size > large_model.train_tokens
        and large_model.weights.whole is None
    )


def test_distinguishes_rare_context_words(spark):
    train_rows = [
        (i, f"rare{i % 20} {'odd' if i % 2 else 'even'}") for i in range(2000)
    ]
    model = maxent.train(make_documents_df(spark, train_rows), common=2)
    held_out_df = make_documents_df(spark, [(0, "rare3 odd"), (1, "rare3 even")])
    correct, incorrect = sorted(collect_rows(model.score(held_out_df)))
    assert correct[-1] > incorrect[-1] + 0.5


def test_sharded_and_broadcast_weights_give_same_scores(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(30)) for _ in range(200)]
    docs = make_documents_df(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "w1 w2")]
    )
    expected = collect_rows(maxent.train(docs, updates=2).score(docs))
    monkeypatch.setattr("tillflow.llm.weight_shards.BROADCAST_ROWS", 0)
    model = maxent.train(docs, updates=2)
    assert model.weights.whole is None
    assert_rows_equal(model.score(docs), expected)
    assert collect_rows(model.score(make_documents_df(spark, []))) == []


def test_only_latest_weights_are_retained_on_disk(spark, monkeypatch):
    files = []
    original_updated = ShardedWeights.updated

    def spy_updated(*args):
        weights = original_updated(*args)
        files.append(Folder(spark, weights.pieces.inputFiles()[0]))
        return weights

    monkeypatch.setattr(ShardedWeights, "updated", spy_updated)
    maxent.train(
        make_documents_df(spark, [(doc_id, "a b a") for doc_id in range(8)]),
        hashed_rows=64,
        updates=2,
    )
    assert [file.exists() for file in files] == [False, True]


def test_stored_weights_compress_to_under_half_size(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    weights = maxent.train(docs, updates=1).weights
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in weights.pieces.inputFiles()
    )
    assert stored_bytes < weights.whole.value.nbytes / 2


def test_shard_lookup_leaves_no_text_copies_on_disk(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.weight_shards.BROADCAST_ROWS", 0)
    rng = random.Random(5)
    words = random_text(rng, 500).split()
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(50)]
    scratch_root = Path(urlparse(scratch_path(spark)).path).parent
    existing_files = set(scratch_root.rglob("*.parquet"))
    docs = make_documents_df(spark, enumerate(texts))
    assert maxent.train(docs, hashed_rows=64, updates=2).score(docs).count() == len(
        texts
    )
    remaining_bytes = sum(
        file.stat().st_size
        for file in set(scratch_root.rglob("*.parquet")) - existing_files
    )
    assert 0 < remaining_bytes < sum(map(len, texts)) / 10


def test_scores_are_independent_of_shard_size_and_scoring_passes(spark, monkeypatch):
    rng = random.Random(6)
    docs = make_documents_df(
        spark, [(doc_id, random_text(rng, 30)) for doc_id in range(200)]
    ).repartition(8, "doc_id")
    expected = collect_rows(maxent.train(docs, updates=1).score(docs))
    monkeypatch.setattr("tillflow.llm.weight_shards.BROADCAST_ROWS", 0)
    monkeypatch.setattr("tillflow.llm.weight_shards._FEWEST_SHARD_ROWS", 1)
    monkeypatch.setattr("tillflow.llm.weight_shards._SHARDS", 7)
    monkeypatch.setattr("tillflow.llm.maxent._SCORING_PASSES", 3)
    model = maxent.train(docs, updates=1)
    assert model.weights.shard_rows == model.weights.size // 7
    assert_rows_equal(model.score(docs), expected)


def test_lookup_and_update_do_not_shuffle_weight_table(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.weight_shards.BROADCAST_ROWS", 0)
    rng = random.Random(7)
    docs = make_documents_df(
        spark, [(doc_id, random_text(rng, 300)) for doc_id in range(200)]
    )
    weights = maxent.train(docs, updates=1).weights
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in weights.pieces.inputFiles()
    )
    shard_rows = weights.shard_rows
    row_ids = np.arange(0, weights.size, shard_rows)

    def make_zero_gradients(_, lookup_weights):
        return encode_gradient_chunks(
            shard_rows, row_ids, 0.0 * lookup_weights(row_ids), np.ones(len(row_ids))
        )

    def list_shuffle_files():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("*.data")
        }

    # Disable these settings so that shuffle files are retained after the write that reads them.
    monkeypatch.setattr("tillflow.llm.tasks.settings", lambda *_: nullcontext())
    existing_files = list_shuffle_files()
    with weights.map_blocks(
        spark.range(1), lambda _: row_ids, make_zero_gradients, CHUNK_SCHEMA
    ) as gradients:
        weights.updated(gradients, lambda old_weights, *_: old_weights)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < stored_bytes / 10
    )


def test_scores_are_independent_of_training_passes_and_bucket_count(spark, monkeypatch):
    rng = random.Random(8)
    docs = make_documents_df(
        spark, [(doc_id, random_text(rng, 30)) for doc_id in range(200)]
    ).repartition(8, "doc_id")
    existing_tables = spark.catalog.listTables()
    expected = collect_rows(maxent.train(docs, updates=2).score(docs))
    monkeypatch.setattr("tillflow.llm.weight_shards.BROADCAST_ROWS", 0)
    monkeypatch.setattr("tillflow.llm.weight_shards._FEWEST_SHARD_ROWS", 1)
    monkeypatch.setattr("tillflow.llm.maxent._TRAINING_PASSES", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        model = maxent.train(docs, updates=2)
    assert sorted(collect_rows(model.score(docs))) == sorted(expected)
    assert spark.catalog.listTables() == existing_tables


def test_training_and_scoring_handle_empty_input(spark):
    model = maxent.train(make_documents_df(spark, []), hashed_rows=64, updates=1)
    assert collect_rows(model.score(make_documents_df(spark, []))) == []
    assert_rows_equal(
        model.score(make_documents_df(spark, [(1, "a b")])).select(*BASE_COLUMNS),
        [(1, 3, 0, 0.0)],
    )


def test_query_has_exact_base_scores_and_beats_them_on_held_out_documents(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_rows_equal(scores.select(BASE_COLUMNS), expected_base_rows(train_rows, rows))
    held_out = scores.filter(scores["held_out"]).to_pydict()
    assert len(held_out["doc_id"]) == len(rows) - len(train_rows)
    assert set(held_out["train_tokens"]) == {
        sum(row[1] for row in expected_base_rows([], train_rows))
    }
    assert sum(held_out["score"]) > 0.97 * sum(held_out["base_score"])
