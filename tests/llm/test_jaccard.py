"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tillflow.llm import jaccard, queries


def get_shingles(text, width=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width=5, threshold=Fraction(4, 5)):
    shingle_sets = [get_shingles(text, width) for text in texts]
    return {
        (a, b): len(x & y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def expected_groups(texts):
    group_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts):
        min_id, max_id = sorted((group_ids[a], group_ids[b]))
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return [
        (doc_id, len(get_shingles(text)), group_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["red", "green", random_text(rng, 1)]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build duplicates, an edit chain, borderline variants (no original) and a shared passage."""
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 90)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "again again again again again",
        *edit_chain,
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(90)),
        *(f"{apply_random_edits(rng, original, 1)} {passage}" for _ in range(60)),
        *(f"{random_text(rng, rng.randint(1, 30))} {passage}" for _ in range(50)),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("tile_side", [jaccard.TILE_SIDE, 16])
def test_duplicate_groups_match_brute_force(spark, texts, monkeypatch, tile_side):
    monkeypatch.setattr(jaccard, "TILE_SIDE", tile_side)
    groups_df = jaccard.find_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    )
    assert_rows_equal(groups_df, expected_groups(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"),
    [(5, Fraction(4, 5), 8), (2, Fraction(1, 2), 3)],
)
def test_join_finds_all_similar_pairs(spark, texts, width, threshold, fragments):
    result = jaccard.jaccard_join(
        make_documents_df(spark, enumerate(texts)), width, threshold, fragments
    )
    shingle_sets = [get_shingles(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert_rows_equal(
        result.members, zip(range(len(shingle_sets)), map(len, shingle_sets), class_ids)
    )
    expected = [
        (a, b, overlap, overlap / len(shingle_sets[a] | shingle_sets[b]))
        for (a, b), overlap in brute_force_similar_pairs(
            texts, width, threshold
        ).items()
        if class_ids[a] == a and class_ids[b] == b
    ]
    assert_rows_equal(result.links, expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = enumerate(
        [
            make_text("a", 104),
            make_text("a", 84),
            make_text("b", 104),
            make_text("b", 83),
        ]
    )
    expected = [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)]
    assert_rows_equal(
        jaccard.find_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A  B"), (None, "c"), (2, None), (3, None)]
    rows += [(9, "x"), (9, "y")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "place", "row", "component_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        docs, jaccard.find_duplicate_groups(docs)
    )
    assert deduplicated_df.columns == docs.columns
    expected = [(2, None), (3, None), (5, "a b"), (9, "y"), (None, "c")]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(jaccard.find_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_results_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
