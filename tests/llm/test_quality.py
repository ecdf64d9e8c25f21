"""Test text metrics against a Python reference and check the calibrated cutoffs' error bound."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tillflow.llm import quality, queries
from tillflow.llm.binomial import clopper_pearson_upper_bound
from tillflow.sources.tables import read_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_row(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def make_corpus_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.mark.parametrize(("errors", "trials"), [(0, 59), (3, 100), (40, 700), (9, 10)])
def test_binomial_cdf_at_upper_bound_equals_alpha(errors, trials):
    rate = clopper_pearson_upper_bound(errors, trials, 0.05)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert sum(terms) == pytest.approx(0.05)


def test_edge_case_metrics_match_and_only_base_rules_apply_without_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a b c d e f g h i j"),
        (20, "a b c d e f g h i j"),
    ]
    rows += [(None, "# *"), (21, "a b c d e " * 2 + random_text(random.Random(0), 40))]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [(*row, None) for row in rows]),
        "kept",
        "n_words",
        "stratum",
    )
    verdicts_df = quality.evaluate_quality(
        docs_df, make_labels_df(spark, [(20, None), (None, 1)])
    )
    expected = [expected_base_row(*row) for row in rows]
    assert_rows_equal(
        verdicts_df.select(*BASE_COLUMNS, "base_failed", "kept"),
        [(*r, not r[-1]) for r in expected],
    )
    accepted_df = quality.drop_rejected(docs_df, verdicts_df)
    assert accepted_df.columns == docs_df.columns
    assert_rows_equal(
        accepted_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_cutoff_applies_only_to_strata_that_pass_holdout_validation(spark):
    """Uppercase signals low quality in "plain" but not in "loud"; "rare" has too few labels."""
    rng = random.Random(2)
    doc_specs = (
        [("plain", False, 1)] * 400
        + [("plain", True, 0)] * 300
        + [("rare", False, 1)] * 20
    )
    doc_specs += (
        [("loud", False, 1)] * 270 + [("loud", True, 1)] * 30 + [("rare", True, 0)] * 5
    )
    rows = [
        (
            doc_id,
            random_text(rng, 40).upper() if is_uppercase else random_text(rng, 40),
            lang,
        )
        for doc_id, (lang, is_uppercase, _) in enumerate(doc_specs)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, label) for doc_id, (_, _, label) in enumerate(doc_specs)]
    )
    verdicts_df = quality.evaluate_quality(make_corpus_df(spark, rows), labels_df)
    rejection_counts_df = (
        verdicts_df.where(~col("kept")).groupBy("stratum", "rejected_by").count()
    )
    assert_rows_equal(rejection_counts_df, [("plain", "capitals", 300)])
    assert 0 < verdicts_df.agg(F.max("false_rejection_bound")).first()[0] <= 0.05


def test_calibration_generalizes_to_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    verdicts_df = quality.evaluate_quality(
        docs_df, labels_df.where(~is_held_out)
    ).where(~col("base_failed"))
    grouped_by_label = verdicts_df.join(labels_df.where(is_held_out), "doc_id").groupBy(
        "quality"
    )
    acceptance_rates = dict(
        collect_rows(grouped_by_label.agg(avg(col("kept").cast("int"))))
    )
    assert acceptance_rates[1] >= 0.99
    assert acceptance_rates[0] <= 0.1


def test_empty_input_produces_no_verdicts(spark):
    assert (
        collect_rows(
            quality.evaluate_quality(
                make_corpus_df(spark, []), make_labels_df(spark, [])
            )
        )
        == []
    )


def test_query_metrics_match_python_reference(spark, sample_dir):
    expected = [
        expected_base_row(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, sample_dir).select(
            *BASE_COLUMNS, "base_failed"
        ),
        expected,
    )
