"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The procedure is "learn then test" (Angelopoulos et al., 2021). A third of the labelled documents
is used to propose a sequence of increasingly strict cutoffs. The good documents among the rest form
the holdout, which determines how many cutoffs apply to each stratum: they are accepted while the
exact binomial bound on its false rejection rate stays within the limit. Fixed-sequence testing,
which stops at the first failure, needs no multiple-testing correction; the significance level is
split equally across strata (Bonferroni).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.binomial import clopper_pearson_upper_bound
from tillflow.llm.tasks import Columns, map_batches, materialize
from tillflow.llm.text_measures import COUNT_COLUMNS, compute_text_metrics
from tillflow.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Each rule checks one ratio, given as (numerator, denominator), that is high in low-quality text.
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_runs": ("n_repeat_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
_GOOD_WEIGHT = 4
_MIN_GAIN = 2
_CUTOFF_MULTIPLIERS = (4, 2, 1.5, 1)


class Cutoff(NamedTuple):
    """Rejects documents whose ratio for ``rule`` exceeds ``percent``."""

    rule: str
    percent: int


@dataclass(frozen=True)
class Thresholds:
    """An ordered list of cutoffs (``ladder``) and how many apply (``rungs``) per ``stratum``.

    ``strata`` also has the number of ``good`` holdout documents, how many of them those cutoffs
    reject (``lose``), and the ``false_rejection_bound``, which is 0 where no cutoff applies.
    """

    ladder: Sequence[Cutoff]
    strata: DataFrame


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the text metrics and a ``base_failed`` flag for each row.

    Regardless of labels, a text fails the base rules if it has fewer than ten words (including null
    and empty texts) or more than 20% of its words are in repeated runs.
    """
    stratum_col = col(stratum).cast("string").alias("stratum")
    metrics = compute_text_metrics(docs.select("doc_id", stratum_col, "text"))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection_rate: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Choose cutoffs for the documents that pass the base rules.

    With probability ``confidence``, all strata simultaneously stay within
    ``max_false_rejection_rate``, provided that the labelled documents are a random sample. A stratum
    with too few labels to show this gets no cutoff. Null is treated as its own stratum. A ``quality``
    of 1 is good and 0 is bad; null labels are ignored, and conflicting labels resolve to the highest.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("quality") > 0).alias("good"))
    labelled = materialize(
        metrics.where(~col("base_failed")).distinct().join(doc_labels, "doc_id")
    )
    is_train = pmod(xxhash64("doc_id"), 3) == 0
    cutoffs = _propose_cutoffs(labelled.where(is_train))
    holdout = labelled.where(~is_train & col("good"))
    return Thresholds(
        cutoffs,
        materialize(
            _certify_cutoffs(holdout, cutoffs, max_false_rejection_rate, 1 - confidence)
        ),
    )


def apply_thresholds(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the ``kept`` flag, the ``rejected_by`` rule and the stratum's false rejection bound."""
    rules = array(*(lit(cutoff.rule) for cutoff in thresholds.ladder)).cast(
        "array<string>"
    )
    first_failed = _first_failed_cutoff(thresholds.ladder)
    reason = when(col("base_failed"), "base").when(
        first_failed < col("rungs"), get(rules, first_failed)
    )
    return lookup_join(metrics, thresholds.strata, ["stratum"], "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
        "stratum",
        zeroifnull("false_rejection_bound").alias("false_rejection_bound"),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection_rate: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute metrics, then calibrate and apply thresholds to every row, including duplicates."""
    metrics = materialize(compute_quality_metrics(docs, stratum))
    return apply_thresholds(
        metrics,
        calibrate_thresholds(metrics, labels, max_false_rejection_rate, confidence),
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` has any rejected row, preserving all columns."""
    rejected = materialize(
        quality_results.where(~col("kept")).select("doc_id").distinct()
    )
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti"
    )


def _rule_percent(rule: str) -> Column:
    numerator, denominator = RATIO_RULES[rule]
    return expr(f"int(ceil(100 * ({numerator}) / greatest({denominator}, 1)))")


def _first_failed_cutoff(cutoffs: Sequence[Cutoff]) -> Column:
    """Return the index of the first cutoff that rejects a document, or ``len(cutoffs)`` if none does."""
    failed_indices = (
        when(_rule_percent(rule) > percent, idx)
        for idx, (rule, percent) in enumerate(cutoffs)
    )
    return coalesce(*failed_indices, lit(len(cutoffs)))


def _propose_cutoffs(labelled: DataFrame) -> list[Cutoff]:
    """Select cutoffs greedily by marginal gain, and precede them with more lenient versions."""
    selected: list[Cutoff] = []
    while rules := [rule for rule in RATIO_RULES if rule not in dict(selected)]:
        best = _find_best_cutoff(
            labelled.where(_first_failed_cutoff(selected) == len(selected)), rules
        )
        if best is None:
            break
        selected.append(best)
    cutoffs = (
        Cutoff(rule, round(percent * multiplier))
        for multiplier in _CUTOFF_MULTIPLIERS
        for rule, percent in selected
    )
    return [cutoff for cutoff in dict.fromkeys(cutoffs) if cutoff.percent < 100]


def _find_best_cutoff(labelled: DataFrame, rules: Sequence[str]) -> Cutoff | None:
    """Return the cutoff with the highest gain, taking the middle of the widest range of ties."""
    histogram = (
        labelled.select("good", posexplode(array(*map(_rule_percent, rules))))
        .groupBy("pos", "col")
        .agg(F.sum(when(col("good"), -_GOOD_WEIGHT).otherwise(1)))
    )
    gains = np.zeros((len(rules), 101), np.int64)
    for rule_idx, percent, gain in histogram.collect():
        gains[rule_idx, :percent] += gain
    if gains.max() < _MIN_GAIN:
        return None
    is_best = gains == gains.max()
    rule_idx = is_best.sum(axis=1).argmax()
    percents = np.flatnonzero(is_best[rule_idx])
    return Cutoff(rules[rule_idx], int(percents[len(percents) // 2]))


def _certify_cutoffs(
    holdout: DataFrame,
    cutoffs: Sequence[Cutoff],
    max_false_rejection_rate: float,
    alpha: float,
) -> DataFrame:
    first_failed = _first_failed_cutoff(cutoffs)
    false_rejections = array(
        *(count_if(first_failed < n_cutoffs) for n_cutoffs in range(len(cutoffs) + 1))
    )
    strata = holdout.groupBy("stratum").agg(
        count("*").alias("good"), false_rejections.alias("losses")
    )
    alpha_per_stratum = alpha / max(strata.count(), 1)

    def certify_stratum(stratum: str | None, good: int, losses: list[int]) -> tuple:
        bounds = (
            clopper_pearson_upper_bound(n_rejected, good, alpha_per_stratum)
            for n_rejected in losses[1:]
        )
        passed = [
            0.0,
            *takewhile(lambda bound: bound <= max_false_rejection_rate, bounds),
        ]
        return stratum, len(passed) - 1, good, losses[len(passed) - 1], passed[-1]

    def certify_batch(batch: pa.RecordBatch) -> Columns:
        columns = zip(*(certify_stratum(**row) for row in batch.to_pylist()))
        return dict(
            zip(("stratum", "rungs", "good", "lose", "false_rejection_bound"), columns)
        )

    schema = (
        "stratum string, rungs int, good long, lose long, false_rejection_bound double"
    )
    return map_batches(strata, certify_batch, schema)
