"""Detect and redact credentials using a trigram inverted index and only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Evaluating it against the posting lists
yields candidate documents, and the regex runs only on those. Rules with no required trigrams, such
as a run of hex digits, fall back to a full scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillflow.llm.trigram_query import TrigramQuery, build_trigram_query
from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize_as_parquet

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping, non-empty matches each end with a secret.

    ``group`` is the capture group containing the secret. Secrets with fewer than ``shortest``
    characters are discarded, and the search resumes after the match. With ``whole_match``, the span
    also includes the matched text before the secret, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n]{32,})", 1
    ),
    SecretRule("forge_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", 1, 3),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Map each ``trigram`` in the lowercased UTF-8 texts to the ``documents`` that contain it.

    Each posting is a 64-bit bitmap over one ``block`` of consecutive ids, which avoids skew even
    when a trigram occurs in every text. Filters on ``trigram`` are pushed down below the
    aggregation. The index can be persisted and reused with any rules.
    """
    block, bit = _posting_position()
    lowercase_df = docs.select(block, bit, lower("text").cast("binary")).toDF(
        "block", "bit", "bytes"
    )
    positions = sequence(lit(1), F.length("bytes") - 2)
    return (
        lowercase_df.withColumn("at", explode(when(F.length("bytes") > 2, positions)))
        .groupBy(
            substring("bytes", col("at"), 3).cast("string").alias("trigram"), "block"
        )
        .agg(bit_or("bit").alias("documents"))
    )


def find_candidate_bitmaps(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return a ``matching`` array per ``block``, with one candidate document bitmap per query."""

    def evaluate_query(query: TrigramQuery) -> Column:
        return query.evaluate(
            lambda trigram: zeroifnull(col("postings")[trigram]),
            lambda left, right: left.bitwiseAND(right),
            lambda left, right: left.bitwiseOR(right),
        )

    query_trigrams = sorted(
        {trigram for query in queries for trigram in query.trigrams()}
    )
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "documents"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            array(*map(evaluate_query, queries)).cast("array<long>").alias("matching"),
        )
        .where(exists("matching", lambda bitmap: bitmap != 0))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    into: str = "secrets",
) -> DataFrame:
    """Add or replace the column ``into`` with the secrets found in each row's ``text``.

    Each secret has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Secrets are
    sorted by start, then by rule order, and different kinds may overlap. Null or empty text yields
    no secrets. Duplicate rows and rows with duplicate or null ids are all searched.
    ``index`` is an optional persisted result of ``build_trigram_index`` for these documents.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    index = build_trigram_index(docs) if index is None else index
    block, bit = _posting_position()
    keyed_df = (
        docs.drop(into).select(struct("*"), block, bit).toDF("row", "block", "bit")
    )
    joined_df = lookup_join(
        keyed_df,
        materialize_as_parquet(find_candidate_bitmaps(index, [*queries.values()])),
        ["block"],
        "left",
    )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        text = col("row.text")
        has_match = text.rlike(rule.pattern)
        if rule in queries:
            bitmap = zeroifnull(col("matching")[[*queries].index(rule)])
            has_match = (bitmap.bitwiseAND(col("bit")) != 0) & has_match
        return when(has_match, _match_spans(text, rule, rule_index)).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    kinds = lit([rule.kind for rule in rules])
    spans = sort_array(
        concat(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    secrets = transform(
        spans,
        lambda span: struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return joined_df.select("row.*", secrets.alias(into))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Null text and text without secrets are left unchanged.
    """
    temp_col = "_" * max(map(len, docs.columns)) + "secrets"
    redacted = _mask_spans(col("text"), col(temp_col), mask)
    text = when(size(temp_col) > 0, redacted).otherwise(col("text"))
    return (
        find_secrets(docs, rules, into=temp_col).withColumn("text", text).drop(temp_col)
    )


def _posting_position() -> tuple[Column, Column]:
    """Return a document's posting block and bitmask. Collisions only add extra candidates."""
    return expr("zeroifnull(doc_id) >> 6"), expr("1L << int(zeroifnull(doc_id) & 63)")


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Compute spans from cumulative gap and match lengths, as Spark omits match offsets."""
    pattern = lit(rule.pattern)
    gaps = split(text, rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    offset_deltas = zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return when(F.length(secret) >= rule.shortest, F.length(span_text))

    spans = zip_with(
        _prefix_scan(offset_deltas, lambda x, acc: x + acc),
        zip_with(
            matches, regexp_extract_all(text, pattern, rule.group), get_span_length
        ),
        lambda end, length: struct(end - length, lit(rule_index), end),
    )
    return F.filter(spans.cast(_SPANS_SCHEMA), lambda span: span.start.isNotNull())


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a running sum or maximum with a Hillis-Steele scan: O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0))),
        )

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return _bind_once(numbers.cast("array<int>"), scan)


def _mask_spans(text: Column, secrets: Column, mask: str) -> Column:
    """Join the text between secrets with ``mask``. Fixed-width UTF-32 avoids a scan per slice."""
    running_max_ends = _prefix_scan(secrets.getField("end"), greatest)
    gaps = zip_with(
        array_prepend(running_max_ends, 0),
        array_append(secrets.getField("start"), F.length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, size(secrets))
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(utf32, gap.start * 4 + 1, (gap.end - gap.start) * 4)
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    return _bind_once(
        encode(text, "UTF-32"),
        lambda utf32: array_join(
            transform(valid_gaps, lambda gap: extract_gap(utf32, gap)), mask
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable so Spark does not re-evaluate it on every reference."""
    return transform(array(value), func)[0]
