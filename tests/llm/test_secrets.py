"""Test the indexed secret scan against a full scan of every text with every rule."""

import hashlib
import operator
import random
import re

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm import queries, secrets
from tillflow.llm.trigram_query import build_trigram_query

# All credentials here are fake test values.
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'🙂 é token = "{HEX}" and {HEX[:23]} and {HEX[:24]}',
    "PassWord:'hunter22' passwd=short API_KEY  =  abc.def apikey\":\"x+y/z=1",
    "token=token: abcdefgh, secret=\nabcdefgh, \u017fecret=abcdefgh, to\u212aen=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X' * 16}{HEX}\ufeff after akia{'x' * 16}",
    f"-----BEGIN TEST PRIVATE KEY-----\n{'QUJD' * 12}\n-----END TEST PRIVATE KEY-----",
    f"ghp_{'Z' * 36} xoxb-{'0' * 12} rk_live_{'Z' * 16} AIza{'Z' * 35}",
    f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9} https://someone:madeup@example.com/",
    HEX,
    f"é {HEX} " * 20_000,
]


def expected_findings(text, rules=secrets.RULES, whole=()):
    spans = (
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    )
    return [
        (rules[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def expected_redaction(text):
    if text is None:
        return None
    secret_positions = {
        pos for _, start, end in expected_findings(text) for pos in range(start, end)
    }
    return "".join(
        (
            "[SECRET]" * (pos - 1 not in secret_positions)
            if pos in secret_positions
            else char
        )
        for pos, char in enumerate(text)
    )


def passes_prefilter(pattern, text):
    query = build_trigram_query(pattern)
    return not query or query.evaluate(
        text.lower().__contains__, operator.and_, operator.or_
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("a_?ke[yz]", {"ake", "a_k", "_ke", "key", "kez"}),
        (r"(one\d+|two)+.(three)?", {"one", "two"}),
        ("[0-9a-f]{24,}", set()),
        ("long|no", set()),
        (r"\p{Alpha}abc", set()),
        ("[a[b]]cd", set()),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams() == trigrams


def test_trigram_prefilter_has_no_false_negatives():
    rng = random.Random(3)

    def random_pattern(depth):
        if not depth:
            return rng.choice(
                ["a", "b", "ab", "abc", "Bca", "[ab]", "[^a]", ".", r"\b", "é"]
            )
        left = random_pattern(depth - 1)
        right = random_pattern(rng.randrange(depth))
        quantifier = rng.choice(["?", "{2}", "{0,2}", "{1,40}" if depth == 1 else ""])
        return rng.choice(
            [left + right] * 3 + [f"({left}|{right})", f"(?:{left}){quantifier}"]
        )

    texts = ["".join(rng.choices("aabbcB é", k=rng.randint(0, 14))) for _ in range(300)]
    excluded_count = 0
    for pattern in (random_pattern(3) for _ in range(60)):
        excluded_texts = [text for text in texts if not passes_prefilter(pattern, text)]
        assert not any(re.search(pattern, text) for text in excluded_texts), pattern
        excluded_count += len(excluded_texts)
    assert excluded_count > 5000


def test_spans_match_full_scan(spark):
    rows = [
        *enumerate(TEXTS_WITH_SECRETS + EDGE_CASE_TEXTS, -3),
        (0, TEXTS_WITH_SECRETS[0]),
        (0, TEXTS_WITH_SECRETS[0]),
        (None, TEXTS_WITH_SECRETS[1]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "bit", "row", "matching", "secrets"
    )
    result_df = secrets.find_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [
        (
            doc_id,
            [
                dict(zip(("kind", "start", "end"), span))
                for span in expected_findings(text)
            ],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "secrets"), expected)
    assert {span["kind"] for _, spans in expected for span in spans} == {
        rule.kind for rule in secrets.RULES
    }


def test_redaction_masks_exact_secret_spans(spark):
    rows = list(enumerate(TEXTS_WITH_SECRETS + EDGE_CASE_TEXTS))
    redacted_df = secrets.redact_secrets(
        with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    )
    assert_rows_equal(
        redacted_df,
        [(doc_id, expected_redaction(text), "clash") for doc_id, text in rows],
    )


def test_stored_index_determines_which_documents_are_scanned(spark, tmp_path):
    rules = [
        secrets.SecretRule("pin", r"pin (\d+)", 1),
        secrets.SecretRule("digits", r"\d{4}"),
    ]
    indexed_docs_df = make_documents_df(spark, [(1, "PIN 1234"), (2, "nothing")])
    secrets.build_trigram_index(indexed_docs_df).write.parquet(
        index_path := str(tmp_path / "index")
    )
    docs_df = make_documents_df(spark, [(1, "pin 1234"), (2, "pin 1234")])
    result_df = secrets.find_secrets(docs_df, rules, spark.read.parquet(index_path))
    assert_rows_equal(
        result_df.select("doc_id", "secrets.kind"),
        [(1, ["pin", "digits"]), (2, ["digits"])],
    )


def test_redacting_empty_input_produces_no_rows(spark):
    assert collect_rows(secrets.redact_secrets(make_documents_df(spark, []))) == []


def test_query_matches_full_scan_without_python_udfs(spark, sample_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def expected_row(doc_id, text):
        base_spans = expected_findings(
            text, secrets.BASE_RULES, whole=secrets.BASE_RULES
        )
        counts = (
            sum(span[0] == rule.kind for span in base_spans)
            for rule in secrets.BASE_RULES
        )
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (
            doc_id,
            *counts,
            digest,
            format_spans(expected_findings(text, whole=secrets.BASE_RULES)),
        )

    result_df = queries.secret_spans(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(result_df, [expected_row(*row) for row in rows])
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'🙂 token = "{HEX}"'), (2, "password = short")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("n_assign", "spans", "base_sha256"),
        [
            (count, spans, hashlib.sha256(spans.encode()).hexdigest())
            for count, spans in [(1, "assign:2:43,hex:11:43"), (0, "")]
        ],
    )
