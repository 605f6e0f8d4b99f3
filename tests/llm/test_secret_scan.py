import hashlib
import random
import re

import pytest

from fundtide.llm import queries, secret_scan
from fundtide.llm.secret_scan import (
    RULES,
    SecretRule,
    build_trigram_index,
    find_secrets,
    redact_secrets,
)
from fundtide.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
)

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
SECRETS_BY_PROVIDER = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJx.eyJx.xx",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "ftp://user:xxxx@host",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\n" + "x" * 64,
}
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f'😀 é\0 TOKEN = "{HEX}" and ApiKey:{ACCESS}.'),
    (2, f"token=token: abcdefgh {HEX[:23]} {ACCESS[:-1]} to\N{KELVIN SIGN}en=abcdefgh"),
    (3, f"passwd'  :  'abc/def' {ACCESS}{HEX}"),
    (3, f"passwd'  :  'abc/def' {ACCESS}{HEX}"),
    (3, f"another text under that id {HEX}"),
    (None, "secret=without-an-id"),
    (4, generate_text(4, 30_000) + f" ü api_key={HEX}" * 300),
]


def reference_secret_spans(text, group=1):
    assignment_prefix = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = [
        ("assign", assignment_prefix + "([A-Za-z0-9+/_.=-]+)", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    results = (
        t in text if isinstance(t, str) else matches_query(t, text) for t in query.terms
    )
    return all(results) if query.operator == "AND" else any(results)


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query(r"AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query(r"gh[po]_\w+").trigrams() == {"ghp", "hp_", "gho", "ho_"}
    assert not matches_query(build_trigram_query("abc.*(def|ghi)+"), "abc de")
    assert (
        build_trigram_query("[0-9a-f]{24,}")
        == build_trigram_query("abc|d")
        == MATCH_ALL
    )
    assert [rule.kind for rule in RULES if rule.query() == MATCH_ALL] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    templates = [
        "{}{}",
        "{}{}",
        "(?:{}|{})",
        "(?:{})?{}",
        "({})+{}",
        "(?:{}){{2,3}}{}",
        "(?i:{}){}",
    ]

    def generate_regex(depth):
        if not depth:
            return rng.choice(
                ["a", "B", "abc", "ca", "[ab]", "[^a]", ".", "(?=a)", "é", "bca"]
            )
        return rng.choice(templates).format(
            generate_regex(depth - 1), generate_regex(rng.randrange(depth))
        )

    texts = [
        "".join(rng.choices(["a", "b", "B", "c", "é", "abc"], k=9)) for _ in range(200)
    ]
    for regex in (generate_regex(3) for _ in range(400)):
        query = build_trigram_query(regex)
        assert all(
            matches_query(query, text.lower())
            for text in texts
            if re.search(regex, text)
        ), regex


def test_edge_cases_match_reference(spark, many_partitions):
    docs = make_documents(spark, ROWS)
    actual = secret_scan.group_secrets_by_document(docs, find_secrets(docs)).collect()
    assert_rows_equal(
        [
            (doc_id, [(s.kind, s.start, s.end) for s in spans])
            for doc_id, spans in actual
        ],
        [(doc_id, reference_secret_spans(text)) for doc_id, text in ROWS],
    )


def test_prebuilt_index_determines_candidate_documents(spark):
    docs = make_documents(
        spark, [*enumerate(SECRETS_BY_PROVIDER.values()), (50, ACCESS), (51, HEX)]
    )
    actual = find_secrets(docs, index=build_trigram_index(docs.filter("doc_id < 50")))
    assert_rows_equal(
        actual.select("doc_id", "kind"), [*enumerate(SECRETS_BY_PROVIDER), (51, "hex")]
    )


@pytest.mark.parametrize(
    "rule", [SecretRule("own", "[0-9]+", "(pin|code) "), SecretRule("own", "[0-9]+")]
)
def test_handles_all_or_no_rules_having_trigrams(spark, rule):
    actual = find_secrets(make_documents(spark, [(1, "my pin 1234")]), [rule])
    assert_rows_equal(actual.select("kind", "start", "end"), [("own", 7, 11)])


def test_redaction_replaces_only_secrets(spark):
    def reference_redact(text):
        parts, cursor = [], 0
        for _, start, end in reference_secret_spans(text):
            parts += [text[cursor:start], "[REDACTED]"] * (start >= cursor)
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    docs = make_documents(spark, ROWS)
    actual = redact_secrets(docs, find_secrets(docs))
    assert actual.dtypes == docs.dtypes
    assert_rows_equal(
        actual,
        make_documents(
            spark, [(doc_id, reference_redact(text)) for doc_id, text in ROWS]
        ),
    )


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert redact_secrets(docs, find_secrets(docs)).collect() == []


def test_secret_spans_query_matches_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        spans = ",".join(
            "%s:%d:%d" % span for span in reference_secret_spans(text, group=0)
        )
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_spans(spark, data_dir), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'é token = "{HEX}"'), (2, f"secret=short ApiKey:{ACCESS}")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 1, 1, 0, "assign:13:40,access:20:40"),
    ]
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        [
            (*row, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for *row, spans in expected
        ],
    )
