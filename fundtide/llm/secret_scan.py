"""Detect and redact credentials with a trigram inverted index, using only built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.llm.corpus import TEXT_KEY_EXPR, select_texts, join_findings
from fundtide.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one `kind` of secret: a `secret` regex and its required prefix, `lead`.

    Matches are leftmost and non-overlapping. Secrets shorter than `min_length` are dropped after
    matching. Patterns must behave the same in Java and Python and must not use numbered
    backreferences.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1

    def query(self) -> TrigramQuery:
        return build_trigram_query(f"(?:{self.lead})(?:{self.secret})")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common credential types.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=~-]{20,}", lead=r"Bearer\x20"),
    SecretRule("url_password", r"[^\x00-\x20/@]+(?=@)", lead=r"://[^\x00-\x20/@:]+:"),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]{40,}",
        lead=r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES
PLACEHOLDER = "[REDACTED]"

_DOCUMENT_KEY = ["doc_id", "text_key"]


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build (`trigram`, `doc_id`) postings from the byte trigrams of the lowercased texts.

    A full index can be persisted and reused with any rules. If the rules are known in advance,
    pass their `trigrams` to build a much smaller index.
    """
    lowercased = select_texts(docs).selectExpr("doc_id", "binary(lower(text)) AS bytes")
    positions = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(1, length(bytes) - 2))) AS at"
    )
    postings = positions.selectExpr(
        "string(substring(bytes, at, 3)) AS trigram", "doc_id"
    )
    if trigrams is not None:
        postings = postings.filter(col("trigram").isin(*sorted(trigrams)))
    return postings.distinct()


def find_candidates(index: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each `doc_id` that satisfies any of `queries`, with the matching rule IDs in `rules`."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    flag_names = {trigram: f"has_{i}" for i, trigram in enumerate(trigrams)}
    flag_aggs = (
        bool_or(col("trigram") == trigram).alias(name)
        for trigram, name in flag_names.items()
    )
    postings = index.filter(col("trigram").isin(*trigrams))
    match_exprs = (
        f"if({query.sql(flag_names.get)}, {rule_id}, NULL)"
        for rule_id, query in queries.items()
    )
    rules_expr = f"array_compact(array({', '.join(match_exprs)})) AS rules"
    doc_flags = postings.groupBy("doc_id").agg(*flag_aggs)
    return doc_flags.selectExpr("doc_id", rules_expr).filter("size(rules) > 0")


def _get_candidate_texts(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return one row per (text, `rule`) pair that the index cannot prune."""
    queries = dict(enumerate(rule.query() for rule in rules))
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rule_ids_expr = f"array({', '.join(str(rule_id) for rule_id in queries if rule_id not in indexed_queries)})"
    texts = select_texts(docs, f"{TEXT_KEY_EXPR} AS text_key")
    if indexed_queries:
        if index is None:
            index = build_trigram_index(
                docs, TrigramQuery("OR", tuple(indexed_queries.values())).trigrams()
            )
        candidates = lookup(
            find_candidates(index, indexed_queries).toDF("candidate_id", "rules")
        )
        texts = texts.join(candidates, expr("doc_id <=> candidate_id"), "left")
        rule_ids_expr = f"concat({rule_ids_expr}, coalesce(rules, array()))"
    return texts.selectExpr(*_DOCUMENT_KEY, "text", f"explode({rule_ids_expr}) AS rule")


def _split_on_secrets(rules: Sequence[SecretRule]) -> Column:
    """Split the text by the row's `rule` into repeating (unmatched text, prefix, secret) segments."""
    text = replace("text", lit("\0"), lit("\1"))
    delimited_texts = (
        when(
            col("rule") == rule_id,
            regexp_replace(
                text,
                f"(?<lead>{rule.lead})(?<secret>{rule.secret})",
                "\0${lead}\0${secret}\0",
            ),
        )
        for rule_id, rule in enumerate(rules)
    )
    return split(coalesce(*delimited_texts), "\0")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret with `doc_id`, `text_key`, `rule` (its index), `kind` and offsets.

    `start` and `end` are code point offsets, and `byte_start` and `byte_end` are byte offsets; end
    offsets are exclusive. `match_start` is the code point offset of the full match, including its
    prefix. Secrets from different rules may overlap. Secrets in duplicate rows are reported once.

    A rule runs only on documents whose postings satisfy its trigram query, or on all documents if
    it has no required trigrams. If `index` is not provided, one is built for the rules' trigrams.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    split_texts = _get_candidate_texts(docs, rules, index).withColumn(
        "pieces", _split_on_secrets(rules)
    )
    sizes_expr = """transform(
        slice(pieces, 1, size(pieces) - 1),
        (piece, i) -> struct(i AS place, length(piece) AS chars, octet_length(piece) AS bytes)
    )"""
    segments = split_texts.selectExpr(
        *_DOCUMENT_KEY, "rule", f"inline({sizes_expr})"
    ).distinct()
    running_window = "OVER (PARTITION BY doc_id, text_key, rule ORDER BY place)"
    with_offsets = with_sql_columns(
        segments,
        end=f"sum(chars) {running_window}",
        byte_end=f"sum(bytes) {running_window}",
        lead_chars=f"lag(chars) {running_window}",
    )
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    return with_offsets.filter(
        (col("place") % 3 == 2) & (col("chars") >= min_length)
    ).select(
        *_DOCUMENT_KEY,
        "rule",
        lit([rule.kind for rule in rules])[col("rule")].alias("kind"),
        expr("end - chars AS start"),
        "end",
        expr("byte_end - bytes AS byte_start"),
        "byte_end",
        expr("end - chars - lead_chars AS match_start"),
    )


def group_secrets_by_document(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and any `spans` from `find_secrets`, sorted by start, then rule."""
    spans_expr = "sort_array(collect_list(struct(start, rule, end, kind)))"
    joined = join_findings(docs, aggregate(secrets, _DOCUMENT_KEY, spans=spans_expr))
    return joined.selectExpr("row.doc_id", "coalesce(spans, array()) AS spans")


def redact_secrets(
    docs: DataFrame, secrets: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `docs` with `placeholder`.

    Rows without secrets pass through unchanged, including those with null text. If there is an
    `n_chars` column, it is recomputed for redacted rows.
    """
    preceding_window = (
        "OVER (PARTITION BY doc_id, text_key ORDER BY byte_start, rule "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    gaps_expr = (
        "collect_list(struct(reach, byte_start)) FILTER (WHERE byte_start >= reach)"
    )
    gaps = aggregate(
        with_sql_columns(
            secrets, reach=f"coalesce(max(byte_end) {preceding_window}, 0)"
        ),
        _DOCUMENT_KEY,
        gaps=f"sort_array({gaps_expr})",
        tail="max(byte_end)",
    )
    joined = with_sql_columns(
        join_findings(docs, gaps), bytes="binary(make_valid_utf8(row.text))"
    )
    clean_segments = expr("""array_append(
            transform(gaps, g -> string(substring(bytes, g.reach + 1, g.byte_start - g.reach))),
            string(substring(bytes, tail + 1)))""")
    joined = joined.withColumn("redacted", array_join(clean_segments, placeholder))
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", coalesce(length("redacted").cast(n_chars_type), "row.n_chars")
        )
    return joined.select(row.alias("row")).select("row.*")
