"""Classify URLs by allow and block rules, using a blocked Bloom filter before an exact hash join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.llm.texts import splitmix64, sizes_to_offsets

BITS_PER_RULE = 16
MAX_FILTER_BYTES = 64 << 20

# Each block is one cache line of eight 64-bit words, and a key sets one bit per word.
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
# Percent-encodings of the unreserved characters: letters, digits and `-._~`.
_UNRESERVED_ESCAPE_PATTERN = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def _locate_bits(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and its bit mask for every word in that block."""
    bit_fields = splitmix64(hashes)[:, None] >> np.arange(
        0, 6 * len(_WORD_COLUMNS), 6, dtype=np.uint64
    )
    return hashes % num_blocks, np.uint64(1) << (bit_fields & np.uint64(63))


def build_bloom_filter(keys: DataFrame, num_blocks: int) -> np.ndarray:
    """Build a blocked Bloom filter from the 64-bit `hash` column, as an array with a row per block."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, masks = _locate_bits(batch["hash"].to_numpy(), num_blocks)
            yield pa.record_batch(
                [block_ids, *masks.view(np.int64).T], ["block", *_WORD_COLUMNS]
            )

    key_masks = keys.mapInArrow(
        compute_bit_masks,
        ", ".join(f"{name} BIGINT" for name in ["block", *_WORD_COLUMNS]),
    )
    populated_blocks = aggregate(
        key_masks, ["block"], **{word: f"bit_or({word})" for word in _WORD_COLUMNS}
    ).toArrow()
    bloom_filter = np.zeros((num_blocks, len(_WORD_COLUMNS)), np.int64)
    bloom_filter[populated_blocks["block"].to_numpy()] = np.column_stack(
        populated_blocks.select(_WORD_COLUMNS).columns
    )
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    block_ids, masks = _locate_bits(hashes, len(bloom_filter))
    return (bloom_filter[block_ids] & masks == masks).all(axis=1)


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPERCASE}', '{_UPPERCASE.lower()}')"


def _split_urls(pages: DataFrame) -> DataFrame:
    extract_group = f"regexp_extract(coalesce(string(url), ''), '{_URL_PARTS_PATTERN}', {{}})".format
    return pages.selectExpr(
        "page_id",
        f"{_ascii_lower(extract_group(1))} AS host",
        f"{extract_group(2)} AS path",
    )


def _expand_url_forms(urls: DataFrame) -> DataFrame:
    """Return a row for each original URL (`as_written`), plus one for its canonical form if different."""
    decoded_path_expr = f"""url_decode(
        replace(regexp_replace(path, '%(?!{_UNRESERVED_ESCAPE_PATTERN})', '%25'), '+', '%2B'))"""
    resolved_path_expr = """if(
        plain RLIKE '/[./]',
        aggregate(
            split(plain, '/'),
            '',
            (kept, step) -> CASE
                WHEN step = '..' THEN regexp_replace(kept, '[^/]+/?$', '')
                ELSE concat(rtrim('/', kept), '/', if(step = '.', '', step)) END),
        if(plain = '', '/', plain))"""
    hostname_expr = (
        r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?\z', '')"
    )
    canonical = with_sql_columns(
        with_sql_columns(urls, plain=decoded_path_expr),
        bare=hostname_expr,
        resolved=resolved_path_expr,
    )
    url_forms = canonical.selectExpr(
        "host",
        "path",
        "stack(2, true, host, path, false, bare, resolved) AS (as_written, h, p)",
    )
    return url_forms.filter("as_written OR h != host OR p != path")


def _find_candidate_keys(
    url_forms: DataFrame, rules_by_key: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Explode each URL form into the join keys (domain suffix, path prefix) that pass the Bloom filter."""
    num_rules, label_counts, path_lengths = rules_by_key.selectExpr(
        "count(*)",
        "collect_set(size(split(key.host, '[.]')))",
        "collect_set(length(key.path))",
    ).first()
    filter_bytes = min(num_rules * BITS_PER_RULE / 8, max_filter_bytes)
    num_blocks = max(1, math.ceil(filter_bytes / _BLOCK_BYTES))
    bloom_filter = build_bloom_filter(
        rules_by_key.selectExpr("xxhash64(key) AS hash"), num_blocks
    )
    broadcast_filter = url_forms.sparkSession.sparkContext.broadcast(bloom_filter)

    @arrow_udf("array<boolean>")
    def probe(hashes: pa.Array) -> pa.Array:
        passed = might_contain(broadcast_filter.value, hashes.flatten().to_numpy())
        return pa.ListArray.from_arrays(
            sizes_to_offsets(hashes.value_lengths().to_numpy()), passed
        )

    def filter_at_most(values: list[int], limit_expr: str) -> Column:
        return F.filter(
            lit(values).cast("array<int>"), lambda x: x <= F.expr(limit_expr)
        )

    with_key_lengths = url_forms.withColumns(
        {
            "labels": filter_at_most(label_counts, "size(split(h, '[.]'))"),
            "lengths": filter_at_most(path_lengths, "length(p)"),
        }
    )
    keys_expr = """flatten(transform(labels, n -> transform(
        lengths, m -> struct(substring_index(h, '.', -n) AS host, left(p, m) AS path))))"""
    probed = with_sql_columns(with_key_lengths, keys=keys_expr).withColumn(
        "passed", probe(F.expr("transform(keys, key -> xxhash64(key))"))
    )
    candidate_key_expr = "explode(filter(keys, (key, place) -> passed[place])) AS key"
    return probed.selectExpr("host", "path", "as_written", candidate_key_expr)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, the `rule` matching its `url`, and its `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block); rules with a null in any
    of them are ignored. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by the longer host and then in
    favor of block. A URL that is null or lacks `://` has an empty host and path. Duplicate pages
    produce duplicate rows.

    If no rule matches the original URL, `rule` is null and matching falls back to the canonical
    form, which removes the userinfo, port, trailing dot, unnecessary percent-encoding, dot segments
    and duplicate slashes. A rule that matches this form is returned as `canonical_rule` and
    determines the verdict. If there is still no match, the verdict is `default`.

    Only keys that pass the Bloom filter are joined to the rules. The filter is capped at
    `max_filter_bytes`: a larger rule set raises the false positive rate but does not affect results.
    """
    keyed_rules = rules.dropna(subset=["host", "path", "verdict"]).selectExpr(
        f"struct({_ascii_lower('host')} AS host, path) AS key", "verdict"
    )
    rules_by_key = lookup(
        aggregate(keyed_rules, ["key"], verdict="max(verdict)"),
        otherwise="shuffle_hash",
    )
    urls = _split_urls(pages)
    matches = _find_candidate_keys(
        _expand_url_forms(urls), rules_by_key, max_filter_bytes
    ).join(rules_by_key, "key")
    best_matches = aggregate(
        with_sql_columns(matches, rule="concat(key.host, key.path)"),
        ["host", "path"],
        best="max(struct(as_written, length(rule), length(key.host), rule, verdict))",
    )
    return urls.join(lookup(best_matches), ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.expr("if(best.as_written, best.rule, NULL) AS rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        F.expr("if(best.as_written, NULL, best.rule) AS canonical_rule"),
    )
