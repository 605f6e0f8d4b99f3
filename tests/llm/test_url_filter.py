import random
import re

import numpy as np
import pytest

from fundtide.llm import queries, url_filter
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import ascii_lower, read_parquet_rows

RULES = [(rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES]


def reference_url_verdicts(pages, rules):
    for page_id, url in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[
            2:
        ]


def run_url_filter(spark, pages, rules=RULES, **options):
    pages = table(
        spark, "page_id BIGINT, url STRING, host STRING, rule STRING, key STRING", pages
    )
    rules = table(spark, "host STRING, path STRING, verdict STRING", rules)
    return url_filter.classify_urls(pages, rules, **options)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS hash", "id")
    bloom_filter = url_filter.build_bloom_filter(keys.filter("id < 3200"), 100)
    hits = url_filter.might_contain(bloom_filter, keys.toArrow()["hash"].to_numpy())
    assert hits[:3200].all() and np.mean(hits[3200:]) < 0.005


def test_edge_case_urls_match_reference(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com?x=/",
        "http://.com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://example.com/EN/",
        "x://a.net/es/é\n?/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://É.org/?u=http://a.net/es/",
        "http://a.net/es",
    ]
    pages = [*enumerate(urls), (None, "http://net/fr/" + "x/" * 50_000), (7, urls[7])]
    actual = run_url_filter(
        spark, pages, [*RULES, *RULES, (None, "/", "block"), ("org", None, "block")]
    )
    assert_rows_equal(
        actual.drop("canonical_rule"), reference_url_verdicts(pages, RULES)
    )


def test_blocks_non_canonical_variants_of_blocked_url(spark):
    urls = [
        "http://a.net:80/es/",
        "http://me@net./es/",
        "http://a.net/%65s/1+1%",
        "x://net//es/",
    ]
    urls += ["http://a.net/x/.././es/y", "http://a.net/%2e%2E/es/"]
    actual = run_url_filter(spark, enumerate([*urls, "http://a.net/es%2Fx"]))
    expected = [(None, "block", "net/es/")] * len(urls) + [(None, "allow", None)]
    assert_rows_equal(actual.select("rule", "verdict", "canonical_rule"), expected)


@pytest.mark.parametrize("max_filter_bytes", [url_filter.MAX_FILTER_BYTES, 1])
def test_join_removes_bloom_filter_false_positives(
    spark, many_partitions, max_filter_bytes
):
    rng = random.Random(1)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "bb", "c", "d"], k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, max_parts)))

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [(n, "https://" + "".join(generate_host_and_path(5))) for n in range(1000)]
    actual = run_url_filter(spark, pages, rules, max_filter_bytes=max_filter_bytes)
    assert_rows_equal(
        actual.drop("canonical_rule"), reference_url_verdicts(pages, rules)
    )


def test_empty_inputs(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, [(1, "http://a.com/")], [], default="block")
        .first()
        .verdict
        == "block"
    )


def test_url_verdicts_query_matches_reference(spark, data_dir):
    expected = reference_url_verdicts(
        read_parquet_rows(data_dir, "pages", "page_id", "url"), RULES
    )
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir).drop("canonical_rule"), expected
    )
