import random
import zlib
from collections import defaultdict

import pytest

from fundtide.llm import queries
from fundtide.llm.sharding import assign_shards, write_shards
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_parquet_rows


def assert_balanced(assignments, rows, num_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert_rows_equal([(r.doc_id, r.size, r.text_crc32) for r in assignments], expected)
    rows_by_shard = defaultdict(list)
    sizes = [row.size for row in assignments]
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(
            sum(row.size for row in rows_by_shard[shard]) - sum(sizes) / num_shards
        ) <= max(sizes)


def test_shards_match_reference_kd_tree_leaves(spark, many_partitions):
    rng = random.Random(2)
    texts = ("x" * rng.randrange(90) for _ in range(300))
    rows = [(n, text, rng.random(), rng.gauss(0, 9)) for n, text in enumerate(texts)]
    target_bytes = sum(len(row[1]) + 16 for row in rows) / 7

    def axis_range(subset, axis):
        return max(row[axis] for row in subset) - min(row[axis] for row in subset)

    def assign_leaves(subset, first_shard, num_shards, start_offset):
        if num_shards == 1:
            return [(row[0], first_shard) for row in subset]
        axis = max(
            (2, 3), key=lambda axis: axis_range(subset, axis) / axis_range(rows, axis)
        )
        lower = []
        upper = sorted(subset, key=lambda row: row[axis])
        offset = start_offset
        while (
            offset + (len(upper[0][1]) + 16) / 2
            < (first_shard + num_shards // 2) * target_bytes
        ):
            offset += len(upper[0][1]) + 16
            lower.append(upper.pop(0))
        upper_assignments = assign_leaves(
            upper, first_shard + num_shards // 2, num_shards - num_shards // 2, offset
        )
        return (
            assign_leaves(lower, first_shard, num_shards // 2, start_offset)
            + upper_assignments
        )

    docs = table(spark, "doc_id BIGINT, text STRING, x DOUBLE, y DOUBLE", rows)
    actual = assign_shards(
        docs, target_bytes=int(target_bytes) + 1, dimensions=["x", "y"]
    )
    assert_rows_equal(actual.select("doc_id", "shard"), assign_leaves(rows, 0, 7, 0))


def test_splits_skewed_duplicates_without_mixing_languages(spark):
    rows = [(n, "the same text", "en" if n % 2 else "fr", "hot") for n in range(200)]
    assignments = assign_shards(make_documents(spark, rows), 4).collect()
    assert_balanced(assignments, rows, 4)
    assert len({(row.shard, row.doc_id % 2) for row in assignments}) == 4


def test_write_shards_round_trips_edge_cases(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assignments = assign_shards(docs, 3)
    assert_balanced(assignments.collect(), EDGE_CASE_ROWS, 3)
    write_shards(docs, assignments, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows_equal(written_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_rows_equal(
        written_df.select("doc_id", "shard", "slot"),
        assignments.drop("size", "text_crc32"),
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 2).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), 0)


def test_shard_assignment_query_is_balanced(spark, data_dir):
    assignments = queries.shard_assignment(spark, data_dir).collect()
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    assert_balanced(
        assignments, read_parquet_rows(data_dir, "documents", "doc_id", "text"), 40
    )
