import pytest
from pyspark.sql.functions import xxhash64

from fundtide.llm.corpus import repeat_rows, sample_by_hash
from tests.building import table
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    "count, distinct", [(0, 1), (30, 30), (20_000, 20_000), (20_000, 3)]
)
def test_sample_by_hash_matches_full_sort(spark, count, distinct):
    df = spark.range(count).selectExpr(f"id % {distinct} AS id")
    hash_col = xxhash64("id")
    sample = sample_by_hash(df, hash_col, 50, count)
    assert_rows_equal(sample, df.orderBy(hash_col).limit(50), ordered=True)


def test_repeat_rows_handles_zero_and_large_counts(spark):
    repeat_counts = list(enumerate([0, 1, 3, 65_535, 65_536, 65_537, 200_000]))
    repeated = repeat_rows(
        table(spark, "id BIGINT, copies BIGINT", repeat_counts), "copies"
    )
    assert repeated.columns == ["id"]
    assert_rows_equal(repeated.groupBy("id").count(), repeat_counts[1:])
