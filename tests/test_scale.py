"""Query plan tests for column pruning, filter pushdown, parsing cost, join strategy and skew."""

import contextlib
import io
import re

import pytest

from fundtide import joins
from fundtide.operators.holdings import flows
from fundtide.queries import funds, holdings, inputs


def capture_explain(df, mode: str) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_executed_plan(df) -> str:
    df.collect()
    return capture_explain(df, "simple").split("== Initial Plan ==")[0]


@pytest.fixture
def hot_rows(spark, set_conf, many_partitions):
    """Return a DataFrame where a third of the rows share one `key`.

    Lowers the AQE thresholds so that this key's partition is detected as skewed.
    """
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr("id", "if(id % 3 = 0, 0, id % 999) AS key")


@pytest.mark.parametrize(
    "width, strategy", [(10, "BroadcastHashJoin"), (200_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(spark, width, strategy):
    lookup_df = spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text")
    assert strategy in capture_explain(
        spark.range(1_000).join(joins.lookup(lookup_df), "id"), "simple"
    )


def test_switch_routes_uses_skew_join_for_hot_client_key(hot_rows):
    positions_df = hot_rows.selectExpr(
        "if(id < 2, -1, key) AS client_id",
        "sha1(string(id)) AS fund",
        "array(make_date(2024, id % 2 + 1, 1)) AS months",
    )
    assert "skew=true" in get_executed_plan(flows.switch_routes(positions_df))


def test_holdings_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(holdings.churn_by_month(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not any("Filter" in line and "RLIKE" in line for line in plan.splitlines())
    assert plan.rindex("Exchange") < plan.rindex("partial_sum")


@pytest.mark.parametrize(
    "query",
    [holdings.tag_movements, holdings.acquisition_by_month, funds.fund_statistics],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, data_dir, set_conf, query):
    set_conf("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", capture_explain(query(spark, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= 8_000


def test_unused_measure_columns_are_pruned(spark, data_dir):
    plan = get_executed_plan(funds.returns_pivot(spark, data_dir))
    assert "patrimonio" in plan and "com_gt_ven" not in plan


def test_fund_filter_is_applied_before_parsing_and_shuffle(spark, data_dir):
    requested_funds_df = inputs.load_fund_requests(spark, data_dir, "evolution")
    plan = get_executed_plan(inputs.history(spark, data_dir, funds=requested_funds_df))
    assert (
        plan.rindex("Exchange hash") < plan.rindex("Generate") < plan.index("LeftSemi")
    )
