import random
from datetime import datetime, timezone

import pytest

from fundtide.operators.daily.history import LINEAGE_COLUMNS, build_history
from fundtide.operators.holdings.balances import prepare_holdings
from fundtide.operators.holdings.movements import MOVEMENT_COLUMNS, tag_movements
from fundtide.plans import incremental
from fundtide.sources.tables import SCHEMAS
from tests.building import (
    make_daily_lines,
    day,
    holding_lines,
    random_holding_lines,
    table,
)
from tests.comparing import assert_rows_equal


def test_history_merge_is_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(10)
    rows = [
        (
            rng.choice("abc"),
            n,
            rng.choice(["1", None]),
            str(day(n % 9 * 11)),
            "A",
            str(n),
        )
        for n in range(90)
    ]
    rng.shuffle(rows)
    for batch_id, batch_rows in [
        (1, rows[:40]),
        (2, []),
        (3, rows[40:]),
        (3, rows[40:]),
        (4, rows[:9]),
    ]:
        history = incremental.open_history(spark, tmp_path)
        incremental.merge_history(
            history, batch_id, make_daily_lines(spark, batch_rows)
        )
    assert_rows_equal(
        history.read().drop(*LINEAGE_COLUMNS),
        build_history(make_daily_lines(spark, rows)),
    )


@pytest.mark.parametrize("order", ["random", "by date", "backwards"])
def test_movements_match_full_recompute_after_every_batch(spark, tmp_path, order):
    lines = random_holding_lines(11)
    if order != "random":
        lines.sort(reverse=order == "backwards")
    for start in range(0, len(lines), 100):
        batch_df = holding_lines(spark, lines[start : start + 100])
        for _ in range(2):
            movements = incremental.open_movements(spark, tmp_path)
            incremental.merge_movements(movements, start, batch_df)
        expected = tag_movements(
            prepare_holdings(holding_lines(spark, lines[: start + 100]))
        )
        assert_rows_equal(movements.read().select(*MOVEMENT_COLUMNS), expected)


def test_new_delivery_revises_last_tag_without_rewriting_older_partitions(
    spark, tmp_path
):
    def make_line(month):
        delivered_at = datetime(2024, month + 1, 3, tzinfo=timezone.utc)
        return f"2024{month:02}28", "1", "A", str(10 - month), delivered_at

    def run_update(num_months):
        lines = table(
            spark, SCHEMAS["holding_lines"], map(make_line, range(1, num_months + 1))
        )
        movements = incremental.update_movements(lines, tmp_path, batches=2)
        return [(row.units, row.tag) for row in movements.orderBy("month").collect()]

    assert run_update(3) == run_update(3) == [(9, "buy"), (8, "reduce"), (7, "sell")]
    older_partitions = incremental.open_movements(spark, tmp_path).folders(
        ["2024-02", "2024-03"]
    )
    assert run_update(4) == [(9, "buy"), (8, "reduce"), (7, "reduce"), (6, "sell")]
    assert len(older_partitions) == 2
    assert set(older_partitions) < set(
        incremental.open_movements(spark, tmp_path).folders()
    )
