"""The client lifecycle report: 21 tables on holdings, acquisition, retention and churn."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import bounded_scans, repartition_by_row_count
from fundtide.operators.daily.periods import as_date
from fundtide.operators.holdings import clients, family, flows, portfolios, retention
from fundtide.operators.holdings.balances import (
    POSITION_KEY,
    list_positions,
    prepare_holdings,
)
from fundtide.operators.holdings.movements import DEFAULT_CUTOFF, tag_movements
from fundtide.operators.holdings.revisions import compute_revisions
from fundtide.plans.ingest import holdings_lines
from fundtide.sinks.refresh import Refresh, WrittenReport
from fundtide.sinks.report import Report
from fundtide.sources.holdings_csv import parse_folder
from fundtide.storage import stage

DEFAULT_NAME = "client_lifecycle"


def _write_holdings_tables(
    run: Refresh, holdings: DataFrame, cutoff: date, family_text: str
) -> DataFrame:
    """Write the tables that need a full scan of the balances, and return the staged positions."""
    with bounded_scans(holdings) as row_count:
        partitioned_holdings = repartition_by_row_count(
            holdings, row_count, *POSITION_KEY
        )
        movements = run.table(
            "tag_movements", tag_movements, partitioned_holdings, cutoff
        )
        positions = run.step(lambda: stage(list_positions(holdings)))

        family_holdings = run.step(family.select_family, holdings, family_text)
        run.table("family_describe", family.describe_units, family_holdings)
        run.table(
            "family_volume", family.volume_by_date, family_holdings, is_sorted=True
        )
        run.table("family_extremes", family.unit_extremes, family_holdings)

        run.table("client_profiles", clients.client_profiles, movements)
        run.table("churn_by_month", retention.churn_by_month, movements)
        run.wait()
    return positions.result()


def _write_position_tables(run: Refresh, positions: DataFrame, cutoff: date) -> None:
    """Write the tables derived from positions.

    There are far fewer positions than balances, so these tables need fewer tasks.
    """
    with bounded_scans(positions):
        fund_flows = run.table("fund_flows", flows.fund_flows, positions)
        funds_per_client = run.table(
            "funds_per_client", clients.funds_per_client, positions
        )
        combinations = run.table(
            "fund_combinations", portfolios.fund_combinations, positions, is_sorted=True
        )
        run.table("clients_per_fund", clients.clients_per_fund, positions)
        run.table("clients_per_fund_month", clients.clients_per_fund_month, positions)
        run.table("churn_by_fund_month", retention.churn_by_fund_month, positions)
        run.table(
            "retention_by_fund_month", retention.retention_by_fund_month, positions
        )

        buys = run.step(retention.list_buys, positions, cutoff)
        run.table("acquisition_by_month", retention.acquisition_by_month, buys)
        run.table(
            "acquisition_by_fund_month", retention.acquisition_by_fund_month, buys
        )
        run.table(
            "top_acquisition_funds",
            retention.top_acquisition_funds,
            buys,
            is_sorted=True,
        )

        run.table(
            "funds_per_client_kpis", clients.funds_per_client_kpis, funds_per_client
        )
        run.table(
            "clients_with_most_funds", clients.clients_with_most_funds, funds_per_client
        )
        run.table("combination_count", portfolios.combination_count, combinations)
        run.table("flow_matrix", flows.flow_matrix, fund_flows, is_sorted=True)
        run.wait()


def write_lifecycle_report(
    read_lines: Callable[[], DataFrame],
    report: Report,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    family_text: str = family.DEFAULT_FAMILY,
    refresh_id: str | None = None,
    with_csv: bool = True,
) -> WrittenReport:
    """Write all tables, including empty ones, from the holdings lines returned by `read_lines`.

    The lines are read once, or not at all when an interrupted run is resumed by its `refresh_id`
    (see `Refresh`). Each downstream table is built from the smallest materialized result that
    contains the data it needs.
    """
    with Refresh(report, refresh_id, with_csv, settings=(cutoff, family_text)) as run:
        holdings = run.table("prepare_holdings", lambda: prepare_holdings(read_lines()))
        positions = _write_holdings_tables(run, holdings.result(), cutoff, family_text)
        _write_position_tables(run, positions, cutoff)
    return run.result()


def write_revisions(
    lines: DataFrame, report: Report, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Create or replace the table of how each month's deliveries revised the published figures."""
    return report.write("lifecycle_revisions", compute_revisions(lines, cutoff))


def run_lifecycle_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    name: str = DEFAULT_NAME,
    cutoff: date | str = DEFAULT_CUTOFF,
    family_text: str = family.DEFAULT_FAMILY,
    pattern: str = "*",
    refresh_id: str | None = None,
) -> WrittenReport:
    """Build the report at `output_dir`/`name` from a holdings CSV file or a folder of them."""
    report = Report(spark, output_dir, name)
    return write_lifecycle_report(
        lambda: holdings_lines(parse_folder(spark, input_path, pattern), report),
        report,
        cutoff=as_date(cutoff),
        family_text=family_text,
        refresh_id=refresh_id and f"{refresh_id} of {input_path}/{pattern}",
    )
