"""Queries on client holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtide.operators import combined
from fundtide.operators.daily import outliers
from fundtide.operators.holdings import (
    balances,
    clients,
    estimates,
    family,
    flows,
    movements,
    portfolios,
    retention,
)
from fundtide.operators.holdings.churn_model import predict_churn
from fundtide.operators.holdings.segments import segment_clients
from fundtide.operators.holdings.suggestions import suggest_funds
from fundtide.plans import incremental, ingest
from fundtide.plans.lifecycle_report import DEFAULT_NAME, write_revisions
from fundtide.queries import inputs
from fundtide.sources.holdings_csv import parse_files
from fundtide.sources.tables import read_table
from fundtide.storage import checkpoint, new_temp_path


def holdings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four required columns of every record in the CSV exports, as strings."""
    return ingest.holdings_lines(
        parse_files(read_table(spark, data_dir, "holding_files"))
    )


def ingest_holdings_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balances parsed from the CSV exports and return them."""
    parsed_df = parse_files(read_table(spark, data_dir, "holding_files"))
    return ingest.store_holdings(parsed_df, inputs.create_report(spark, "holdings"))


def holdings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected during cleaning and return them with their rejection reasons."""
    lines_df = read_table(spark, data_dir, "holding_lines")
    return ingest.quarantine_holdings(
        lines_df, inputs.create_report(spark, "quarantine")
    )


def prepare_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one balance per client, fund and snapshot date."""
    return inputs.load_holdings(spark, data_dir)


def tag_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each balance as buy, increase, reduce, sell or keep."""
    return inputs.load_movements(spark, data_dir)


def first_snapshot_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each position in the earliest recorded snapshots as a buy or a sell."""
    lines_df = read_table(spark, data_dir, "holding_lines")
    return movements.get_first_snapshots(balances.partition_lots_by_position(lines_df))


def movements_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movements table incrementally, merging lines in three batches in delivery order."""
    lines_df = read_table(spark, data_dir, "holding_lines")
    return incremental.update_movements(
        lines_df, new_temp_path(spark, "movements"), batches=3
    )


def funds_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct funds that each client has ever held."""
    return clients.funds_per_client(inputs.positions(spark, data_dir))


def funds_per_client_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, mode, maximum and minimum number of funds per client."""
    return clients.funds_per_client_kpis(funds_per_client(spark, data_dir))


def clients_with_most_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients who have held the most funds."""
    return clients.clients_with_most_funds(funds_per_client(spark, data_dir))


def clients_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct clients who have ever held each fund."""
    return clients.clients_per_fund(inputs.positions(spark, data_dir))


def clients_per_fund_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per fund and month."""
    return clients.clients_per_fund_month(inputs.positions(spark, data_dir))


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest holder and Herfindahl index per fund and snapshot date."""
    return clients.fund_concentration(inputs.load_holdings(spark, data_dir))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's fund count, movement count, recency and inactivity."""
    return clients.client_profiles(inputs.load_movements(spark, data_dir))


def _load_family_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "holding_lines")
    return balances.prepare_holdings(
        family.select_family(lines_df, column="des_produto")
    )


def family_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for balances in the default fund family."""
    return family.describe_units(_load_family_holdings(spark, data_dir))


def family_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fund family's units by snapshot date."""
    return family.volume_by_date(_load_family_holdings(spark, data_dir))


def family_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund family's most common balance and its highest- and lowest-volume dates."""
    return family.unit_extremes(_load_family_holdings(spark, data_dir))


def fund_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients per exact combination of two or more funds."""
    return portfolios.fund_combinations(inputs.positions(spark, data_dir))


def combination_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct combinations of two or more funds."""
    return portfolios.combination_count(
        portfolios.hash_portfolios(inputs.positions(spark, data_dir))
    )


def fund_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client overlap for each pair of funds."""
    return portfolios.fund_pair_overlap(inputs.positions(spark, data_dir))


def frequent_fund_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of funds held by at least ten clients and 0.1% of all clients."""
    return portfolios.frequent_fund_sets(inputs.positions(spark, data_dir))


def churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate: the share of clients who sold and never returned."""
    return retention.churn_by_month(inputs.load_movements(spark, data_dir))


def lifecycle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time churn and acquisition metrics for each delivery month."""
    lines_df = read_table(spark, data_dir, "holding_lines")
    return write_revisions(lines_df, inputs.create_report(spark, DEFAULT_NAME))


def churn_by_fund_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each fund's monthly holders with no later snapshot in that fund."""
    return retention.churn_by_fund_month(inputs.positions(spark, data_dir))


def retention_by_fund_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each fund's monthly holders with a later snapshot in that fund."""
    return retention.retention_by_fund_month(inputs.positions(spark, data_dir))


def _load_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.list_buys(inputs.positions(spark, data_dir))


def acquisition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients who opened a position in each month."""
    return retention.acquisition_by_month(_load_buys(spark, data_dir))


def acquisition_by_fund_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new buyers per fund and month."""
    return retention.acquisition_by_fund_month(_load_buys(spark, data_dir))


def top_acquisition_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds by their all-time number of distinct buyers."""
    return retention.top_acquisition_funds(_load_buys(spark, data_dir))


def client_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed clients per month."""
    return retention.client_base_by_month(inputs.load_lots(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new clients that is active in later months."""
    return retention.cohort_retention(inputs.load_lots(spark, data_dir))


def position_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's position survival curve, treating open positions as right-censored."""
    return retention.position_survival(inputs.positions(spark, data_dir))


def fund_month_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holders, movements, units traded, churn and retention per fund and month."""
    return retention.build_fund_month_dashboard(inputs.load_holdings(spark, data_dir))


def _load_months_held(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        inputs.positions(spark, data_dir).select(*balances.POSITION_KEY, "months")
    )


def fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's fund entries, exits and switches."""
    return flows.fund_flows(_load_months_held(spark, data_dir))


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by source and destination fund."""
    return flows.flow_matrix(fund_flows(spark, data_dir))


def fund_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score funds by how likely switching clients are to end up in them."""
    return flows.fund_flow_rank(flows.switch_routes(_load_months_held(spark, data_dir)))


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fund's size, trading totals and outlier count with its client counts."""
    history_df = inputs.history(spark, data_dir, ["net_assets", "buys", "sells", "pct"])
    return combined.fund_scorecard(history_df, inputs.positions(spark, data_dir))


def outlier_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each fund's outlier days to clients whose balances moved the same way that month."""
    outliers_df = outliers.outliers_by_fund(
        checkpoint(inputs.history(spark, data_dir, ["pct"]))
    )
    return combined.attribute_outliers(outliers_df, inputs.load_lots(spark, data_dir))


def fund_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund names that are likely spelling variants of the same fund."""
    history_df = inputs.history(spark, data_dir, [])
    return combined.fund_name_variants(history_df, inputs.positions(spark, data_dir))


def switch_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of each pair of funds that clients switched between."""
    routes_df = flows.switch_routes(_load_months_held(spark, data_dir))
    return combined.switch_correlation(
        routes_df, inputs.load_return_series(spark, data_dir)
    )


def approx_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct client counts by fund and month, by fund, by month and overall."""
    return estimates.approx_client_counts(inputs.load_lots(spark, data_dir))


def approx_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate balance quartiles for each fund."""
    return estimates.approx_unit_quantiles(inputs.load_holdings(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's churn probability as of three months ago, with the actual outcome."""
    return predict_churn(inputs.load_holdings(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by fund count, activity and recency."""
    return segment_clients(client_profiles(spark, data_dir))


def next_fund_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three funds per client as of three months ago, holding out all later data."""
    return suggest_funds(inputs.positions(spark, data_dir), months_held_out=3)
