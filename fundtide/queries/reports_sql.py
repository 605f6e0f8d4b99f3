"""DuckDB SQL equivalents of `queries.reports`, run against views named after the input tables."""

from fundtide.queries.holdings_sql import PREPARE_HOLDINGS

REPORT_CSV_SINK = (
    f"SELECT * REPLACE (strftime(month, '%Y-%m') AS month) FROM ({PREPARE_HOLDINGS})"
)
