"""Landing tables, each stored as one Parquet file or folder under a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Data rows of daily sheets, as strings under the standard headers.
    "daily_lines": (
        "source_file STRING, source_row BIGINT, received_at TIMESTAMP, fum STRING, "
        "fecha_operacion STRING, nombre STRING, patrimonio STRING, com STRING, ven STRING, "
        "com_gt_ven STRING, com_lt_ven STRING, pct STRING"
    ),
    # Raw rows of daily sheets, before headers are applied.
    "daily_grid": "source_file STRING, source_row BIGINT, cells ARRAY<STRING>",
    # A drop folder of workbooks, stored as one row per file.
    "daily_workbooks": "file_name STRING, modified_at TIMESTAMP, content BINARY",
    # Holdings export records, as strings: one row per lot of a client's fund on a snapshot date.
    "holding_lines": (
        "fecha_contenido STRING, nuc STRING, des_produto STRING, nr_unidades STRING, "
        "delivered_at TIMESTAMP"
    ),
    # A folder of holdings exports, stored as one row per file.
    "holding_files": "file_name STRING, modified_at TIMESTAMP, content STRING",
    # User requests for a fund's evolution or forecast.
    "fund_requests": "kind STRING, fund STRING",
    # Requested reporting periods. A null bound falls back to its default.
    "report_periods": "period_id BIGINT, start_date DATE, end_date DATE",
}

# Maps `daily_lines` source columns to fund history columns.
DAILY_LINE_FIELDS = {
    "fum": "fund_code",
    "fecha_operacion": "trade_date",
    "nombre": "fund",
    "patrimonio": "net_assets",
    "com": "buys",
    "ven": "sells",
    "com_gt_ven": "net_inflow",
    "com_lt_ven": "net_outflow",
    "pct": "pct",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def rename_daily_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the `daily_lines` columns to the names the operators expect."""
    return raw_df.withColumnsRenamed(DAILY_LINE_FIELDS)
