"""Report sink: a directory of named Parquet tables, with optional CSV exports under `csv/`."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce
from itertools import chain, count, takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, struct
from pyspark.sql.types import NumericType, StructField

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.calendar import format_month
from fundtide.storage import Folder

PROFILE_SCHEMA = "table_name STRING, column_name STRING, row_count BIGINT, filled_count BIGINT, abs_sum DOUBLE"

# Spreadsheet tools only detect UTF-8 if the file starts with a byte-order mark (BOM).
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_VERSION_POINTER_PREFIX = "_version-"
# Pairwise tables repeat every fund name, unsorted. Parquet's default 1 MB dictionary page would
# overflow at about 30,000 names and fall back to plain encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
}
_CSV_FOLDER = "csv"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _validate_folder_name(name: str) -> str:
    """Validate that `name` is a single path component, to prevent path traversal on write."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(
            f"Use letters, digits, spaces, dots, dashes and underscores: {name!r}"
        )
    return name


def _format_month_columns(df: DataFrame) -> DataFrame:
    """Format date columns named `month` or `*_month` as yyyy-MM."""
    month_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "date" and re.fullmatch(r"(\w+_)?month", name)
    ]
    return with_sql_columns(df, **{name: format_month(name) for name in month_cols})


class Report:
    """Versioned tables under `base_path`/`name`. Writing a table replaces only that table.

    Each write creates a new version directory under the table's directory, then commits a small
    pointer file next to it. Readers resolve the highest-numbered pointer, so a write can safely
    be interrupted at any point and no data is ever moved. Older versions are retained so that a
    bad run can be rolled back.

    CSV exports have stable paths, for tools that cannot resolve a pointer. Previous exports are
    moved to `_replaced/`. Retention of old versions and exports is left to the directory's owner.
    """

    def __init__(self, spark: SparkSession, base_path: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{str(base_path).rstrip('/')}/{_validate_folder_name(name)}"
        self.csv_path = f"{self.path}/{_CSV_FOLDER}"
        self.files = Folder(spark, self.path)

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back. An empty table keeps its schema."""
        if table_name.lower() == _CSV_FOLDER:
            raise ValueError(
                f"The table name {table_name!r} is taken by the CSV exports."
            )
        previous_version = self.version(table_name) or "0"
        version_number = f"{int(previous_version.partition('-')[0]) + 1:010d}"
        version = f"{version_number}-{uuid.uuid4().hex[:8]}"
        df.write.options(**_PARQUET_OPTIONS).parquet(
            f"{self.path}/{table_name}/{version}"
        )
        self.files.publish(
            f"{table_name}/{_VERSION_POINTER_PREFIX}{version_number}", version
        )
        return self.spark.read.schema(df.schema).parquet(
            f"{self.path}/{table_name}/{version}"
        )

    def write_pages(
        self, table_name: str, pages: Iterable[DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the first page as `table_name`, and further ones as `table_name_page_2` and so on.

        Stale pages from a previous, wider table are truncated.
        """
        page_names = chain(
            [table_name], (f"{table_name}_page_{number}" for number in count(2))
        )
        written_pages = {
            name: self.write(name, page_df) for page_df, name in zip(pages, page_names)
        }
        for name in takewhile(self.version, page_names):
            self.write(name, self.read(name).limit(0))
        return written_pages

    def version(self, table_name: str) -> str | None:
        """Return the name of the table's current version directory, or None if there is none."""
        pointer = next(
            self.files.names(
                f"{_validate_folder_name(table_name)}/{_VERSION_POINTER_PREFIX}*"
            ),
            None,
        )
        return pointer and self.files.read(f"{table_name}/{pointer}")

    def read(self, table_name: str) -> DataFrame:
        if (version := self.version(table_name)) is None:
            raise FileNotFoundError(f"{self.path} has no table {table_name!r}")
        return self.spark.read.parquet(f"{self.path}/{table_name}/{version}")

    def export_csv(self, table_name: str, df: DataFrame) -> None:
        """Create or replace a table's CSV files, each with a byte-order mark and a header."""
        first_col, *other_cols = df.columns
        writer = (
            _format_month_columns(df)
            .toDF(_BYTE_ORDER_MARK + first_col, *other_cols)
            .write.format("csv")
        )
        self._save(
            f"{_CSV_FOLDER}/{_validate_folder_name(table_name)}",
            writer.options(**_CSV_OPTIONS),
        )

    def read_csv(self, table_name: str, reference_df: DataFrame) -> DataFrame:
        """Read a CSV export using the schema of `reference_df`. Month columns remain strings."""
        # Resolve columns by position, since headers may differ only in case.
        positional_df = _format_month_columns(reference_df).toDF(
            *map(str, range(len(reference_df.columns)))
        )
        # With the default nullValue, quoted empty strings would also be read as null.
        reader = self.spark.read.schema(positional_df.schema).option("nullValue", "\0")
        path = f"{self.csv_path}/{_validate_folder_name(table_name)}"
        return reader.csv(path, multiLine=True, **_CSV_OPTIONS).toDF(
            *reference_df.columns
        )

    def _save(self, relative_path: str, writer: DataFrameWriter) -> None:
        if not self.files.exists(relative_path):
            writer.save(f"{self.path}/{relative_path}")
            return
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer.save(f"{self.path}/_incoming-{version}")
        self.files.move(relative_path, f"_replaced/{relative_path}/{version}")
        self.files.move(f"_incoming-{version}", relative_path)


def _union_files_in_order(df: DataFrame, file_names: list[str]) -> DataFrame:
    if len(file_names) == 1:
        return df.filter(col("_metadata.file_name") == file_names[0])
    mid = len(file_names) // 2
    return _union_files_in_order(df, file_names[:mid]).union(
        _union_files_in_order(df, file_names[mid:])
    )


def restore_write_order(df: DataFrame) -> DataFrame:
    """Restore the original row order of a table read from a report.

    Spark reads the largest file first, so a plain read does not preserve write order. Unioning
    one scan per file, in file name order, restores it without sorting the rows again.
    """
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    return _union_files_in_order(df, file_names) if file_names else df


def count_rows(tables: Mapping[str, DataFrame], name: str = "row_count") -> DataFrame:
    """Return the row count of each table, with one row per `table_name`."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))), lit(0)
    )
    indicator_dfs = (
        df.select(lit(table_name), lit(1)) for table_name, df in tables.items()
    )
    union_df = reduce(DataFrame.union, indicator_dfs, zero_counts_df).toDF(
        "table_name", "one"
    )
    return aggregate(union_df, ["table_name"], **{name: "sum(one)"})


def _build_control_totals(
    table_name: str, field: StructField, col_alias: str
) -> Column:
    numeric_expr = col_alias if isinstance(field.dataType, NumericType) else "NULL"
    return struct(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        expr("count(*)").alias("row_count"),
        expr(f"count_if(string({col_alias}) != '')").alias("filled_count"),
        expr(f"sum(abs(double({numeric_expr})))").alias("abs_sum"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute column control totals: row count, non-empty count and, if numeric, absolute sum."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        col_aliases = [f"c{i}" for i in range(len(df.columns))]
        totals = array(
            *(
                _build_control_totals(name, *column)
                for column in zip(df.schema, col_aliases)
            )
        )
        return (
            df.toDF(*col_aliases)
            .select(totals.alias("totals"))
            .selectExpr("inline(totals)")
        )

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )
