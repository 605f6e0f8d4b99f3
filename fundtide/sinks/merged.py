"""A partitioned Parquet table with atomic, exactly-once batch commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundtide.frames import with_sql_columns, create_empty_df
from fundtide.storage import Folder


class MergedTable:
    """A partitioned table (e.g. by month) where each batch rewrites only the affected partitions.

    Writes are copy-on-write. A batch writes its partitions to a new directory, then commits a
    small JSON manifest with the current location of every partition. Readers see the previous
    snapshot until the manifest exists, so a merge can safely be interrupted at any point. Batch
    IDs must be increasing, and concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """Open the table at `path`. `schema` is only used until the first commit."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = schema
        self._commits = Folder(spark, f"{self.path}/commits")
        latest_commit = next(self._commits.names("*.json"), None)
        self._state = (
            json.loads(self._commits.read(latest_commit))
            if latest_commit
            else {"parts": {}}
        )

    @property
    def last_batch(self) -> int | None:
        return self._state.get("batch")

    @property
    def parts(self) -> list[str]:
        return sorted(self._state["parts"])

    def has_merged(self, batch_id: int) -> bool:
        return self.last_batch is not None and batch_id <= self.last_batch

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return current partition paths. Superseded directories under `data/` may be archived."""
        partition_dirs = self._state["parts"]
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        return [
            f"{self.path}/data/{partition_dirs[partition]}/part={partition}"
            for partition in sorted(selected)
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        schema_json = self._state.get("schema")
        if schema_json is None and self._schema is None:
            raise FileNotFoundError(f"Nothing has been merged into {self.path} yet.")
        schema = StructType.fromJson(schema_json) if schema_json else self._schema
        if paths := self.folders(partitions):
            return self.spark.read.schema(schema).parquet(*paths)
        return create_empty_df(self.spark, schema)

    def replace(
        self,
        batch_id: int,
        partitions: Collection[str],
        df: DataFrame,
        partition_expr: str,
    ) -> None:
        """Atomically overwrite `partitions` with `df`, skipping batches that are already merged.

        `partition_expr` is a SQL expression for each row's partition, which must either be in
        `partitions` or not exist yet.
        """
        if self.has_merged(batch_id):
            return
        version = self._state.get("version", 0) + 1
        version_dir = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        output_folder = Folder(self.spark, f"{self.path}/data/{version_dir}")
        with_sql_columns(df, part=partition_expr).write.partitionBy("part").parquet(
            output_folder.path
        )

        retained_dirs = {
            key: location
            for key, location in self._state["parts"].items()
            if key not in partitions
        }
        new_dirs = {
            name.removeprefix("part="): version_dir
            for name in output_folder.names("part=*")
        }
        if conflicts := sorted(retained_dirs.keys() & new_dirs.keys()):
            raise ValueError(
                f"Rows fall in stored parts that were not to be replaced: {conflicts}"
            )
        manifest = {
            "version": version,
            "batch": batch_id,
            "schema": df.schema.jsonValue(),
            "parts": {**retained_dirs, **new_dirs},
        }
        self._commits.publish(f"{version:010d}.json", json.dumps(manifest))
        self._state = manifest


def list_distinct_partitions(df: DataFrame, partition_expr: str) -> list[str]:
    """Collect the distinct partition values. Cardinality is low: months or a fixed bucket count."""
    return sorted(
        value
        for (value,) in df.selectExpr(f"string({partition_expr})").distinct().collect()
    )
