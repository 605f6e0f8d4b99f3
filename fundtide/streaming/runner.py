"""Base class and stream reader shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundtide.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using a landing table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(path))


class StreamJob(ABC):
    """Base class for jobs that merge a stream into tables, stored with a checkpoint under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Replaying the most recent batch is a no-op."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With a `trigger_interval` such as `1 minute`, it runs until
        stopped; otherwise it processes all available data and terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self.merge).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/progress").start()
