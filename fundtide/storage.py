"""Shared storage for intermediate results that survive executor loss, and small marker files."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_METRICS_TIMEOUT_SECONDS = 5


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all nodes must share.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="fundtide-")
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it can be reused without recomputation."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Return the checkpointed `df`, then the values of SQL `agg_exprs`, computed in one pass."""
    observation = Observation()
    metric_cols = (expr(sql).alias(f"_{index}") for index, sql in enumerate(agg_exprs))
    checkpointed_df = checkpoint(df.observe(observation, *metric_cols))
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return checkpointed_df, *observation.get.values()
        time.sleep(0.002)
    # Metrics arrive as a listener event, which can be dropped under heavy load, so recompute them.
    return checkpointed_df, *checkpointed_df.selectExpr(*agg_exprs).first()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but as Parquet: smaller for large results, and allows column pruning."""
    return _write_and_read(df, new_temp_path(df.sparkSession, "staged"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `stage` whose output is valid only inside the `with` block.

    Tables go to a dedicated temporary directory that is deleted on exit. Each table's shuffle files
    are cleaned up once it is written, so a long job only needs disk space for one step at a time.
    """
    scratch_path = new_temp_path(spark, "scratch")

    def materialize(df: DataFrame) -> DataFrame:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
        try:
            return _write_and_read(df, f"{scratch_path}/{uuid.uuid4().hex}")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)

    try:
        yield materialize
    finally:
        scratch_folder = Folder(spark, scratch_path)
        scratch_folder._files.delete(scratch_folder._at(""), True)


class Folder:
    """File operations under a base path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> Iterator[str]:
        """Yield the names of entries matching a glob pattern, in descending order."""
        entries = self._files.globStatus(self._at(pattern)) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def read(self, name: str) -> str | None:
        """Return a file's text, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Cannot move {self.path}/{name} to {new_name}")

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. It must not already exist."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self.write(temp_name, text)
        self.move(temp_name, name)
