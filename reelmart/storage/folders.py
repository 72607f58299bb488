"""Utilities for working folders and small control files on the cluster's shared storage."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Sets the working folder for a local-mode session that has no `spark.checkpoint.dir`.
WORK_DIR_ENV_VAR = "REELMART_WORK_DIR"


class StoragePath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves identically on every node."""
        return self._store.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._store.getFileStatus(self._hadoop_path).isFile()

    def names(self) -> list[str]:
        """List this folder's entry names, or [] if it is missing. Intended for folders of dates or versions."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._store.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = StoragePath(self.spark, f"{self.path}.{uuid.uuid4().hex}.tmp")
        temp_file.overwrite_text(text)
        temp_file.move_to(self)

    def overwrite_text(self, text: str) -> None:
        """Overwrite this file in place. Readers may see a partial write."""
        stream = self._store.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._store.mkdirs(target._hadoop_path.getParent())
        if not self._store.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a one-machine session may leave that unset. It then works where the environment says, or
    else in its warehouse folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = (
            os.environ.get(WORK_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/reelmart-work"
        )
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, out_dir: str | None, table_name: str) -> str:
    """Return a table's output path under `out_dir`, or under a new folder on shared storage if it is unset."""
    return f"{out_dir or new_folder(spark, 'out')}/{table_name}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` to a temporary table on shared storage that is deleted when the application exits.

    This truncates the lineage, survives executor loss, and gives downstream steps accurate size
    statistics and column pruning.
    """
    spark = rows.sparkSession
    folder = StoragePath(spark, new_folder(spark, "stash"))
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    folder._store.deleteOnExit(folder._hadoop_path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def force_evaluation(rows: DataFrame) -> None:
    """Execute a plan for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
