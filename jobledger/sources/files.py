"""Hadoop file system utilities and Parquet writes with observed metrics."""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder called `name` exists in this folder."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class UniqueFolder(Folder):
    """A randomly named folder owned by this run, and so the only kind that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, make_unique_path(parent, label))

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._root, True)


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under `parent`, made of `label` and a random UUID."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame over the written files, with the output path, row count and observed metrics."""

    rows: DataFrame
    path: str
    count: int
    metrics: dict[str, Any]


def write_parquet(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    **metrics: str,
) -> WriteResult:
    """Write `rows` as Parquet to a new folder, collecting the count and SQL aggregates `metrics`.

    Metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    agg_exprs = {"_count": "count(1)", **metrics}
    observed_df = rows.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    observed_metrics = observation.get
    written_df = spark.read.schema(rows.schema).parquet(path)
    return WriteResult(
        written_df, path, observed_metrics.pop("_count"), observed_metrics
    )
