"""Intermediate results, materialized in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.small import get_small_table_session
from jobledger.sources.files import (
    UniqueFolder,
    WriteResult,
    make_unique_path,
    write_parquet,
)

# Up to this many rows, processing in a single task is faster than a shuffle.
SMALL_RESULT_MAX_ROWS = 50_000

_OPEN_SCRATCHES: ContextVar[list["Scratch"] | None] = ContextVar(
    "opened_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobledger-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private temporary directory for results that are reused or must not be recomputed.

    Results are written as Parquet, which truncates lineage, survives executor loss, and gives the
    planner accurate sizes. As a context manager it deletes its directory on exit. Otherwise the
    directory remains available to lazy DataFrames until `releasing_scratch` exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = UniqueFolder(
            spark, get_shared_folder(spark), "jobledger-scratch"
        )
        if (open_scratches := _OPEN_SCRATCHES.get()) is not None:
            open_scratches.append(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Delete the directory, invalidating any DataFrames that read from it."""
        self._folder.remove()

    def new_path(self, label: str) -> str:
        """Return a unique path within the directory."""
        return make_unique_path(self._folder.path, label)

    def write(self, rows: DataFrame, **metrics: str) -> WriteResult:
        """Write `rows`, collecting the SQL aggregates in `metrics` during the write."""
        return write_parquet(self.spark, rows, self.new_path("rows"), **metrics)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame that reads them from storage."""
        return self.write(rows).rows


class BatchScratch(Scratch):
    """Scratch space that reduces the overhead of a run's many dependent steps on small data.

    Results with at most `SMALL_RESULT_MAX_ROWS` rows are read back as described in `operators.small`.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._small = get_small_table_session(spark)

    def write(self, rows: DataFrame, **metrics: str) -> WriteResult:
        return self.adopt(super().write(rows, **metrics))

    def adopt(self, result: WriteResult) -> WriteResult:
        """Re-read a small result, wherever written, as one partition in the small-table session."""
        if result.count > SMALL_RESULT_MAX_ROWS:
            return result
        reader = self._small.read.schema(result.rows.schema)
        df = reader.parquet(result.path, recursiveFileLookup=True)
        return replace(result, rows=df.coalesce(1))


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Release every `Scratch` opened in the block on exit. Write out lazy results before then."""
    open_scratches: list[Scratch] = []
    token = _OPEN_SCRATCHES.set(open_scratches)
    try:
        yield
    finally:
        _OPEN_SCRATCHES.reset(token)
        for scratch in open_scratches:
            scratch.release()
