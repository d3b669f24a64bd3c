"""Parquet tables under one directory, with atomic multi-table commits.

    <location>/<table>/part-<random>/   immutable Parquet data
    <location>/_commits/<number>.json   the parts that make up each table

A table that is looked up by key can be bucketed: each part is then partitioned by a hash of the
key, and a lookup passes the buckets it needs to Spark as a partition filter.

Data is written first and the commit file last, so an interrupted run is never visible. Nothing is
overwritten or deleted, so a reader keeps a consistent snapshot for as long as it needs one.
"""

import json
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.functions.keys import quoted
from jobledger.operators.columns import require_types
from jobledger.operators.dedup import first_per_key
from jobledger.operators.joins import keep_matching
from jobledger.operators.small import is_small
from jobledger.schemas import LONG, build_struct
from jobledger.sources.files import Folder, WriteResult, make_unique_path, write_parquet

# Above this many parts, a table's small parts are merged to limit directory listings on read.
MAX_PARTS = 32

# Spark config key and default for the bucket count of new tables.
BUCKETS_SETTING = "spark.jobledger.buckets"
DEFAULT_BUCKETS = 32
_BUCKET_COLUMN = "_bucket"

# In upsert tables, the commit version that wrote each row.
_VERSION_COLUMN = "_version"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this run's changes are visible; it can be retried."""


class StoreKindMismatchError(RuntimeError):
    """A job tried to write to a different kind of store, such as a ledger, bypassing its rules."""


class TableStore:
    """A snapshot of the tables at `location`, plus the changes staged through this object.

    Staged changes are visible to others only after `commit`. Use one writer at a time.
    """

    KIND = "plain table store"

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        self.version = self._newest_version() if version is None else version
        state = (
            json.loads(self._commits.read_text(f"{self.version}.json"))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = state.get("tables", {})
        self._layouts: dict[str, dict[str, Any]] = state.get("layouts", {})
        self._kind: str = state.get("kind", self.KIND)
        self.properties: dict[str, Any] = state.get("properties", {})

    def _newest_version(self) -> int:
        """Find the latest commit by exponential search. Versions have no gaps, so need no listing."""
        version, stride = 0, 1
        while stride:
            if self._commits.has(f"{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version and any(
            name.endswith(".json") for name in self._commits.names()
        ):
            raise FileNotFoundError(f"{self._commits.path} has lost its first commit")
        return version

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self._tables

    def stored_rows(self, name: str) -> int:
        """Return the table's physical row count from metadata, or 0 if it does not exist."""
        return sum(self._tables[name]["parts"].values()) if self.has(name) else 0

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.location} has no table {name}")
        return [f"{self.location}/{part}" for part in self._tables[name]["parts"]]

    def bucket_by(self, name: str, column: str, buckets: int | None = None) -> None:
        """Bucket a new table by `column`. An existing table keeps its layout."""
        buckets = buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        if buckets > 1 and not self.has(name):
            self._layouts.setdefault(name, {"column": column, "buckets": buckets})

    def is_bucketed(self, name: str) -> bool:
        """Return whether the table is bucketed, which lets lookups prune files."""
        return name in self._layouts

    def bucket_of(self, name: str, key: Column | None = None) -> Column:
        """Return the bucket id expression for `key`, which defaults to the table's bucket key."""
        layout = self._layouts[name]
        return F.pmod(
            F.xxhash64(layout["column"] if key is None else key), layout["buckets"]
        )

    def buckets_for(self, name: str, rows: DataFrame | None) -> list[int] | None:
        """Return the bucket ids for the keys in `rows`, or None if a full scan is required."""
        if (
            rows is None
            or self._layouts.get(name, {}).get("column") not in rows.columns
        ):
            return None
        if not self.stored_rows(name):
            return []
        return rows.agg(F.collect_set(self.bucket_of(name))).first()[0]

    def schema(self, name: str) -> StructType:
        """Return the table's schema, including all columns added so far."""
        return StructType.fromJson(self._tables[name]["schema"])

    def read(
        self,
        name: str,
        keys_df: DataFrame | None = None,
        buckets: Sequence[int | Column] | None = None,
    ) -> DataFrame:
        """Read a table, optionally semi-joined to `keys_df` on all columns of `keys_df`.

        Only `buckets` are scanned, which default to `buckets_for(name, keys_df)`.
        """
        folders = self.folders(name)
        buckets = self.buckets_for(name, keys_df) if buckets is None else buckets
        df = self._scan(name, folders, buckets)
        if keys_df is not None:
            df = keep_matching(df, keys_df, keys_df.columns)
        if len(self.folders(name)) > 1:
            df = self._newest_per_key(name, df)
        return df.drop(_VERSION_COLUMN) if self._tables[name]["keys"] else df

    def _newest_per_key(self, name: str, rows: DataFrame) -> DataFrame:
        keys = self._tables[name]["keys"]
        return first_per_key(rows, keys, F.desc(_VERSION_COLUMN)) if keys else rows

    def _scan(
        self,
        name: str,
        folders: Sequence[str],
        buckets: Sequence[int | Column] | None = None,
    ) -> DataFrame:
        schema = self.schema(name)
        if self.is_bucketed(name):
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            df = reader.schema(build_struct(schema, **{_BUCKET_COLUMN: LONG})).parquet(
                *folders
            )
            df = (
                df
                if buckets is None
                else df.filter(F.col(_BUCKET_COLUMN).isin(*buckets))
            )
        else:
            reader = self.spark.read.option("recursiveFileLookup", len(folders) > 1)
            df = reader.schema(schema).parquet(*folders)
        return df.selectExpr(*map(quoted, schema.names))

    def _require_own_kind(self) -> None:
        if self._kind != self.KIND:
            raise StoreKindMismatchError(
                f"{self.location} holds a {self._kind}, not a {self.KIND}"
            )

    def declare(self, name: str, schema: StructType, keys: Sequence[str] = ()) -> None:
        """Create an empty table, or add new columns to its schema. Column types cannot change."""
        self._require_own_kind()
        empty_table = {
            "schema": StructType().jsonValue(),
            "keys": list(keys),
            "parts": {},
        }
        table = self._tables.setdefault(name, empty_table)
        current_schema = StructType.fromJson(table["schema"])
        require_types(schema, current_schema, f"table {name}")
        new_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        table["schema"] = StructType(current_schema.fields + new_fields).jsonValue()

    def append(
        self, name: str, rows: DataFrame, small_batch: bool = False, **metrics: str
    ) -> WriteResult:
        """Append rows to a table, collecting the SQL aggregates in `metrics` during the write.

        A small bucket gets one file and a skewed one as many as it needs. With `small_batch`, no
        skew is expected, and the buckets are written in parallel rather than by a single task.
        """
        if not self.is_bucketed(name):
            return self._add_part(name, rows, (), metrics)
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, self.bucket_of(name))
        if small_batch or is_small(rows):
            num_partitions = min(
                self.spark.sparkContext.defaultParallelism,
                self._layouts[name]["buckets"],
            )
            bucketed_df = bucketed_df.repartition(num_partitions, _BUCKET_COLUMN)
        else:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        result = self._add_part(name, bucketed_df, (_BUCKET_COLUMN,), metrics)
        return replace(result, rows=result.rows.drop(_BUCKET_COLUMN))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: tuple[str, ...] = (),
        **metrics: str,
    ) -> WriteResult:
        """Overwrite the table with `rows`. A partitioned table can be replaced but not appended to."""
        self.forget(name)
        if partition_by:
            return self._add_part(name, rows, partition_by, metrics)
        return self.append(name, rows, **metrics)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> WriteResult:
        """Upsert `rows`, which must be unique on `keys`. Call at most once per table per commit.

        This is merge-on-read: only these rows are written, and `read` returns the latest per key.
        """
        versioned_df = rows.withColumn(
            _VERSION_COLUMN, F.lit(self.version + 1).cast("long")
        )
        self.declare(name, versioned_df.schema, keys)
        return self.append(name, versioned_df)

    def share(self, name: str, result: WriteResult) -> None:
        """Register a written part, possibly another table's, in a declared table without copying."""
        if result.count:
            part = result.path.removeprefix(f"{self.location}/")
            self._tables[name]["parts"][part] = result.count

    def forget(self, name: str) -> None:
        """Drop a table from the next commit. Its files remain for readers of earlier versions."""
        self._tables.pop(name, None)

    def _add_part(
        self,
        name: str,
        rows: DataFrame,
        partition_by: tuple[str, ...],
        metrics: dict[str, str],
    ) -> WriteResult:
        self.declare(
            name,
            StructType(
                [field for field in rows.schema if field.name != _BUCKET_COLUMN]
            ),
        )
        path = make_unique_path(f"{self.location}/{name}", "part")
        result = write_parquet(self.spark, rows, path, partition_by, **metrics)
        self.share(name, result)
        return result

    def _merge_small_parts(self, name: str) -> None:
        """Compact the smallest parts, excluding any that is larger than all smaller ones combined.

        At least two parts are merged. A row is generally rewritten only when its part doubles in
        size, which keeps write amplification low.
        """
        parts = self._tables[name]["parts"]
        parts_to_merge = sorted(parts, key=parts.get)
        while len(parts_to_merge) > 2 and parts[parts_to_merge[-1]] > sum(
            map(parts.get, parts_to_merge[:-1])
        ):
            parts_to_merge.pop()
        df = self._scan(name, [f"{self.location}/{part}" for part in parts_to_merge])
        self.append(name, self._newest_per_key(name, df))
        for part in parts_to_merge:
            del parts[part]

    def commit(self) -> None:
        """Atomically commit all staged changes and `properties`."""
        self._require_own_kind()
        for name, table in self._tables.items():
            if len(table["parts"]) > MAX_PARTS:
                self._merge_small_parts(name)
        metadata = {"kind": self.KIND, "tables": self._tables, "layouts": self._layouts}
        commit_json = json.dumps({**metadata, "properties": self.properties})
        try:
            self._commits.create_text(f"{self.version + 1}.json", commit_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed while this run worked"
            ) from error
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List directories orphaned by failed runs or older commits, for retention cleanup."""
        referenced = {folder for name in self._tables for folder in self.folders(name)}
        tables = set(Folder(self.spark, self.location).names()) - {"_commits"}
        part_folders = (
            f"{self.location}/{table}/{part}"
            for table in sorted(tables)
            for part in Folder(self.spark, f"{self.location}/{table}").names()
            if part.startswith("part-")
        )
        return [folder for folder in part_folders if folder not in referenced]
