"""The raw job history, the published table and the run log, stored in one `TableStore`.

Stored rows are immutable except for their expiry flag, so a run writes only its changes: new rows
go to the table, and the ids of expired rows to `<table>_expiries`. Readers join the two. `compact`
merges the expiry log and moves expired rows to `<table>_archive`, which runs never read.

After its first publish, a ledger also tracks pending postings in `unsettled`: those with a row
added or expired since, and those whose selected row was withheld. The next publish reads only these.

To limit scans in small runs, raw rows are bucketed by website, published rows by URL and runs by
id. `jobs_by_posting` is a secondary index of the columns a publish needs, bucketed by posting.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from jobledger.functions.summary import run_summary
from jobledger.operators.adverts import FINGERPRINT_KEYS, with_tracking_columns
from jobledger.operators.columns import (
    conform_to_schema,
    with_columns,
    require_columns,
    aggregate_by,
)
from jobledger.operators.joins import lookup
from jobledger.schemas import (
    ADDRESS_COLUMNS,
    DATE,
    EXPIRED,
    IS_ACTIVE,
    IS_EXPIRED,
    JOB,
    JOBS,
    LINEAGE,
    LONG,
    POSTED_JOB,
    POSTEDJOBS,
    TEXT,
    build_struct,
)
from jobledger.session import run_in_parallel
from jobledger.sources.files import WriteResult
from jobledger.sources.scratch import SMALL_RESULT_MAX_ROWS
from jobledger.sources.store import TableStore
from jobledger.sources.tables import STORED_KEY_COLUMNS, read_validated_table

RUNS = "runs"
REJECTS = "rejects"
UNSETTLED = "unsettled"
BY_POSTING = "jobs_by_posting"
RELISTINGS = "postedjobs_relistings"
COUNT_COLUMNS = ("jobs_inserted", "jobs_modified", "posted_inserted", "posted_modified")

_TRACKING_SCHEMA = build_struct(
    LINEAGE, **dict.fromkeys(FINGERPRINT_KEYS, BinaryType())
)
_SCHEMAS = {
    JOBS: build_struct(JOB, _TRACKING_SCHEMA),
    POSTEDJOBS: build_struct(POSTED_JOB, _TRACKING_SCHEMA, jobId=TEXT),
    RUNS: build_struct(
        run_id=TEXT,
        origin=TEXT,
        seq=LONG,
        run_date=DATE,
        status=TEXT,
        snapshot_rows=LONG,
        sites=LONG,
        jobs_inserted=LONG,
        jobs_modified=LONG,
        posted_inserted=LONG,
        posted_modified=LONG,
        summary=TEXT,
        # The run's commit version, and the row counts of both tables after that commit.
        version=LONG,
        jobs_rows=LONG,
        jobs_active=LONG,
        posted_rows=LONG,
        posted_active=LONG,
    ),
}

# Unique key of a stored row. URL-keyed publishing can insert the same `_id` again in a later run.
ROW_KEY = ("_id", "addedBy")

# The columns of a raw or published row that are needed to plan a publish.
PLANNING_COLUMNS = (
    "_id",
    *LINEAGE.names,
    *FINGERPRINT_KEYS,
    *ADDRESS_COLUMNS,
    "isExpired",
    "jobTitle",
    "location",
    "postedDate",
    "timestamp",
    "url",
    "website",
)

_BUCKET_KEYS = {
    JOBS: "website",
    f"{JOBS}_expiries": "website",
    BY_POSTING: "postingKey",
    POSTEDJOBS: "url",
    f"{POSTEDJOBS}_expiries": "url",
    RELISTINGS: "url",
    RUNS: "run_id",
}

# A table is compacted once its expiry log reaches both this row count and this fraction of the
# table, which amortizes the cost of the rewrite over many runs.
COMPACT_ROWS, COMPACT_SHARE = 10_000_000, 0.25


@dataclass(frozen=True)
class StageResult:
    """The inserts and expiries that one stage wrote to one table."""

    inserts: WriteResult
    expiries: WriteResult

    @property
    def inserted(self) -> int:
        """The number of rows appended."""
        return self.inserts.count

    @property
    def modified(self) -> int:
        """The number of rows expired as 'vanished', excluding those that only shared their URL."""
        return self.expiries.metrics["vanished"]


class Ledger(TableStore):
    """Store for `jobs`, `postedjobs` and `runs`, which default to empty only if it has no commit."""

    KIND = "ledger"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        version: int | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, location, version)
        if not self.version:
            for name, column in _BUCKET_KEYS.items():
                self.bucket_by(name, column, buckets)
        for name, schema in _SCHEMAS.items():
            self.declare(name, schema)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Ledger":
        """Open the ledger at `location`, raising `FileNotFoundError` if there is none."""
        ledger = cls(spark, location)
        if not ledger.version:
            raise FileNotFoundError(f"{location} holds no ledger")
        return ledger

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        **tables: DataFrame | str,
    ) -> "Ledger":
        """Create a ledger from existing `jobs=` and `postedjobs=` tables, as DataFrames or paths.

        `buckets` cannot be changed later, and should be well above the number of postings a batch
        changes. If every run covers most sites anyway, 1 avoids the bucketing shuffle on each write.
        """
        ledger = cls(spark, location, buckets=buckets)
        if ledger.version:
            raise FileExistsError(f"{location} already holds a ledger")
        if unknown_tables := tables.keys() - {JOBS, POSTEDJOBS}:
            raise ValueError(f"a ledger has no table {', '.join(unknown_tables)}")
        run_in_parallel(
            spark, *(partial(ledger._take_over, *table) for table in tables.items())
        )
        ledger.commit()
        return ledger

    def _take_over(self, name: str, source: DataFrame | str) -> None:
        df = (
            read_validated_table(self.spark, source, name)
            if isinstance(source, str)
            else source
        )
        require_columns(df, STORED_KEY_COLUMNS, name)
        self.adopt(name, df)

    def adopt(self, name: str, df: DataFrame) -> int:
        """Import external rows, preserving their expiry flags, and return the row count.

        Expired rows are written directly to the archive.
        """
        df = conform_to_schema(df.drop(*FINGERPRINT_KEYS, "expiredBy"), LINEAGE)
        inserted, archived = run_in_parallel(
            self.spark,
            partial(
                self.insert, name, with_tracking_columns(df.filter(f"NOT {IS_EXPIRED}"))
            ),
            partial(self.append, f"{name}_archive", df.filter(IS_EXPIRED)),
        )
        self._note_changes(name, inserted=inserted)
        return inserted.count + archived.count

    def table(self, name: str) -> DataFrame:
        """Return all of `jobs` or `postedjobs` with current flags, and `expiredBy` where set."""
        df = self._flagged(name)
        if self.has(f"{name}_archive"):
            df = df.unionByName(self.read(f"{name}_archive"), allowMissingColumns=True)
        return df.drop(*FINGERPRINT_KEYS)

    def unexpired(
        self,
        name: str,
        keys_df: DataFrame | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Return the unexpired rows, which a run can still affect, with their stored fingerprints.

        `keys_df` and `buckets` filter the rows as in `read`, before the expiry log is joined.
        """
        df = self.with_expiries(name, keys_df, buckets)
        return df.filter(f"expiredBy IS NULL AND NOT {IS_EXPIRED}").drop("expiredBy")

    def with_expiries(
        self,
        name: str,
        keys_df: DataFrame | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Return the unarchived rows with their original flags and `expiredBy`."""
        buckets = self.buckets_for(name, keys_df) if buckets is None else buckets
        df = self.read(name, keys_df, buckets)
        if name == POSTEDJOBS and self.stored_rows(RELISTINGS):
            relistings_df = self.read(RELISTINGS, buckets=buckets).select(
                *ROW_KEY, "_listing"
            )
            merge_exprs = {
                column: f"if(_listing IS NULL, {column}, _listing.{column})"
                for column in ("listingId", "matchingResults")
            }
            df = with_columns(lookup(df, relistings_df, ROW_KEY), **merge_exprs).drop(
                "_listing"
            )
        if not self.stored_rows(f"{name}_expiries"):
            return with_columns(df, expiredBy="string(NULL)")
        expiries_df = self.read(f"{name}_expiries", buckets=buckets)
        flags_df = self.join_side(
            f"{name}_expiries", expiries_df.select(*ROW_KEY, "expiredBy")
        )
        return lookup(df, flags_df, ROW_KEY)

    def join_side(self, name: str, df: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to `df` unless its source table `name` is small.

        Log tables compress so well that Spark, estimating from file size, would broadcast large ones.
        """
        return (
            df if self.stored_rows(name) <= SMALL_RESULT_MAX_ROWS else df.hint("merge")
        )

    def raw_rows_of(self, posting_keys_df: DataFrame | None) -> DataFrame:
        """Return `PLANNING_COLUMNS` and `expiredBy` for unarchived raw rows that were ever active.

        `posting_keys_df` holds the `postingKey`s to read, or is None to read all postings.
        """
        if posting_keys_df is None or not self.has(BY_POSTING):
            df = self.with_expiries(JOBS, posting_keys_df)
        else:
            index_df = self.read(BY_POSTING, posting_keys_df)
            agg_exprs = {
                name: f"max({name})" for name in index_df.columns if name not in ROW_KEY
            }
            df = aggregate_by(index_df, ROW_KEY, **agg_exprs)
        return df.filter(IS_ACTIVE).select(*PLANNING_COLUMNS, "expiredBy")

    def _flagged(self, name: str) -> DataFrame:
        flag_expr = f"if(expiredBy IS NULL, isExpired, '{EXPIRED}')"
        return with_columns(self.with_expiries(name), isExpired=flag_expr)

    def unsettled_postings(self) -> DataFrame | None:
        """Return the `postingKey`s pending publication, or None if all postings must be checked."""
        if not self.has(UNSETTLED):
            return None
        keys_df = self.read(UNSETTLED)
        # These keys are read from files that hold full rows, so Spark would overestimate their size.
        return (
            F.broadcast(keys_df)
            if self.stored_rows(UNSETTLED) <= SMALL_RESULT_MAX_ROWS
            else keys_df
        )

    def mark_settled(self) -> None:
        """Reset the `unsettled` table to empty."""
        self.forget(UNSETTLED)
        self.declare(UNSETTLED, build_struct(postingKey=BinaryType()))

    def active_count(self, name: str) -> int:
        """Return the active row count of `jobs` or `postedjobs`, using only metadata."""
        return self.properties.get(f"{name}_active", 0)

    def sizes(self) -> dict[str, int]:
        """Return the total and active row counts of both tables, using only metadata."""
        sizes = {}
        for name, prefix in ((JOBS, "jobs"), (POSTEDJOBS, "posted")):
            sizes[f"{prefix}_rows"] = self.stored_rows(name) + self.stored_rows(
                f"{name}_archive"
            )
            sizes[f"{prefix}_active"] = self.active_count(name)
        return sizes

    def insert(
        self, name: str, df: DataFrame, small_batch: bool = False
    ) -> WriteResult:
        """Append unexpired rows. New raw rows must go through `apply` or `adopt`."""
        result = self.append(name, df, small_batch, active=f"count_if({IS_ACTIVE})")
        self.properties[f"{name}_active"] = (
            self.active_count(name) + result.metrics["active"]
        )
        return result

    def expire(self, name: str, expiries_df: DataFrame) -> WriteResult:
        """Mark the rows identified by `expiries_df` as expired.

        It must have one record per target row, none already expired, with `ROW_KEY`, `postingKey`,
        the bucket key, the run in `expiredBy`, and an `effect` of 'vanished', 'collateral' or, if
        the row is not active, 'inactive'.
        """
        expired = self._log_expiries(name, expiries_df)
        self._note_changes(name, expired=expired)
        if name == POSTEDJOBS and self.has(UNSETTLED):
            self.share(UNSETTLED, expired)
        return expired

    def apply(
        self,
        name: str,
        inserts_df: DataFrame,
        expiries_df: DataFrame,
        small_batch: bool = False,
    ) -> StageResult:
        """Apply one of the two stages, appending active rows and expiring others in parallel."""
        inserted, expired = run_in_parallel(
            self.spark,
            partial(self.insert, name, inserts_df, small_batch),
            partial(self._log_expiries, name, expiries_df),
        )
        self._note_changes(name, inserted, expired)
        return StageResult(inserted, expired)

    def relist(self, df: DataFrame) -> WriteResult:
        """Upsert the listing and match evidence of published rows, given by `ROW_KEY` and `url`."""
        listing_expr = "struct(listingId, matchingResults) AS _listing"
        return self.upsert(
            RELISTINGS, df.selectExpr(*ROW_KEY, "url", listing_expr), ROW_KEY
        )

    def _log_expiries(self, name: str, expiries_df: DataFrame) -> WriteResult:
        return self.append(
            f"{name}_expiries",
            expiries_df.select(
                *ROW_KEY, "expiredBy", "effect", "postingKey", _BUCKET_KEYS[name]
            ),
            vanished="count_if(effect = 'vanished')",
            were_active="count_if(effect <> 'inactive')",
        )

    def _note_changes(
        self,
        name: str,
        inserted: WriteResult | None = None,
        expired: WriteResult | None = None,
    ) -> None:
        """Update the active count, `unsettled` and `jobs_by_posting` after a write."""
        if expired and expired.count:
            self.properties[f"{name}_active"] -= expired.metrics["were_active"]
        changes = [result for result in (inserted, expired) if result and result.count]
        if name != JOBS or not changes:
            return
        if self.has(UNSETTLED):
            for result in changes:
                self.share(UNSETTLED, result)
        if self.is_bucketed(BY_POSTING):
            schema = build_struct(_SCHEMAS[JOBS], expiredBy=TEXT)
            index_dfs = (
                conform_to_schema(result.rows, schema).select(
                    *PLANNING_COLUMNS, "expiredBy"
                )
                for result in changes
            )
            small_batch = (
                sum(result.count for result in changes) <= SMALL_RESULT_MAX_ROWS
            )
            self.append(BY_POSTING, reduce(DataFrame.union, index_dfs), small_batch)

    def record(self, runs_df: DataFrame) -> WriteResult:
        """Append rows to `runs`, adding their summary and the current row counts of both tables."""
        stats = {"version": self.version + 1, **self.sizes()}
        with_stats_df = with_columns(
            runs_df, **{name: f"{value}L" for name, value in stats.items()}
        )
        output_df = with_columns(
            conform_to_schema(with_stats_df, _SCHEMAS[RUNS]), summary=run_summary()
        )
        return self.append(RUNS, output_df.select(*_SCHEMAS[RUNS].names))

    def recorded(self, run_id: str) -> Row | None:
        """Return the `runs` row of the applied run with this id, or None if there is none."""
        if not self.stored_rows(RUNS):
            return None
        buckets = (
            [self.bucket_of(RUNS, F.lit(run_id))] if self.is_bucketed(RUNS) else None
        )
        runs_df = self.read(RUNS, buckets=buckets)
        return (
            runs_df.filter("status = 'applied'")
            .filter(F.col("run_id") == run_id)
            .first()
        )

    def compact(self, name: str) -> None:
        """Archive a table's expired rows so later runs skip them. Visible rows are unchanged."""
        expired_df = self._flagged(name).filter(IS_EXPIRED).drop(*FINGERPRINT_KEYS)
        _, rewritten = run_in_parallel(
            self.spark,
            partial(self.append, f"{name}_archive", expired_df),
            partial(self.replace, name, self.unexpired(name)),
        )
        self.forget(f"{name}_expiries")
        self.forget(BY_POSTING if name == JOBS else RELISTINGS)
        if name == JOBS:
            # A publish finds a posting's published rows by the URLs of its unarchived raw rows.
            self.forget(UNSETTLED)
            self._note_changes(JOBS, inserted=rewritten)

    def commit(self) -> None:
        """Commit all changes, first compacting any table whose expiry log reached the threshold."""
        for name in (JOBS, POSTEDJOBS):
            threshold = max(COMPACT_ROWS, COMPACT_SHARE * self.stored_rows(name))
            if self.stored_rows(f"{name}_expiries") >= threshold:
                self.compact(name)
        super().commit()
