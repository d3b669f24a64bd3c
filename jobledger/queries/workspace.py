"""Shared query helpers: input readers, an output directory and common result columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobledger.matching.responses import get_latest_answers
from jobledger.operators.columns import with_columns
from jobledger.plans.runs import Run
from jobledger.schemas import IS_ACTIVE, JOBS, POSTEDJOBS, TABLES
from jobledger.session import run_in_parallel
from jobledger.sources.files import make_unique_path
from jobledger.sources.ledger import Ledger
from jobledger.sources.scratch import Scratch, get_shared_folder
from jobledger.sources.tables import (
    read_validated_table,
    read_snapshot,
    read_table,
    stream_files,
    table_path,
)
from jobledger.streaming.runner import StreamJob

# The run that applies `scrape_snapshot`. Its run date is the date the snapshot was taken.
SNAPSHOT_RUN = Run("snapshot-2024-06-08", date(2024, 6, 8), "scrape_snapshot")


class Workspace:
    """Provides the input tables in `data_dir` and a unique output directory for one query.

    The ledger is bucketed only when `small_batches` is set, since those batches touch few sites.
    """

    def __init__(self, spark: SparkSession, data_dir: str, small_batches: bool = False):
        self.buckets = None if small_batches else 1
        self.spark = spark
        self.data_dir = data_dir
        self.folder = make_unique_path(get_shared_folder(spark), "jobledger-query")
        self.location = f"{self.folder}/tables"
        self.stream_job = StreamJob(self.location, f"{self.folder}/checkpoint")

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def checked(self, name: str) -> DataFrame:
        """Read an input table for a write job, validating every file and keeping extra columns."""
        return read_validated_table(self.spark, table_path(self.data_dir, name), name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_files(self.spark, table_path(self.data_dir, name), TABLES[name])

    def snapshot(self) -> DataFrame:
        """Read `scrape_snapshot` and validate it against the declared schema."""
        return read_snapshot(self.spark, table_path(self.data_dir, "scrape_snapshot"))

    def answers(self) -> DataFrame:
        """Build the lookup table of latest answers from the matcher's response log."""
        return get_latest_answers(self.table("match_responses"))

    def create_ledger(self, *table_names: str) -> Ledger:
        """Create a ledger at `location`, initialized from the named stored tables."""
        table_paths = {name: table_path(self.data_dir, name) for name in table_names}
        return Ledger.create(self.spark, self.location, self.buckets, **table_paths)

    def prepare_pipeline(self) -> DataFrame:
        """Create a ledger from both stored tables and return the materialized matcher answers."""
        _, answers_df = run_in_parallel(
            self.spark,
            lambda: self.create_ledger(JOBS, POSTEDJOBS),
            lambda: Scratch(self.spark).keep(
                get_latest_answers(self.checked("match_responses"))
            ),
        )
        return answers_df


def read_with_lineage(ledger: Ledger, name: str) -> DataFrame:
    """Read a ledger table, adding `target`, `active` and lineage columns `origin`, `origin_id`."""
    df = ledger.table(name)
    if name == JOBS:
        df = with_columns(df, jobId="_id", listingId="string(NULL)")
    return with_columns(
        df,
        target=f"'{name}'",
        active=IS_ACTIVE,
        origin_id="""if(originSeq IS NULL, coalesce(jobId, _id),
                        concat_ws(':', string(originSeq), originLabel))""",
        origin=f"coalesce(origin, if(jobId IS NULL, '{POSTEDJOBS}', '{JOBS}'))",
    )


def union_ledger_tables(ledger: Ledger, *select_exprs: str) -> DataFrame:
    """Read `jobs` and `postedjobs` with lineage, select `select_exprs` and union the results."""
    jobs_df, postedjobs_df = (
        read_with_lineage(ledger, name).selectExpr(*select_exprs)
        for name in (JOBS, POSTEDJOBS)
    )
    return jobs_df.union(postedjobs_df)
