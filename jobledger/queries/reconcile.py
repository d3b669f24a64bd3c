"""Queries that run ingest and publish end to end for snapshots, crawls and direct requests."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.columns import aggregate_by
from jobledger.operators.joins import lookup
from jobledger.plans.ingest import SHORT_SCRAPES
from jobledger.plans.messages import serve_requests
from jobledger.plans.reconcile import reconcile, replay
from jobledger.plans.runs import BY_URL_RULES, GUARDED_RULES
from jobledger.queries.workspace import SNAPSHOT_RUN, Workspace, union_ledger_tables
from jobledger.schemas import POSTING_KEY
from jobledger.sources.ledger import COUNT_COLUMNS, RUNS, Ledger

_SHOWN = ("url", "website", *POSTING_KEY, "postedDate")


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshot, publish once and return both tables."""
    workspace = Workspace(spark, data_dir)
    ledger = reconcile(
        workspace.snapshot(),
        workspace.location,
        workspace.prepare_pipeline(),
        SNAPSHOT_RUN,
    )
    return union_ledger_tables(
        ledger,
        "target",
        "origin",
        "origin_id",
        *_SHOWN,
        "employmentType",
        "scrapeDate",
        "listingId",
        "active",
    )


def reconcile_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables after the initial snapshot load of a new deployment."""
    workspace = Workspace(spark, data_dir)
    ledger = reconcile(
        workspace.snapshot(), workspace.location, workspace.answers(), SNAPSHOT_RUN
    )
    return union_ledger_tables(
        ledger,
        "target",
        "originSeq AS row_id",
        "_id",
        *_SHOWN,
        "timestamp",
        "employmentType",
        "scrapeDate",
        "listingId",
    )


def reconcile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each direct request: its status, four counts and a summary."""
    workspace = Workspace(spark, data_dir, small_batches=True)
    requests_df = workspace.checked("direct_requests")
    return serve_requests(requests_df, workspace.location, workspace.prepare_pipeline())


def replay_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily crawls through both stages in date order and return the run log."""
    workspace = Workspace(spark, data_dir)
    ledger = replay(
        workspace.checked("daily_crawls"),
        workspace.location,
        workspace.prepare_pipeline(),
    )
    return ledger.read(RUNS).selectExpr(
        "run_date AS crawl_date",
        "snapshot_rows",
        *COUNT_COLUMNS,
        "jobs_active",
        "posted_active",
    )


def replay_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the later crawls and report each partial scrape and whether expiry was skipped.

    If a scrape has fewer than half of a site's active rows, expiry is skipped for that site for up
    to four consecutive runs, so a broken scraper does not expire valid adverts. From the fifth run
    onward, the site is assumed to have shrunk.
    """
    workspace = Workspace(spark, data_dir)
    crawls_df = workspace.checked("later_crawls")
    ledger = replay(
        crawls_df, workspace.location, workspace.prepare_pipeline(), GUARDED_RULES
    )
    run_dates_df = ledger.read(RUNS).selectExpr("run_id", "run_date AS crawl_date")
    return lookup(ledger.read(SHORT_SCRAPES), run_dates_df, ["run_id"]).select(
        "crawl_date", "website", "snapshot_rows", "active_rows", "short_runs", "spared"
    )


def reconcile_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily crawl inserts or expires rows per table under URL-keyed rules."""
    workspace = Workspace(spark, data_dir)
    crawls_df = workspace.checked("daily_crawls")
    ledger = replay(
        crawls_df, workspace.location, workspace.prepare_pipeline(), BY_URL_RULES
    )
    return ledger.read(RUNS).selectExpr(
        "run_date AS crawl_date",
        *(f"{column} > 0 AS {column}" for column in COUNT_COLUMNS),
        "jobs_rows",
        "jobs_active",
        "posted_rows",
        "posted_active",
    )


class _MatcherOutage(RuntimeError):
    """Simulated matcher failure, injected to test recovery."""


def _failing_matcher(_requests: DataFrame) -> DataFrame:
    raise _MatcherOutage


def resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts visible to readers after a run fails, resumes and is resubmitted.

    The first attempt hits a matcher outage, so it fails after writing `jobs` and before writing
    `postedjobs`. Every attempt and every read relies only on persisted state.
    """
    workspace = Workspace(spark, data_dir)
    snapshot_df = workspace.snapshot()
    answers_df = workspace.prepare_pipeline()
    attempts = {
        "stopped": _failing_matcher,
        "resumed": answers_df,
        "repeated": answers_df,
    }
    stage_dfs = []
    for stage, answer_source in attempts.items():
        with suppress(_MatcherOutage):
            reconcile(snapshot_df, workspace.location, answer_source, SNAPSHOT_RUN)
        ledger = Ledger(spark, workspace.location)
        stage_exprs = (f"'{stage}' AS stage", f"{ledger.stored_rows(RUNS)} AS runs")
        stage_dfs.append(
            union_ledger_tables(ledger, "target", "website", "active", *stage_exprs)
        )
    return aggregate_by(
        reduce(DataFrame.union, stage_dfs),
        ["stage", "target", "website"],
        total_rows="count(1)",
        active_rows="count_if(active)",
        runs_recorded="max(runs)",
    )
