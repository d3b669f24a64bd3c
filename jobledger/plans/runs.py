"""Run identifiers, stage options and run metadata."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.sources.ledger import StageResult, Ledger

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A pipeline run. `id` is used to detect retries, and `origin` names the source feed."""

    id: str
    date: datetime.date | None
    origin: str = "snapshot"


@dataclass(frozen=True)
class RunSequence:
    """The ordered runs of a batch. `runs` maps each `step`, from 1 to `count`, to its `run_id`."""

    runs: DataFrame
    count: int


# Sentinel expiry step for rows that are still active at the end of their batch.
NEVER_STEP = 2**62


@dataclass(frozen=True)
class Rules:
    """Options for the ingest and publish stages.

    by_url: compare on the URL only, so content edits are not detected. Each posting is published
        under its first URL and keeps its raw id.
    expire_shared_urls: when a published row is no longer in the source, expire every row with the
        same URL. A valid posting expired this way is republished by the next run.
    skip_listed_copies: skip candidates whose title, listing and employer already have an active
        published row. Otherwise, a duplicate dropped in favour of an earlier row is published by
        the next run.
    min_site_share: skip expiry for a site whose snapshot has fewer rows than this fraction of its
        active rows, as the scrape is probably incomplete. Its new rows are still appended.
    max_spared_runs: maximum number of consecutive undersized scrapes for which expiry is skipped.
        After that the site is assumed to have shrunk, and the next scrape expires missing rows.
    """

    by_url: bool = False
    expire_shared_urls: bool = True
    skip_listed_copies: bool = False
    min_site_share: float = 0.0
    max_spared_runs: int = 4


STANDARD_RULES = Rules()
BY_URL_RULES = Rules(by_url=True, expire_shared_urls=False)
IDEMPOTENT_RULES = Rules(expire_shared_urls=False, skip_listed_copies=True)
GUARDED_RULES = Rules(min_site_share=0.5)


def record_run(
    ledger: Ledger,
    run: Run,
    snapshot: DataFrame | None = None,
    ingested: StageResult | None = None,
    published: StageResult | None = None,
    **counts: int,
) -> None:
    """Record an applied run in `runs`. Counts not supplied directly or by a stage are null."""
    if snapshot is None:
        run_stats = ledger.spark.range(1, numPartitions=1)
    else:
        site_counts = snapshot.groupBy("website").count()
        run_stats = aggregate_by(
            site_counts, [], snapshot_rows="coalesce(sum(count), 0)", sites="count(1)"
        )
    for prefix, stage in (("jobs", ingested), ("posted", published)):
        if stage:
            counts |= {
                f"{prefix}_inserted": stage.inserted,
                f"{prefix}_modified": stage.modified,
            }
    log.info("run %s: %s", run.id, counts)
    literals = {name: f"{count}L" for name, count in counts.items()}
    ledger.record(
        with_run_metadata(
            with_columns(run_stats, run_id=F.lit(run.id), **literals), run
        )
    )


def with_run_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add the origin, date and status columns of an applied run to rows for the `runs` table."""
    run_date = F.lit(run.date).cast("date")
    return with_columns(
        df, origin=F.lit(run.origin), run_date=run_date, status="'applied'"
    )
