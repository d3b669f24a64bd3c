"""Run file-based snapshots through the ingest and publish stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.keys import fingerprint
from jobledger.matching.enrich import AnswerSource
from jobledger.operators.columns import SchemaError, with_columns, require_columns
from jobledger.plans.ingest import apply_ingest
from jobledger.plans.publish import apply_publish
from jobledger.plans.runs import STANDARD_RULES, Rules, Run, record_run
from jobledger.schemas import VERSION_KEY
from jobledger.sources.files import write_parquet
from jobledger.sources.ledger import Ledger
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import validate_snapshot

CRAWL_ORIGIN = "daily_crawls"


def reconcile(
    snapshot: DataFrame,
    location: str,
    answers: AnswerSource,
    run: Run,
    rules: Rules = STANDARD_RULES,
) -> Ledger:
    """Ingest one snapshot into the ledger at `location`, then publish once over all sites.

    Both tables and the `runs` row are committed atomically. A run whose id is already recorded is
    skipped, so retries are idempotent. A new location starts as an empty ledger.
    """
    ledger = Ledger(snapshot.sparkSession, location)
    snapshot = validate_snapshot(snapshot)
    if not ledger.recorded(run.id):
        _ingest_and_publish(ledger, snapshot, answers, run, rules)
    return ledger


def _ingest_and_publish(
    ledger: Ledger, snapshot: DataFrame, answers: AnswerSource, run: Run, rules: Rules
) -> None:
    ingest_result = apply_ingest(ledger, snapshot, run, rules)
    publish_result = apply_publish(ledger, answers, run.id, rules)
    record_run(ledger, run, snapshot, ingest_result, publish_result)
    ledger.commit()


def replay(
    crawls: DataFrame,
    location: str,
    answers: AnswerSource,
    rules: Rules = STANDARD_RULES,
) -> Ledger:
    """Reconcile a backlog of crawls in `crawl_date` order, with one commit per crawl.

    The backlog is fingerprinted once and staged partitioned by date, so each run reads only its own
    partition. After an interruption, calling this again resumes with the unrecorded crawls.
    """
    require_columns(crawls, ["crawl_date"], "the backlog")
    crawls, ledger = validate_snapshot(crawls), Ledger(crawls.sparkSession, location)
    crawl_dates = [
        row.crawl_date for row in crawls.select("crawl_date").distinct().collect()
    ]
    if None in crawl_dates:
        raise SchemaError("the backlog has rows without a crawl_date")
    runs = [
        Run(f"crawl-{crawl_date}", crawl_date, CRAWL_ORIGIN)
        for crawl_date in sorted(crawl_dates)
    ]
    runs = [run for run in runs if not ledger.recorded(run.id)]
    with Scratch(ledger.spark) as scratch:
        pending = crawls.filter(F.col("crawl_date").isin([run.date for run in runs]))
        keyed = with_columns(pending, versionKey=fingerprint(*VERSION_KEY))
        staged = write_parquet(
            ledger.spark, keyed, scratch.new_path("crawls"), ("crawl_date",)
        )
        for run in runs:
            snapshot = staged.rows.filter(F.col("crawl_date") == run.date).drop(
                "crawl_date"
            )
            _ingest_and_publish(ledger, snapshot, answers, run, rules)
    return ledger
