"""Maintenance operations that correct a ledger's live tables between scrapes.

Each operation is a regular run. It writes only the changed rows, is recorded in `runs` with the
changed and active row counts, commits atomically, and is skipped if its id is already recorded.
The next reconcile continues from the corrected state.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.matching.enrich import AnswerSource
from jobledger.operators.columns import with_columns
from jobledger.operators.joins import drop_matching
from jobledger.plans.dumps import get_latest_documents, parse_dump
from jobledger.plans.publish import apply_expiry, apply_publish
from jobledger.plans.runs import Run, record_run
from jobledger.plans.upkeep import find_outdated_listings, find_stale_versions
from jobledger.schemas import IS_ACTIVE, IS_EXPIRED, JOBS, POSTEDJOBS
from jobledger.sources.documents import get_quarantine_rows
from jobledger.sources.ledger import COUNT_COLUMNS, Ledger
from jobledger.sources.scratch import Scratch

DUMP_ORIGIN = "job_documents"
QUARANTINE = "quarantine"
RETIRED_SITES = "retired_sites"

Counts = dict[str, int]


def _run_once(
    spark: SparkSession,
    location: str,
    run: Run,
    origin: str,
    apply_changes: Callable[[Ledger], Counts],
) -> Ledger:
    ledger = Ledger.existing(spark, location)
    if not ledger.recorded(run.id):
        record_run(
            ledger,
            replace(run, origin=origin),
            **dict.fromkeys(COUNT_COLUMNS, 0) | apply_changes(ledger)
        )
        ledger.commit()
    return ledger


def _expire_active_rows(
    ledger: Ledger, table_name: str, keys: DataFrame, run: Run
) -> int:
    active = ledger.unexpired(table_name, keys).filter(IS_ACTIVE)
    return ledger.expire(
        table_name, with_columns(active, expiredBy=F.lit(run.id), effect="'vanished'")
    ).count


def merge(
    spark: SparkSession, location: str, dump: DataFrame | str, run: Run
) -> Ledger:
    """Merge a dump into `jobs` by id, following the rules of `dumps.merge_documents`.

    New ids are inserted with their existing flags and are then treated like any stored row. Invalid
    lines go to the `quarantine` table.
    """

    def apply_changes(ledger: Ledger) -> Counts:
        with Scratch(spark) as scratch:
            parsed = parse_dump(spark, dump, scratch)
            ledger.append(
                QUARANTINE,
                with_columns(get_quarantine_rows(parsed), run_id=F.lit(run.id)),
            )
            documents = scratch.keep(get_latest_documents(parsed))
            new_docs = drop_matching(documents, ledger.table(JOBS), ["_id"])
            inserts = with_columns(
                new_docs, addedBy=F.lit(run.id), origin=F.lit(DUMP_ORIGIN)
            )
            num_expired = _expire_active_rows(
                ledger, JOBS, documents.filter(IS_EXPIRED).select("_id"), run
            )
            return {
                "jobs_inserted": ledger.adopt(JOBS, inserts),
                "jobs_modified": num_expired,
            }

    return _run_once(spark, location, run, "merge", apply_changes)


def repair(spark: SparkSession, location: str, run: Run) -> Ledger:
    """Expire the rows of `jobs` returned by `upkeep.find_stale_versions`."""

    def apply_changes(ledger: Ledger) -> Counts:
        stale_ids = find_stale_versions(ledger.table(JOBS)).select("_id")
        return {"jobs_modified": _expire_active_rows(ledger, JOBS, stale_ids, run)}

    return _run_once(spark, location, run, "repair", apply_changes)


def expire(spark: SparkSession, location: str, run: Run) -> Ledger:
    """Expire every published row whose URL has a vanished row, without publishing new rows."""

    def apply_changes(ledger: Ledger) -> Counts:
        return {"posted_modified": apply_expiry(ledger, run.id).count}

    return _run_once(spark, location, run, "expire", apply_changes)


def refresh(
    spark: SparkSession, location: str, answers: AnswerSource, run: Run
) -> Ledger:
    """Update the listing and match results of rows from `upkeep.find_outdated_listings`, keeping ids and flags."""

    def apply_changes(ledger: Ledger) -> Counts:
        outdated = find_outdated_listings(
            ledger.unexpired(POSTEDJOBS), answers, "addedBy", "url"
        )
        return {"posted_modified": ledger.relist(outdated).count}

    return _run_once(spark, location, run, "refresh", apply_changes)


def retire_sites(
    sites: DataFrame, location: str, answers: AnswerSource, run: Run
) -> Ledger:
    """Expire every active row of the `website`s in `sites`, in both tables, then publish once.

    Ingest never expires a site that is no longer scraped. The publish lets duplicates on other sites
    replace the expired rows. The `retired_sites` table lists the websites by run.
    """

    def apply_changes(ledger: Ledger) -> Counts:
        site_records = with_columns(
            sites.select("website").distinct(), run_id=F.lit(run.id)
        )
        retired = ledger.append(RETIRED_SITES, site_records).rows.select("website")
        jobs_expired, posted_expired = (
            _expire_active_rows(ledger, name, retired, run)
            for name in (JOBS, POSTEDJOBS)
        )
        publish_result = apply_publish(ledger, answers, run.id)
        return {
            "jobs_modified": jobs_expired,
            "posted_inserted": publish_result.inserted,
            "posted_modified": posted_expired + publish_result.modified,
        }

    return _run_once(sites.sparkSession, location, run, "retire", apply_changes)
