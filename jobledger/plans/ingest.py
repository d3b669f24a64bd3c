"""The ingest stage: append a snapshot's new versions to `jobs` and expire those missing from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.adverts import (
    FINGERPRINT_KEYS,
    to_raw_rows,
    with_tracking_columns,
)
from jobledger.operators.broadcasts import small_broadcasts
from jobledger.operators.columns import conform_to_schema, with_columns
from jobledger.operators.diff import diff_by_key, filter_to_snapshot_sites
from jobledger.operators.joins import drop_matching, lookup
from jobledger.plans.runs import STANDARD_RULES, Rules, Run, record_run
from jobledger.schemas import JOBS
from jobledger.sources.ledger import StageResult, Ledger
from jobledger.sources.tables import SNAPSHOT, validate_snapshot

# Table of each website's latest result from the site guard, which checks for incomplete scrapes.
SITE_GUARD = "site_guard"

# Table of every scrape the site guard flagged as incomplete, and whether expiry was skipped for it.
SHORT_SCRAPES = "short_scrapes"


@dataclass(frozen=True)
class IngestChanges:
    """Full rows to append, and the stored rows to expire with `expiredBy` and `effect`."""

    inserts: DataFrame
    expiries: DataFrame


def plan_ingest(
    snapshot: DataFrame, jobs: DataFrame, run: Run, rules: Rules = STANDARD_RULES
) -> IngestChanges:
    """Diff a snapshot against the active rows of the sites it covers, without writing anything.

    The website is not part of the join key, so a version may match across covered sites.
    Duplicate new rows are all inserted, while a single stored match suppresses every duplicate.
    """
    scraped = with_tracking_columns(conform_to_schema(snapshot, SNAPSHOT))
    existing = filter_to_snapshot_sites(with_tracking_columns(jobs), snapshot)
    join_key = ["url" if rules.by_url else "versionKey"]
    # Drop the other fingerprints so that they are computed later, for the new rows only.
    new_rows = drop_matching(scraped, existing, join_key).drop(
        *(FINGERPRINT_KEYS.keys() - join_key)
    )
    inserts = to_raw_rows(
        new_rows,
        F.lit(run.date),
        addedBy=F.lit(run.id),
        origin=F.lit(run.origin),
        originSeq="row_id",
        originLabel="row_label",
    ).drop("row_id", "row_label")
    vanished = drop_matching(existing, scraped, join_key)
    return IngestChanges(
        inserts, with_columns(vanished, expiredBy=F.lit(run.id), effect="'vanished'")
    )


def apply_ingest(
    ledger: Ledger, snapshot: DataFrame, run: Run, rules: Rules = STANDARD_RULES
) -> StageResult:
    """Write a validated snapshot's changes to `jobs`, leaving the commit to the caller."""
    jobs = ledger.unexpired(JOBS, buckets=ledger.buckets_for(JOBS, snapshot))
    changes = plan_ingest(snapshot, jobs, run, rules)
    expiries = changes.expiries
    with small_broadcasts(ledger.spark):
        if rules.min_site_share:
            site_status = _update_site_guard(ledger, snapshot, jobs, run, rules)
            expiries = drop_matching(
                expiries, site_status.filter("spared"), ["website"]
            )
        return ledger.apply(JOBS, changes.inserts, expiries)


def _update_site_guard(
    ledger: Ledger, snapshot: DataFrame, jobs: DataFrame, run: Run, rules: Rules
) -> DataFrame:
    """Upsert each covered site's consecutive `short_runs` and whether this run skips its expiry (`spared`)."""
    sites = snapshot.select("website")
    row_counts = diff_by_key(
        sites, filter_to_snapshot_sites(jobs, sites).select("website"), ["website"]
    )
    prev_short_runs = "0"
    if ledger.has(SITE_GUARD):
        row_counts = lookup(
            row_counts,
            ledger.read(SITE_GUARD).select("website", "short_runs"),
            ["website"],
        )
        prev_short_runs = "coalesce(short_runs, 0)"
    short_runs = f"if(source_rows < {rules.min_site_share} * target_rows, {prev_short_runs} + 1, 0)"
    site_status = with_columns(
        row_counts, run_id=F.lit(run.id), short_runs=short_runs
    ).selectExpr(
        "website",
        "run_id",
        "source_rows AS snapshot_rows",
        "target_rows AS active_rows",
        "short_runs",
        f"short_runs BETWEEN 1 AND {rules.max_spared_runs} AS spared",
    )
    site_status = ledger.upsert(SITE_GUARD, site_status, ["website"]).rows.select(
        *site_status.columns
    )
    ledger.append(SHORT_SCRAPES, site_status.filter("short_runs > 0"))
    return site_status


def spared_sites(ledger: Ledger) -> DataFrame:
    """Return the sites whose last guarded run skipped expiry because the scrape looked incomplete."""
    return ledger.read(SITE_GUARD).filter("spared").drop("spared")


def ingest(
    snapshot: DataFrame, location: str, run: Run, rules: Rules = STANDARD_RULES
) -> Ledger:
    """Run only the ingest stage on the ledger at `location`, unless the run is already recorded.

    The counts of inserted and modified rows are in `recorded(run.id)` of the returned ledger.
    """
    snapshot, ledger = validate_snapshot(snapshot), Ledger(
        snapshot.sparkSession, location
    )
    if not ledger.recorded(run.id):
        record_run(
            ledger, run, snapshot, ingested=apply_ingest(ledger, snapshot, run, rules)
        )
        ledger.commit()
    return ledger
