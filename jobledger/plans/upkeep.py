"""Ad hoc jobs that repair, migrate or repartition a whole table.

Each job takes the table as a DataFrame and commits the result to a `TableStore` at `location`.
Repair jobs also commit a `changes` table listing the updated rows. These jobs refuse to write to
a ledger; use `maintenance` to apply the same repairs there.
"""

from pyspark.sql import DataFrame

from jobledger.functions.listing_ids import normalize_listing_id
from jobledger.functions.times import parse_iso_date
from jobledger.matching.enrich import AnswerSource, attach_listings
from jobledger.operators.adverts import with_tracking_columns
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import keep_matching, lookup
from jobledger.plans.publish import (
    diff_published,
    find_rows_to_expire,
    skip_if_no_active_jobs,
)
from jobledger.schemas import (
    ACTIVE,
    ADDRESS_COLUMNS,
    ADVERT_KEY,
    EXPIRED,
    IS_ACTIVE,
    JOBS,
    POSTEDJOBS,
)
from jobledger.sources.documents import cast_legacy_columns
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore

CHANGES = "changes"


def _commit_updates(
    location: str,
    table_name: str,
    target: DataFrame,
    changes: DataFrame,
    **assignments: str,
) -> TableStore:
    """Update the rows of `target` that match `changes` on `_id`, and commit both tables.

    `assignments` maps each column to update to a SQL expression over `changes`.
    """
    store = TableStore(target.sparkSession, location)
    change_log = store.replace(CHANGES, changes).rows
    fields = ", ".join(f"{expr} AS {column}" for column, expr in assignments.items())
    joined = target.join(
        change_log.selectExpr("_id", f"struct({fields}) AS _new"), "_id", "left"
    )
    merge_exprs = {
        column: f"if(_new IS NULL, {column}, _new.{column})" for column in assignments
    }
    store.replace(table_name, with_columns(joined, **merge_exprs).drop("_new"))
    store.commit()
    return store


def expire_vanished_urls(
    jobs: DataFrame, postedjobs: DataFrame, location: str
) -> TableStore:
    """Run only the expiry step of publish: expire all rows that share a URL with a removed row."""
    with Scratch(jobs.sparkSession) as scratch:
        diff = skip_if_no_active_jobs(diff_published(jobs, postedjobs), jobs)
        removed = scratch.keep(
            diff.filter("vanished").select("vanished", "matchKey", "url")
        )
        candidates = keep_matching(with_tracking_columns(postedjobs), removed, ["url"])
        to_expire = find_rows_to_expire(candidates, removed).selectExpr(
            "_id", "url", "jobTitle", "location", "isExpired AS previous_flag", "effect"
        )
        return _commit_updates(
            location, POSTEDJOBS, postedjobs, to_expire, isExpired=f"'{EXPIRED}'"
        )


def find_stale_versions(jobs: DataFrame) -> DataFrame:
    """Return active raw rows whose advert has a row, active or not, with a later scrape date."""
    dated = jobs.dropna(subset=["url", "scrapeDate"])
    latest_dates = aggregate_by(dated, ADVERT_KEY, newest_scrape_date="max(scrapeDate)")
    active = dated.filter(IS_ACTIVE).select("_id", *ADVERT_KEY, "scrapeDate")
    return lookup(active, latest_dates, ADVERT_KEY, "inner").filter(
        "scrapeDate < newest_scrape_date"
    )


def expire_stale_versions(jobs: DataFrame, location: str) -> TableStore:
    """Expire superseded versions left active by past runs that expired by URL instead of by id."""
    return _commit_updates(
        location, JOBS, jobs, find_stale_versions(jobs), isExpired=f"'{EXPIRED}'"
    )


def find_outdated_listings(
    postedjobs: DataFrame, answers: AnswerSource, *extra_columns: str
) -> DataFrame:
    """Return active published rows whose matched listing id has changed, ignoring formatting."""
    active = postedjobs.filter(IS_ACTIVE).select(
        "_id",
        *extra_columns,
        *ADDRESS_COLUMNS,
        normalize_listing_id("listingId").alias("old_listing_id"),
    )
    enriched = attach_listings(active, answers).filter("matchingResults IS NOT NULL")
    changed = enriched.filter(
        normalize_listing_id("listingId") != enriched["old_listing_id"]
    )
    return changed.drop(*ADDRESS_COLUMNS)


def refresh_listings(
    postedjobs: DataFrame, answers: AnswerSource, location: str
) -> TableStore:
    """Update the listing and match evidence of outdated published rows, keeping ids and flags."""
    return _commit_updates(
        location,
        POSTEDJOBS,
        postedjobs,
        find_outdated_listings(postedjobs, answers),
        listingId="listingId",
        matchingResults="matchingResults",
    )


def migrate_published(postedjobs: DataFrame, location: str) -> TableStore:
    """Migrate the published table to a typed date, a boolean flag and JSON lists of listing ids.

    The store's `properties` report `rows`, `unreadable_flags` and `unreadable_dates`.
    """
    store = TableStore(postedjobs.sparkSession, location)
    write_result = store.replace(
        POSTEDJOBS,
        with_columns(
            cast_legacy_columns(postedjobs), listingId=normalize_listing_id("listingId")
        ),
        unreadable_flags="count_if(isExpired IS NULL)",
        unreadable_dates="count_if(scrapeDate IS NULL)",
    )
    source_count = postedjobs.count()
    written_count = write_result.rows.count()
    if source_count != written_count:
        raise RuntimeError(f"migration wrote {written_count} of {source_count} rows")
    store.properties.update(rows=written_count, **write_result.metrics)
    store.commit()
    return store


def archive_by_month(jobs: DataFrame, location: str) -> TableStore:
    """Write `jobs` in one pass, partitioned by `area` (live, archive, quarantine) and `month`."""
    with_partition_columns = with_columns(
        with_columns(jobs, month=parse_iso_date("scrapeDate")),
        area=f"""CASE isExpired WHEN '{ACTIVE}' THEN 'live' WHEN '{EXPIRED}' THEN 'archive'
                 ELSE 'quarantine' END""",
        month="if(month IS NULL, 'unknown', left(scrapeDate, 7))",
    )
    store = TableStore(jobs.sparkSession, location)
    store.replace(JOBS, with_partition_columns, partition_by=("area", "month"))
    store.commit()
    return store
