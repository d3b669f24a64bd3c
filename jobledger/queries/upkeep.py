"""Data fixes and migrations for the stored tables. Each one rewrites the full table."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.columns import aggregate_by
from jobledger.plans import upkeep
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import Workspace
from jobledger.schemas import JOB, JOBS, POSTEDJOBS


def expire_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows expired by URL, including valid postings that share the URL."""
    workspace = Workspace(spark, data_dir)
    jobs_df = workspace.checked(JOBS)
    postedjobs_df = workspace.checked(POSTEDJOBS)
    return upkeep.expire_vanished_urls(jobs_df, postedjobs_df, workspace.location).read(
        upkeep.CHANGES
    )


EXPIRE_BY_URL_SQL = f"""
WITH {sql.PUBLISH_DIFF_CTE}
SELECT _id, url, jobTitle, location, isExpired AS previous_flag,
    CASE WHEN _id IN (SELECT _id FROM vanished) THEN 'vanished'
         WHEN isExpired = 'False' THEN 'collateral' ELSE 'inactive' END AS effect
FROM postedjobs p SEMI JOIN vanished v ON {sql.null_safe_equal("p", "v", ["url"])}"""


def repair_stale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire and return the stale advert versions that earlier runs left active."""
    workspace = Workspace(spark, data_dir)
    return upkeep.expire_stale_versions(
        workspace.checked(JOBS), workspace.location
    ).read(upkeep.CHANGES)


REPAIR_STALE_VERSIONS_SQL = """
SELECT _id, website, url, location, scrapeDate,
    max(scrapeDate) OVER (PARTITION BY website, url, location) AS newest_scrape_date
FROM jobs WHERE url IS NOT NULL
QUALIFY isExpired = 'False' AND scrapeDate < newest_scrape_date"""


def refresh_published_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the active published rows for which the matcher has a new listing ID."""
    workspace = Workspace(spark, data_dir)
    store = upkeep.refresh_listings(
        workspace.checked(POSTEDJOBS), workspace.answers(), workspace.location
    )
    changes_df = store.read(upkeep.CHANGES)
    return changes_df.select("_id", "old_listing_id", "listingId", "matchingResults.*")


REFRESH_PUBLISHED_LISTINGS_SQL = f"""
WITH {sql.PUBLISHED_CTE}, {sql.ANSWERS_CTE}
SELECT _id, {sql.normalize_listing_id("e.listingId")} AS old_listing_id, found AS listingId,
    score, textMatch, near, notes
FROM ({sql.join_answers("published")}) e
WHERE kind IS NOT NULL AND {sql.normalize_listing_id("found")} <> old_listing_id"""


def migrate_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the published table from legacy string formats to typed columns."""
    workspace = Workspace(spark, data_dir)
    store = upkeep.migrate_published(workspace.checked(POSTEDJOBS), workspace.location)
    return store.read(POSTEDJOBS).select(*JOB.names, "listingId", "matchingResults.*")


MIGRATE_PUBLISHED_TABLE_SQL = f"""
SELECT _id, {sql.ADVERT_COLUMNS_SQL}, {sql.parse_iso_date("scrapeDate")} AS scrapeDate,
    CASE isExpired WHEN 'True' THEN true WHEN 'False' THEN false END AS isExpired,
    {sql.normalize_listing_id("listingId")} AS listingId, matchingResults.*
FROM postedjobs"""


def archive_expired_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `jobs` into live, archive and quarantine partitions and summarize their contents."""
    workspace = Workspace(spark, data_dir)
    return aggregate_by(
        upkeep.archive_by_month(workspace.checked(JOBS), workspace.location).read(JOBS),
        ["area", "month", "website"],
        row_count="count(1)",
        min_id="min(_id)",
        max_id="max(_id)",
    )


ARCHIVE_EXPIRED_JOBS_SQL = f"""
SELECT CASE isExpired WHEN 'False' THEN 'live' WHEN 'True' THEN 'archive'
        ELSE 'quarantine' END AS area,
    coalesce(strftime({sql.parse_iso_date("scrapeDate")}, '%Y-%m'), 'unknown') AS month, website,
    count(*) AS row_count, min(_id) AS min_id, max(_id) AS max_id
FROM jobs GROUP BY ALL"""
