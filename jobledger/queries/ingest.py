"""Queries that run the ingest stage on `scrape_snapshot` or preview its changes."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.diff import filter_to_snapshot_sites
from jobledger.plans.ingest import ingest
from jobledger.plans.runs import BY_URL_RULES, GUARDED_RULES, STANDARD_RULES, Rules
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import SNAPSHOT_RUN, Workspace, read_with_lineage
from jobledger.reports import snapshots
from jobledger.schemas import ADVERT_COLUMNS, IS_ACTIVE, JOBS, POSTING_KEY, VERSION_KEY
from jobledger.sources.tables import read_table

_VERSION = ", ".join(VERSION_KEY)


def _ingest(workspace: Workspace, rules: Rules) -> DataFrame:
    snapshot = workspace.snapshot()
    workspace.create_ledger(JOBS)
    jobs = read_with_lineage(
        ingest(snapshot, workspace.location, SNAPSHOT_RUN, rules), JOBS
    )
    return jobs.select("origin", "origin_id", *ADVERT_COLUMNS, "scrapeDate", "active")


def _ingested_sql(key: tuple[str, ...]) -> str:
    return f"""{sql.SCOPE_CTE},
    inserts AS (SELECT * FROM scrape_snapshot s ANTI JOIN scope j ON {sql.null_safe_equal("s", "j", key)}),
    expiries AS (SELECT * FROM scope j ANTI JOIN scrape_snapshot s ON {sql.null_safe_equal("s", "j", key)}),
    ingested AS (
        SELECT 'jobs' AS origin, _id AS origin_id, {sql.ADVERT_COLUMNS_SQL}, scrapeDate,
            _id IN (SELECT _id FROM active EXCEPT SELECT _id FROM expiries) AS active
        FROM jobs
        UNION ALL
        SELECT 'scrape_snapshot', row_id::VARCHAR, {sql.ADVERT_COLUMNS_SQL}, '2024-06-08', true
        FROM inserts)"""


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `jobs` after appending the snapshot's new versions and expiring missing ones."""
    return _ingest(Workspace(spark, data_dir), STANDARD_RULES)


INGEST_SNAPSHOT_SQL = f"WITH {_ingested_sql(VERSION_KEY)} SELECT * FROM ingested"


def ingest_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `jobs` after an ingest keyed on URL only, which ignores edits to stored adverts."""
    return _ingest(Workspace(spark, data_dir), BY_URL_RULES)


INGEST_BY_URL_SQL = f"WITH {_ingested_sql(('url',))} SELECT * FROM ingested"


def ingest_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `jobs` after an ingest that skips expiry on sites scraped at under half their size."""
    return _ingest(Workspace(spark, data_dir), GUARDED_RULES)


INGEST_GUARDED_SQL = f"""
WITH {_ingested_sql(VERSION_KEY)},
spared AS (
    SELECT _id FROM scope j
    QUALIFY count(*) OVER (PARTITION BY website)
        > 2 * (SELECT count(*) FROM scrape_snapshot s WHERE {sql.null_safe_equal("s", "j", ["website"])}))
SELECT * REPLACE (i.active OR origin_id IN (SELECT _id FROM spared) AS active) FROM ingested i"""


def scope_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of active stored rows for the sites in the snapshot."""
    columns = ["_id", "website", *VERSION_KEY]
    jobs = read_table(spark, data_dir, JOBS, IS_ACTIVE, [*columns, "isExpired"])
    sites = read_table(spark, data_dir, "scrape_snapshot", columns=["website"])
    return filter_to_snapshot_sites(jobs, sites).select(*columns)


SCOPE_TO_SITES_SQL = f"WITH {sql.SCOPE_CTE} SELECT _id, website, {_VERSION} FROM scope"


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each advert version as new, expired or unchanged, as a dry run of ingest."""
    workspace = Workspace(spark, data_dir)
    return snapshots.diff_versions(
        workspace.table("scrape_snapshot"), workspace.table(JOBS)
    )


SNAPSHOT_DIFF_SQL = f"""
WITH {sql.SCOPE_CTE},
scraped AS (SELECT {_VERSION}, count(*) AS n FROM scrape_snapshot GROUP BY ALL),
kept AS (SELECT {_VERSION}, count(*) AS n FROM scope GROUP BY ALL)
SELECT {", ".join(f"coalesce(s.{name}, j.{name}) AS {name}" for name in VERSION_KEY)},
    CASE WHEN j.n IS NULL THEN 'new' WHEN s.n IS NULL THEN 'expired' ELSE 'unchanged' END AS change,
    coalesce(s.n, 0) AS snapshot_rows, coalesce(j.n, 0) AS stored_rows
FROM scraped s FULL JOIN kept j ON {sql.null_safe_equal("s", "j", VERSION_KEY)}"""


def site_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged and expired adverts for each site in the snapshot."""
    workspace = Workspace(spark, data_dir)
    return snapshots.count_changes_by_site(
        workspace.table("scrape_snapshot"), workspace.table(JOBS)
    )


SITE_CHANGE_COUNTS_SQL = f"""
WITH {_ingested_sql(VERSION_KEY)},
tagged AS (
    SELECT website, 'scraped' AS tag FROM scrape_snapshot
    UNION ALL SELECT website, 'new' FROM inserts
    UNION ALL SELECT website, 'stored' FROM scope
    UNION ALL SELECT website, 'expired' FROM expiries)
SELECT website, count(*) FILTER (tag = 'new') AS new_rows,
    count(*) FILTER (tag = 'scraped') - new_rows AS unchanged_rows,
    count(*) FILTER (tag = 'stored') AS stored_rows,
    count(*) FILTER (tag = 'expired') AS expired_rows
FROM tagged GROUP BY website"""


def ingest_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and expiries caused by the snapshot, each with its reason."""
    workspace = Workspace(spark, data_dir)
    feed = snapshots.write_change_feed(
        workspace.snapshot(), workspace.table(JOBS), SNAPSHOT_RUN, workspace.location
    )
    common_columns = ("reason", "website", "url", "jobTitle", "postedDate")
    inserts = feed.read("inserts").selectExpr(
        "'insert' AS action", "string(originSeq) AS origin_id", *common_columns
    )
    return inserts.union(
        feed.read("expiries").selectExpr("'expire'", "_id", *common_columns)
    )


INGEST_CHANGE_FEED_SQL = f"""
WITH {_ingested_sql(VERSION_KEY)}
SELECT 'insert' AS action, row_id::VARCHAR AS origin_id,
    CASE WHEN url IN (SELECT url FROM scope) THEN 'edited'
         WHEN url IN (SELECT url FROM jobs) THEN 'returned' ELSE 'first_seen' END AS reason,
    website, url, jobTitle, postedDate
FROM inserts
UNION ALL
SELECT 'expire', _id,
    CASE WHEN url IN (SELECT url FROM scrape_snapshot) THEN 'edited' ELSE 'removed' END,
    website, url, jobTitle, postedDate
FROM expiries"""


def edited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changed fields of adverts that are still online, and whether ingest detects each."""
    workspace = Workspace(spark, data_dir)
    return snapshots.find_field_edits(
        workspace.table("scrape_snapshot"), workspace.table(JOBS)
    )


_EDITABLE = ", ".join(snapshots.TRACKED_FIELDS + snapshots.UNTRACKED_FIELDS)

EDITED_FIELDS_SQL = f"""
WITH {sql.ACTIVE_CTE},
sides AS (
    SELECT 1 AS side, website, url, {_EDITABLE}
    FROM scrape_snapshot SEMI JOIN active USING (website, url)
    UNION ALL
    SELECT 2, website, url, {_EDITABLE} FROM active SEMI JOIN scrape_snapshot USING (website, url)),
seen AS (
    SELECT website, url, field, value, bit_or(side) AS sides
    FROM sides UNPIVOT INCLUDE NULLS (value FOR field IN ({_EDITABLE})) GROUP BY ALL)
SELECT website, url, field, count(*) FILTER (sides = 1) AS values_added,
    count(*) FILTER (sides = 2) AS values_removed, field IN {snapshots.TRACKED_FIELDS} AS noticed
FROM seen WHERE sides <> 3 GROUP BY website, url, field"""


def winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose published version must change after the snapshot is ingested."""
    workspace = Workspace(spark, data_dir)
    changes = snapshots.find_changed_winners(
        workspace.table("scrape_snapshot"), workspace.table(JOBS), SNAPSHOT_RUN
    )
    return changes.selectExpr(
        *POSTING_KEY,
        "change",
        "before._id AS old_id",
        f"if(after IS NULL, NULL, coalesce(after.origin, '{JOBS}')) AS new_origin",
        "coalesce(string(after.originSeq), after._id) AS new_id",
        "after.website AS new_website",
    )


WINNER_CHANGES_SQL = f"""
WITH {_ingested_sql(VERSION_KEY)},
earlier AS (
    SELECT DISTINCT ON ({sql.POSTING_KEY_SQL}) * FROM active
    ORDER BY postedDate DESC NULLS LAST, url NULLS LAST, _id),
later AS (
    SELECT DISTINCT ON ({sql.POSTING_KEY_SQL}) * FROM ingested WHERE ingested.active
    ORDER BY postedDate DESC NULLS LAST, url NULLS LAST,
        CASE WHEN origin <> 'jobs' THEN origin_id::BIGINT END NULLS FIRST, origin_id)
SELECT {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in POSTING_KEY)},
    CASE WHEN a._id IS NULL THEN 'added' WHEN b.origin IS NULL THEN 'removed'
         ELSE 'replaced' END AS change,
    a._id AS old_id, b.origin AS new_origin, b.origin_id AS new_id, b.website AS new_website
FROM earlier a FULL JOIN later b ON {sql.null_safe_equal("a", "b", POSTING_KEY)}
WHERE b.origin IS DISTINCT FROM 'jobs' OR a._id IS DISTINCT FROM b.origin_id"""


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshot per site and text field, to detect broken scrapers before ingesting."""
    return snapshots.profile_data_quality(
        read_table(spark, data_dir, "scrape_snapshot")
    )


SNAPSHOT_QUALITY_PROFILE_SQL = f"""
SELECT website, field, count(*) AS row_count, count(*) FILTER (value IS NULL) AS nulls,
    count(*) FILTER (value = '') AS empties,
    count(*) FILTER (regexp_matches(value, '^{sql.PADDING_PATTERN}|{sql.PADDING_PATTERN}$')) AS padded,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM scrape_snapshot
UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(snapshots.PROFILED_FIELDS)}))
GROUP BY ALL"""
