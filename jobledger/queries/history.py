"""Historical reports on the raw table and the daily crawls."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.columns import with_columns
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import Workspace
from jobledger.reports import crawls, history
from jobledger.schemas import ADVERT_KEY, IS_ACTIVE, JOBS, POSTEDJOBS, VERSION_KEY
from jobledger.sources.messages import decode_cells
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import read_table

_VERSION = f"to_json([{', '.join(VERSION_KEY)}])::VARCHAR"


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table as numbered versions of each advert, with validity date ranges."""
    versions = history.build_version_history(read_table(spark, data_dir, JOBS))
    return with_columns(versions, active=IS_ACTIVE).select(
        "_id", *ADVERT_KEY, "version", "versions", "valid_from", "valid_to", "active"
    )


POSTING_VERSION_HISTORY_SQL = """
SELECT _id, website, url, location, (dense_rank() OVER days)::INTEGER AS version,
    (count(DISTINCT scrapeDate) OVER (PARTITION BY website, url, location))::INTEGER AS versions,
    scrapeDate AS valid_from,
    min(scrapeDate) OVER (days GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS valid_to,
    isExpired IS NOT DISTINCT FROM 'False' AS active
FROM jobs WHERE url IS NOT NULL AND scrapeDate IS NOT NULL
WINDOW days AS (PARTITION BY website, url, location ORDER BY scrapeDate)"""


def posting_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row to a family: the cluster of edits and duplicates of one vacancy."""
    return history.assign_families(read_table(spark, data_dir, JOBS), Scratch(spark))


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily churn per site, including versions that disappear and later reappear."""
    return crawls.compute_churn(read_table(spark, data_dir, "daily_crawls"))


CRAWL_CHURN_SQL = f"""
WITH days AS (
    SELECT website, crawl_date, list(DISTINCT md5({_VERSION})) AS shown
    FROM daily_crawls GROUP BY ALL),
compared AS (
    SELECT *, lag(crawl_date) OVER site AS previous_date, lag(shown, 1, []) OVER site AS previous,
        coalesce(flatten(list(shown) OVER (
            site ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM days WINDOW site AS (PARTITION BY website ORDER BY crawl_date))
SELECT website, crawl_date, previous_date, len(shown) AS versions,
    len(shown) - len(list_intersect(shown, previous)) AS added,
    len(previous) - len(list_intersect(shown, previous)) AS dropped,
    len(list_intersect(shown, earlier)) - len(list_intersect(shown, previous)) AS returned
FROM compared"""


def crawl_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily crawls into the intervals during which each advert was online."""
    return crawls.compute_presence_intervals(
        read_table(spark, data_dir, "daily_crawls")
    )


CRAWL_PRESENCE_SPELLS_SQL = f"""
WITH adverts AS (SELECT * FROM daily_crawls WHERE website IS NOT NULL AND url IS NOT NULL),
absences AS (
    SELECT website, url, crawl_date
    FROM (SELECT DISTINCT website, url FROM adverts)
    JOIN (SELECT DISTINCT website, crawl_date FROM daily_crawls) USING (website)
    EXCEPT SELECT website, url, crawl_date FROM adverts)
SELECT a.website, a.url, min(a.crawl_date) AS first_date, max(a.crawl_date) AS last_date,
    count(DISTINCT a.crawl_date) AS crawls, g.crawl_date AS gone_date,
    count(DISTINCT a.version) AS versions
FROM (SELECT *, {_VERSION} AS version FROM adverts) a
ASOF LEFT JOIN absences g ON a.website = g.website AND a.url = g.url AND a.crawl_date < g.crawl_date
GROUP BY ALL"""


def advert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of adverts still online after each week, by employment type."""
    return crawls.build_life_table(read_table(spark, data_dir, "daily_crawls"))


ADVERT_LIFETIMES_SQL = f"""
WITH adverts AS (
    SELECT website, url, crawl_date, max({sql.parse_posted_date("postedDate")}) AS posted,
        min(employmentType) AS employmentType
    FROM daily_crawls WHERE url IS NOT NULL GROUP BY ALL),
whole AS (
    SELECT website, crawl_date FROM daily_crawls GROUP BY website, crawl_date
    QUALIFY 2 * count(*) >= median(count(*)) OVER (PARTITION BY website)),
followed AS (
    SELECT a.*, later.crawl_date AS seen_next, coalesce(later.crawl_date, whole.crawl_date) AS until
    FROM adverts a
    ASOF LEFT JOIN whole ON a.website = whole.website AND a.crawl_date < whole.crawl_date
    ASOF LEFT JOIN adverts later
      ON a.website = later.website AND a.url = later.url AND a.crawl_date < later.crawl_date),
weeks AS (
    SELECT employmentType, ((crawl_date - posted) // 7)::INTEGER AS week,
        sum(until - crawl_date)::BIGINT AS days_at_risk, count(*) - count(seen_next) AS ended
    FROM followed WHERE posted <= crawl_date AND until IS NOT NULL GROUP BY ALL)
SELECT *, product(exp(-7 * ended / days_at_risk)) OVER (PARTITION BY employmentType ORDER BY week)
    AS survival
FROM weeks"""


def partial_crawl_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or incomplete site crawls, which would expire adverts that are still online."""
    return crawls.find_incomplete_crawls(read_table(spark, data_dir, "daily_crawls"))


PARTIAL_CRAWL_ALERTS_SQL = """
WITH counts AS (SELECT website, crawl_date, count(*) AS n FROM daily_crawls GROUP BY ALL),
sites AS (
    SELECT website, min(crawl_date) AS since, median(n) AS usual_rows FROM counts
    WHERE website IS NOT NULL GROUP BY website)
SELECT website, crawl_date, CASE WHEN n IS NULL THEN 'missing' ELSE 'partial' END AS alert,
    coalesce(n, 0) AS row_count, usual_rows
FROM sites JOIN (SELECT DISTINCT crawl_date FROM counts) ON crawl_date >= since
LEFT JOIN counts USING (website, crawl_date)
WHERE coalesce(n, 0) < usual_rows / 2"""


def silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites absent from every scrape, whose active adverts ingest will never expire."""
    workspace = Workspace(spark, data_dir)
    message_sites = decode_cells(workspace.table("bus_messages"), ["website"])
    scrapes = [
        workspace.table("scrape_snapshot"),
        workspace.table("daily_crawls"),
        message_sites,
    ]
    return crawls.find_unscraped_sites(
        workspace.table(JOBS), workspace.table(POSTEDJOBS), scrapes
    )


SILENT_SITES_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.PUBLISHED_CTE},
scraped AS (
    SELECT website FROM scrape_snapshot UNION SELECT website FROM daily_crawls
    UNION SELECT website FROM decoded)
SELECT website, count(*) FILTER (isExpired = 'False') AS active_jobs,
    (SELECT count(*) FROM published p WHERE {sql.null_safe_equal("p", "j", ["website"])}) AS active_published,
    max(scrapeDate) AS last_scrape_date
FROM jobs j ANTI JOIN scraped s ON {sql.null_safe_equal("s", "j", ["website"])}
GROUP BY website HAVING active_jobs > 0"""
