"""Cross-site deduplication and reports on duplicates."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.queries import sql_parts as sql
from jobledger.reports import duplicates
from jobledger.schemas import ADVERT_COLUMNS, JOBS, LISTING_KEY, POSTEDJOBS, POSTING_KEY
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import read_table


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently posted active advert per title, employer and location."""
    latest = duplicates.get_winners_with_counts(read_table(spark, data_dir, JOBS))
    return latest.select("_id", *ADVERT_COLUMNS, "scrapeDate", "group_rows")


DEDUP_LATEST_SQL = f"""
WITH {sql.WINNERS_CTE},
sized AS (SELECT _id, count(*) OVER (PARTITION BY {sql.POSTING_KEY_SQL}) AS group_rows FROM active)
SELECT _id, {sql.ADVERT_COLUMNS_SQL}, scrapeDate, group_rows FROM winners JOIN sized USING (_id)"""


def misdated_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings where deduplication keeps an older or undated advert due to its date format."""
    return duplicates.find_misdated_winners(read_table(spark, data_dir, JOBS))


MISDATED_WINNERS_SQL = f"""
WITH {sql.WINNERS_CTE},
dated AS (
    SELECT *, {sql.parse_posted_date("postedDate")} AS day,
        max(day) OVER (PARTITION BY {sql.POSTING_KEY_SQL}) AS newest_day
    FROM active)
SELECT {sql.POSTING_KEY_SQL}, _id AS winner_id, postedDate, newest_day
FROM dated SEMI JOIN winners USING (_id) WHERE day IS DISTINCT FROM newest_day"""


def dedup_earliest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest active published adverts per title, listing and employer, with ties."""
    earliest = duplicates.get_earliest_published(
        read_table(spark, data_dir, POSTEDJOBS)
    )
    return earliest.select(
        "_id", *LISTING_KEY, "timestamp", "url", "location", "group_rows", "kept_rows"
    )


DEDUP_EARLIEST_TIES_SQL = f"""
WITH {sql.PUBLISHED_CTE},
sized AS (
    SELECT *, coalesce(listingId, '') AS found,
        count(*) OVER (PARTITION BY jobTitle, coalesce(listingId, ''), issuer) AS group_rows
    FROM published)
SELECT _id, jobTitle, found AS listingId, issuer, timestamp, url, location, group_rows,
    count(*) OVER (PARTITION BY jobTitle, found, issuer) AS kept_rows
FROM ({sql.filter_earliest("sized")})"""


def collect_posting_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all URLs for each posting, along with one representative row."""
    return duplicates.collect_url_lists(read_table(spark, data_dir, JOBS)).selectExpr(
        *POSTING_KEY,
        "urls",
        "url_count",
        "first.url AS first_url",
        "first._id",
        "first.website",
        "first.postedDate",
    )


COLLECT_POSTING_URLS_SQL = f"""
WITH {sql.FIRST_URLS_CTE},
lists AS (
    SELECT {sql.POSTING_KEY_SQL}, coalesce(string_agg(url, ' ' ORDER BY url), '') AS urls,
        count(url) AS url_count, min(url) AS first_url
    FROM located GROUP BY ALL)
SELECT lists.*, _id, website, postedDate FROM lists JOIN first_urls USING ({sql.POSTING_KEY_SQL})"""


def sort_by_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active adverts newest first, with a stable position for pagination."""
    output_columns = ("postedDate", "url", "jobTitle", "website")
    jobs = read_table(
        spark, data_dir, JOBS, columns=["_id", "isExpired", *output_columns]
    )
    return duplicates.rank_by_posted_date(jobs, Scratch(spark)).select(
        "_id", "position", *output_columns
    )


SORT_BY_POSTED_DATE_SQL = f"""
WITH {sql.ACTIVE_CTE}
SELECT _id,
    row_number() OVER (ORDER BY postedDate DESC NULLS LAST, url NULLS LAST, _id) AS position,
    postedDate, url, jobTitle, website
FROM active"""


def cross_site_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicated postings and their time lag per pair of original and copying site."""
    return duplicates.summarize_cross_site_copies(read_table(spark, data_dir, JOBS))


CROSS_SITE_COPIES_SQL = f"""
WITH firsts AS (
    SELECT {sql.POSTING_KEY_SQL}, website, min(timestamp) AS seen FROM jobs
    WHERE jobTitle || issuer || location || website || timestamp IS NOT NULL GROUP BY ALL),
lags AS (
    SELECT first(website) OVER posting AS original_site, website AS copy_site,
        seen - first(seen) OVER posting AS lag
    FROM firsts WINDOW posting AS (PARTITION BY {sql.POSTING_KEY_SQL} ORDER BY seen, website))
SELECT original_site, copy_site, count(*) AS postings, min(lag) AS min_lag_ms,
    avg(lag) AS mean_lag_ms
FROM lags WHERE original_site <> copy_site GROUP BY ALL"""


def site_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's postings that survive deduplication and those exclusive to the site."""
    return duplicates.compute_site_contribution(read_table(spark, data_dir, JOBS))


SITE_CONTRIBUTION_SQL = f"""
WITH {sql.WINNERS_CTE},
offers AS (
    SELECT website, count(*) AS copies, bool_or(_id IN (SELECT _id FROM winners)) AS wins,
        count(*) OVER (PARTITION BY {sql.POSTING_KEY_SQL}) AS sites
    FROM active GROUP BY {sql.POSTING_KEY_SQL}, website)
SELECT website, sum(copies)::BIGINT AS active_rows, count(*) AS postings,
    count(*) FILTER (sites = 1) AS exclusive_postings, count(*) FILTER (wins) AS won_postings,
    exclusive_postings / postings AS exclusive_share
FROM offers GROUP BY website"""


def spelling_variant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate postings whose keys differ only in case, whitespace or Unicode form."""
    return duplicates.find_spelling_variants(read_table(spark, data_dir, JOBS))


def _normalize_text_sql(text: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({text})), '[{sql.WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


SPELLING_VARIANT_POSTINGS_SQL = f"""
WITH {sql.FIRST_URLS_CTE}
SELECT {_normalize_text_sql("jobTitle")} AS title_key, {_normalize_text_sql("issuer")} AS issuer_key,
    {_normalize_text_sql("location")} AS location_key, count(DISTINCT ({sql.POSTING_KEY_SQL})) AS spellings,
    count(*) AS active_rows, min(_id) AS first_id
FROM located GROUP BY ALL HAVING spellings > 1"""
