"""Churn, presence and survival reports for sites and adverts across daily crawls.

Rows are reduced to one per key and day before windowing, so each window partition is bounded by
the number of days.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from jobledger.functions.times import parse_posted_date
from jobledger.operators.adverts import with_tracking_columns
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import drop_matching, lookup
from jobledger.schemas import IS_ACTIVE


def _window_by_date(*partition_keys: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY crawl_date)"


def compute_churn(crawls_df: DataFrame) -> DataFrame:
    """Count total, added, dropped and returning advert versions per website and crawl."""
    observations_df = (
        with_tracking_columns(crawls_df)
        .select("website", "versionKey", "crawl_date")
        .distinct()
    )
    last_seen_df = with_columns(
        observations_df,
        last_seen=f"lag(crawl_date) {_window_by_date('website', 'versionKey')}",
    )
    cohorts_df = aggregate_by(
        last_seen_df, ["website", "crawl_date", "last_seen"], size="count(1)"
    )
    daily_counts_df = aggregate_by(
        cohorts_df,
        ["website", "crawl_date"],
        versions="sum(size)",
        seen_before="sum(if(last_seen IS NULL, 0, size))",
        newest_cohort="max(last_seen)",
        newest_size="max_by(size, last_seen)",
    )
    lagged_df = with_columns(
        daily_counts_df,
        previous_date=f"lag(crawl_date) {_window_by_date('website')}",
        previous_versions=f"lag(versions, 1, 0) {_window_by_date('website')}",
    )
    return with_columns(
        lagged_df, kept="if(newest_cohort = previous_date, newest_size, 0)"
    ).selectExpr(
        "website",
        "crawl_date",
        "previous_date",
        "versions",
        "versions - kept AS added",
        "previous_versions - kept AS dropped",
        "seen_before - kept AS returned",
    )


def _build_site_calendar(crawls_df: DataFrame) -> DataFrame:
    """Return each non-null website's crawl dates, with sequence number `day` and `next_date`."""
    return with_columns(
        crawls_df.filter("website IS NOT NULL")
        .select("website", "crawl_date")
        .distinct(),
        day=f"row_number() {_window_by_date('website')}",
        next_date=f"lead(crawl_date) {_window_by_date('website')}",
    )


def compute_presence_intervals(crawls_df: DataFrame) -> DataFrame:
    """Return the intervals in which each (website, url) appeared in every crawl of its website."""
    calendar_df = _build_site_calendar(crawls_df)
    observation_key = ["website", "url", "crawl_date"]
    adverts_df = crawls_df.dropna(subset=["website", "url"])
    presence_df = with_columns(
        lookup(
            adverts_df.select(*observation_key).distinct(),
            calendar_df,
            ["website", "crawl_date"],
        ),
        misses=f"day - row_number() {_window_by_date('website', 'url')}",
    )
    observations_df = lookup(
        with_tracking_columns(adverts_df).select(*observation_key, "versionKey"),
        presence_df,
        observation_key,
    )
    return aggregate_by(
        observations_df,
        ["website", "url", "misses"],
        first_date="min(crawl_date)",
        last_date="max(crawl_date)",
        crawls="max(day) - min(day) + 1L",
        gone_date="max_by(next_date, day)",
        versions="count(DISTINCT versionKey)",
    ).drop("misses")


def build_life_table(crawls_df: DataFrame) -> DataFrame:
    """Estimate survival of adverts with a posted date, by employment type and `week` of age.

    An advert is at risk from one observation to the next, so a temporary gap is not a removal.
    After its last observation, it counts as `ended` at the site's next complete crawl. A partial
    crawl (under half the site's median row count) is not evidence that an advert was removed.
    `survival` is the fraction still online after the week, assuming zero hazard in unobserved weeks.
    """
    observation_key = ["website", "url", "crawl_date"]
    parsed_df = with_columns(
        crawls_df.dropna(subset=observation_key), posted=parse_posted_date("postedDate")
    )
    observations_df = with_columns(
        aggregate_by(
            parsed_df,
            observation_key,
            posted="max(posted)",
            employmentType="min(employmentType)",
        ),
        seen_next=f"lead(crawl_date) {_window_by_date('website', 'url')}",
        week="int(datediff(crawl_date, posted) div 7)",
    )
    crawl_sizes_df = with_columns(
        aggregate_by(crawls_df, ["website", "crawl_date"], size="count(1)"),
        whole="2 * size >= median(size) OVER (PARTITION BY website)",
    )
    calendar_df = with_columns(
        crawl_sizes_df,
        next_whole="""min(if(whole, crawl_date, NULL)) OVER (PARTITION BY website
                      ORDER BY crawl_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    )
    risk_intervals_df = with_columns(
        lookup(observations_df, calendar_df, ["website", "crawl_date"]),
        until="coalesce(seen_next, next_whole)",
    )
    weekly_df = aggregate_by(
        risk_intervals_df.filter("until IS NOT NULL AND posted <= crawl_date"),
        ["employmentType", "week"],
        days_at_risk="sum(datediff(until, crawl_date))",
        ended="count_if(seen_next IS NULL)",
    )
    cumulative_hazard = (
        "sum(7 * ended / days_at_risk) OVER (PARTITION BY employmentType ORDER BY week)"
    )
    return with_columns(weekly_df, survival=f"exp(-{cumulative_hazard})")


def find_incomplete_crawls(crawls_df: DataFrame) -> DataFrame:
    """Find crawls where a known website is 'missing' or 'partial' (under half its median size)."""
    counts_df = aggregate_by(crawls_df, ["website", "crawl_date"], row_count="count(1)")
    site_stats_df = aggregate_by(
        counts_df.filter("website IS NOT NULL"),
        ["website"],
        since="min(crawl_date)",
        usual_rows="median(row_count)",
        sizes="map_from_entries(collect_list(struct(crawl_date, row_count)))",
    )
    crawl_dates = crawls_df.selectExpr("collect_set(crawl_date)").scalar()
    expected_df = with_columns(
        with_columns(site_stats_df, days=crawl_dates), crawl_date="explode(days)"
    )
    return (
        with_columns(expected_df, row_count="coalesce(sizes[crawl_date], 0)")
        .filter("crawl_date >= since AND row_count < usual_rows / 2")
        .selectExpr(
            "website",
            "crawl_date",
            "if(row_count = 0, 'missing', 'partial') AS alert",
            "row_count",
            "usual_rows",
        )
    )


def find_unscraped_sites(
    jobs_df: DataFrame, postedjobs_df: DataFrame, scrape_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Find websites absent from all of `scrape_dfs`, whose active raw rows thus never expire."""
    scraped_sites_df = reduce(
        DataFrame.union, (df.select("website") for df in scrape_dfs)
    )
    site_stats_df = aggregate_by(
        jobs_df,
        ["website"],
        active_jobs=f"count_if({IS_ACTIVE})",
        last_scrape_date="max(scrapeDate)",
    )
    unscraped_sites_df = drop_matching(
        site_stats_df.filter("active_jobs > 0"), scraped_sites_df, ["website"]
    )
    published_counts_df = aggregate_by(
        postedjobs_df.filter(IS_ACTIVE), ["website"], published="count(1)"
    )
    return lookup(unscraped_sites_df, published_counts_df, ["website"]).selectExpr(
        "website",
        "active_jobs",
        "coalesce(published, 0) AS active_published",
        "last_scrape_date",
    )
