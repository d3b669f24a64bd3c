"""Deduplication reports: winning rows, cross-site duplicates and undetected duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.text import spelling_key
from jobledger.functions.times import parse_posted_date
from jobledger.operators.adverts import (
    ARRIVAL_ORDER,
    latest_per_posting,
    newest_first_sort_key,
    with_tracking_columns,
)
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.operators.ordering import with_global_row_number
from jobledger.plans.publish import IS_PUBLISHABLE
from jobledger.schemas import IS_ACTIVE, LISTING_KEY, POSTING_KEY
from jobledger.sources.scratch import Scratch


def get_winners_with_counts(jobs: DataFrame) -> DataFrame:
    """Return each posting's deduplication winner, with its active row count in `group_rows`."""
    counts_df = aggregate_by(
        with_tracking_columns(jobs).filter(IS_ACTIVE),
        ["postingKey"],
        group_rows="count(1)",
    )
    # Both sides are already unique and partitioned on the join key, so no shuffle is needed.
    return latest_per_posting(jobs).join(counts_df, "postingKey", "left")


def find_misdated_winners(jobs: DataFrame) -> DataFrame:
    """Find postings whose winner is not the latest advert because `postedDate` sorts as a string.

    For example, 'Today' and '31/01/2024' both sort after any ISO date in this century.
    """
    dated_df = with_columns(
        with_tracking_columns(jobs).filter(IS_ACTIVE),
        day=parse_posted_date("postedDate"),
    )
    postings_df = aggregate_by(
        dated_df,
        POSTING_KEY,
        winner=F.min(newest_first_sort_key(*ARRIVAL_ORDER, "postedDate", "day")),
        newest_day="max(day)",
    )
    return postings_df.filter("NOT winner.day <=> newest_day").selectExpr(
        *POSTING_KEY, "winner._id AS winner_id", "winner.postedDate", "newest_day"
    )


def get_earliest_published(postedjobs: DataFrame) -> DataFrame:
    """Return the active published rows with the earliest timestamp per title, listing and employer.

    Ties are all retained. `group_rows` is the group size and `kept_rows` the number retained.
    """
    active_df = postedjobs.filter(IS_ACTIVE).filter(IS_PUBLISHABLE)
    normalized_df = with_columns(active_df, listingId="coalesce(listingId, '')")
    timestamp_counts_df = aggregate_by(
        normalized_df, [*LISTING_KEY, "timestamp"], copies="count(1)"
    )
    earliest_df = aggregate_by(
        timestamp_counts_df,
        LISTING_KEY,
        group_rows="sum(copies)",
        kept_rows="coalesce(min_by(copies, timestamp), sum(copies))",
        timestamp="min(timestamp)",
    )
    return lookup(normalized_df, earliest_df, [*LISTING_KEY, "timestamp"], "inner")


def paginate_urls(jobs: DataFrame) -> DataFrame:
    """Split each posting's sorted URLs into pages small enough for a single task.

    Each `page` corresponds to one range partition. `urls` holds its space-separated URLs,
    `url_count` their count, and `first` its first row in sort order.
    """
    active_df = jobs.filter(IS_ACTIVE).dropna(subset=POSTING_KEY)
    projected_df = active_df.select(*POSTING_KEY, "url", "_id", "website", "postedDate")
    partitioned_df = projected_df.repartitionByRange(
        *POSTING_KEY, F.asc_nulls_last("url"), "_id"
    )
    return aggregate_by(
        with_columns(partitioned_df, page="spark_partition_id()"),
        [*POSTING_KEY, "page"],
        urls="if(count(url) = 0, NULL, array_join(sort_array(collect_list(url)), ' '))",
        url_count="count(url)",
        first="min(struct(url IS NULL AS no_url, url, _id, website, postedDate))",
    )


def collect_url_lists(jobs: DataFrame) -> DataFrame:
    """Concatenate each posting's pages from `paginate_urls`. The result must fit in one value."""
    return aggregate_by(
        paginate_urls(jobs),
        POSTING_KEY,
        urls="array_join(sort_array(collect_list(struct(page, urls))).urls, ' ')",
        url_count="sum(url_count)",
        first="min(first)",
    )


def rank_by_posted_date(jobs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return active rows with a 1-based `position` by `postedDate` descending, `url` and `_id`."""
    sort_order = [F.desc_nulls_last("postedDate"), F.asc_nulls_last("url"), "_id"]
    return with_global_row_number(jobs.filter(IS_ACTIVE), sort_order, scratch)[0]


def summarize_cross_site_copies(jobs: DataFrame) -> DataFrame:
    """Count duplicated postings and measure the lag for each (original site, copy site) pair.

    Each site is compared only with the site that had the posting first, not with other copies.
    """
    valid_df = jobs.dropna(subset=[*POSTING_KEY, "website", "timestamp"])
    first_seen_df = aggregate_by(
        valid_df, [*POSTING_KEY, "website"], seen="min(timestamp)"
    )
    originals_df = aggregate_by(
        first_seen_df,
        POSTING_KEY,
        original="min(struct(seen, website))",
        sites="count(1)",
    ).filter("sites > 1")
    duplicates_df = (
        lookup(first_seen_df, originals_df, POSTING_KEY, "inner")
        .filter("website <> original.website")
        .selectExpr(
            "original.website AS original_site",
            "website AS copy_site",
            "try_subtract(seen, original.seen) AS lag",
        )
    )
    return aggregate_by(
        duplicates_df,
        ["original_site", "copy_site"],
        postings="count(1)",
        min_lag_ms="min(lag)",
        mean_lag_ms="avg(lag)",
    )


def compute_site_contribution(jobs: DataFrame) -> DataFrame:
    """Count active rows, postings, exclusive postings and deduplication wins per website."""
    site_postings_df = aggregate_by(
        with_tracking_columns(jobs).filter(IS_ACTIVE),
        [*POSTING_KEY, "website"],
        copies="count(1)",
        best=F.min(newest_first_sort_key(*ARRIVAL_ORDER)),
    )
    postings_df = aggregate_by(
        site_postings_df, POSTING_KEY, website="min_by(website, best)", sites="count(1)"
    )
    win_counts_df = aggregate_by(
        postings_df, ["website"], alone="count_if(sites = 1)", won="count(1)"
    )
    totals_df = aggregate_by(
        site_postings_df, ["website"], active_rows="sum(copies)", postings="count(1)"
    )
    return with_columns(
        lookup(totals_df, win_counts_df, ["website"]),
        exclusive_postings="coalesce(alone, 0)",
        won_postings="coalesce(won, 0)",
        exclusive_share="coalesce(alone, 0) / postings",
    ).drop("alone", "won")


def find_spelling_variants(jobs: DataFrame) -> DataFrame:
    """Find postings whose keys differ only in case, whitespace or Unicode normalization form."""
    active_df = jobs.filter(IS_ACTIVE).dropna(subset=POSTING_KEY)
    variants_df = aggregate_by(
        active_df, POSTING_KEY, copies="count(1)", smallest_id="min(_id)"
    )
    normalized_keys = dict(
        zip(("title_key", "issuer_key", "location_key"), map(spelling_key, POSTING_KEY))
    )
    return aggregate_by(
        with_columns(variants_df, **normalized_keys),
        list(normalized_keys),
        spellings="count(1)",
        active_rows="sum(copies)",
        first_id="min(smallest_id)",
    ).filter("spellings > 1")
