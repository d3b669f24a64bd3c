"""Keys, lineage and deduplication order for advert rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.keys import fingerprint, stable_id
from jobledger.functions.text import descending_sort_key
from jobledger.operators.columns import conform_to_schema, with_columns, missing_columns
from jobledger.operators.dedup import first_per_key
from jobledger.schemas import (
    ACTIVE,
    IS_ACTIVE,
    JOBS,
    LINEAGE,
    POSTING_KEY,
    PUBLISH_KEY,
    VERSION_KEY,
)

FINGERPRINT_KEYS = {
    "versionKey": VERSION_KEY,
    "publishKey": PUBLISH_KEY,
    "postingKey": POSTING_KEY,
}

# Final tie-breaker: pre-existing rows first, ordered by id, then feed rows by their feed position.
ARRIVAL_ORDER = ("originSeq", "originLabel", "_id")


def with_tracking_columns(df: DataFrame) -> DataFrame:
    """Add any missing lineage and fingerprint columns to advert rows.

    A ledger persists these columns, so its runs can compare adverts without reading their text.
    """
    missing = missing_columns(df, FINGERPRINT_KEYS)
    fingerprints = {name: fingerprint(*FINGERPRINT_KEYS[name]) for name in missing}
    return with_columns(conform_to_schema(df, LINEAGE), **fingerprints)


def to_raw_rows(
    adverts: DataFrame, scrape_date: Column, **lineage: Column | str
) -> DataFrame:
    """Convert scraped adverts to active raw rows with the given lineage columns.

    `_id` is derived from the lineage, so it is unique and stable across retries.
    """
    return with_columns(
        with_tracking_columns(with_columns(adverts, **lineage)),
        _id=stable_id(f"'{JOBS}'", *LINEAGE.names),
        scrapeDate=scrape_date.cast("string"),
        isExpired=F.lit(ACTIVE),
    )


def newest_first_sort_key(*tie_breakers: str) -> Column:
    """Build a struct sort key whose minimum identifies the latest advert of a posting.

    Orders by `postedDate` descending (compared as a string), then `url` ascending, both with nulls
    last, then `tie_breakers` ascending. `url` and the tie-breakers are fields of the struct.
    """
    return F.struct(
        descending_sort_key("postedDate").alias("recency"),
        F.isnull("url").alias("no_url"),
        "url",
        *tie_breakers,
    )


def latest_per_posting(jobs: DataFrame) -> DataFrame:
    """Return the most recently posted active row for each posting."""
    active = with_tracking_columns(jobs).filter(IS_ACTIVE)
    order_by = F.desc_nulls_last("postedDate"), F.asc_nulls_last("url"), *ARRIVAL_ORDER
    return first_per_key(active, ["postingKey"], *order_by)


def first_url_per_posting(jobs: DataFrame) -> DataFrame:
    """Return the first active row by URL for each posting with a title, employer and location."""
    active = with_tracking_columns(jobs).filter(IS_ACTIVE).dropna(subset=POSTING_KEY)
    return first_per_key(
        active, ["postingKey"], F.asc_nulls_last("url"), *ARRIVAL_ORDER
    )
