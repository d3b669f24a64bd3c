"""Streaming jobs that incrementally update tables from crawl rows and matcher responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobledger.matching.enrich import AnswerSource, attach_listings
from jobledger.matching.resolver import LOOKUP_TABLE
from jobledger.matching.responses import parse_successful_responses
from jobledger.operators.adverts import newest_first_sort_key, with_tracking_columns
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.dedup import first_per_key
from jobledger.operators.joins import drop_matching
from jobledger.schemas import ADDRESS_COLUMNS, MATCH_EVIDENCE, POSTING_KEY, REQUEST_KEY
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore
from jobledger.streaming.runner import StreamJob

LATEST_POSTINGS = "latest_postings"
ANNOUNCEMENTS = "announcements"
KNOWN_VERSIONS = "known_versions"


def start_listing_lookup(responses_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert each request's latest successful response into `listing_lookup`, in any arrival order."""
    response_struct = F.struct(
        "call_id", "answered_at", "listingId", *MATCH_EVIDENCE.names
    )
    latest_df = aggregate_by(
        parse_successful_responses(responses_df),
        REQUEST_KEY,
        answer=F.max(response_struct),
    )
    return job.upsert_changes(
        latest_df.select(*REQUEST_KEY, "answer.*"), LOOKUP_TABLE, REQUEST_KEY
    )


def start_latest_postings(crawls_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert each posting's most recently posted advert and crawl stats into `latest_postings`."""
    aggregated_df = aggregate_by(
        crawls_df,
        POSTING_KEY,
        best=F.min(newest_first_sort_key("row_id", "website", "postedDate")),
        sightings="count(1)",
        first_seen="min(crawl_date)",
        last_seen="max(crawl_date)",
    )
    flattened_df = aggregated_df.select(
        *POSTING_KEY,
        "best.row_id",
        "best.url",
        "best.website",
        "best.postedDate",
        "sightings",
        "first_seen",
        "last_seen",
    )
    return job.upsert_changes(flattened_df, LATEST_POSTINGS, POSTING_KEY)


def start_announcements(
    crawls_df: DataFrame,
    jobs_df: DataFrame,
    answer_source: AnswerSource,
    job: StreamJob,
) -> StreamingQuery:
    """Append the first occurrence of each advert version not in `jobs_df` to `announcements`.

    The history is reduced to fingerprints once, in the first batch. Later batches deduplicate
    against only those and the fingerprints of earlier announcements.
    """

    def append_new_versions(store: TableStore, batch_df: DataFrame) -> None:
        if not store.has(KNOWN_VERSIONS):
            for name in (KNOWN_VERSIONS, ANNOUNCEMENTS):
                store.bucket_by(name, "versionKey")
            store.append(
                KNOWN_VERSIONS, with_tracking_columns(jobs_df).select("versionKey")
            )
        projected_df = with_tracking_columns(batch_df).select(
            "versionKey",
            "row_id",
            "crawl_date",
            "website",
            "url",
            "jobTitle",
            "location",
            "postedDate",
            *ADDRESS_COLUMNS,
        )
        with Scratch(store.spark) as scratch:
            deduplicated_df = scratch.keep(
                first_per_key(projected_df, ["versionKey"], "row_id")
            )
            # Filter the history to this batch's keys first, so a small batch does not shuffle it.
            new_df, keys_df = deduplicated_df, deduplicated_df.select("versionKey")
            for name in filter(store.has, (KNOWN_VERSIONS, ANNOUNCEMENTS)):
                new_df = drop_matching(
                    new_df, store.read(name, keys_df), ["versionKey"]
                )
            with_ids_df = with_columns(new_df, _id="lower(hex(versionKey))")
            store.append(ANNOUNCEMENTS, attach_listings(with_ids_df, answer_source))

    return job.commit_batches(crawls_df, append_new_versions)
