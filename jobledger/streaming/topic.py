"""Streaming jobs that monitor the message topic: inbox, hourly traffic and site freshness."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobledger.functions.json_text import parse_json_object, json_type, json_value
from jobledger.functions.times import utc_hour
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import drop_matching, keep_matching
from jobledger.schemas import TEXT, build_struct
from jobledger.session import run_in_parallel
from jobledger.sources.ledger import REJECTS
from jobledger.sources.messages import (
    IS_APPLIED,
    IS_REJECTED,
    mark_duplicates,
    open_envelopes,
    payload_rows,
)
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore
from jobledger.streaming.runner import StreamJob

INBOX, DELIVERIES = "inbox", "deliveries"
HOURLY_TRAFFIC = "hourly_traffic"
SITE_FRESHNESS = "site_freshness"
APPLIED_IDS = "applied_ids"


def start_inbox(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Deduplicate messages by ID into `inbox`, keeping the first body.

    Duplicates are detected however late they arrive. Rows without a readable ID go to `rejects`.
    Delivery counts are stored separately in `deliveries`, so a redelivery never rewrites a body.
    """
    return job.commit_batches(messages, _land_messages)


def _land_messages(store: TableStore, batch: DataFrame) -> None:
    store.bucket_by(DELIVERIES, "message_id")
    parsed_df = with_columns(
        batch, envelope=parse_json_object("body", build_struct(id=TEXT), typed=True)
    )
    id_expr = (
        f"if({json_type('envelope.id')} = 'string', {json_value('envelope.id')}, NULL)"
    )
    enriched_df = with_columns(
        parsed_df, message_id=id_expr, body_bytes="bigint(octet_length(body))"
    )
    with Scratch(store.spark) as scratch:
        messages_df = scratch.keep(enriched_df.drop("envelope"))
        valid_df = new_df = messages_df.filter("message_id IS NOT NULL")
        deliveries_df = with_columns(
            valid_df.drop("body"), deliveries="1L", last_arrival_seq="arrival_seq"
        )
        if store.has(DELIVERIES):
            existing_df = scratch.keep(
                store.read(DELIVERIES, valid_df.select("message_id"))
            )
            deliveries_df = deliveries_df.unionByName(existing_df)
            new_df = drop_matching(valid_df, existing_df, ["message_id"])
        merged_df = aggregate_by(
            deliveries_df,
            ["message_id"],
            arrival_seq="min(arrival_seq)",
            received_at="min_by(received_at, arrival_seq)",
            body_bytes="min_by(body_bytes, arrival_seq)",
            deliveries="sum(deliveries)",
            last_arrival_seq="max(last_arrival_seq)",
        )
        first_arrivals_df = store.upsert(DELIVERIES, merged_df, ["message_id"]).rows
        rejected_df = with_columns(
            messages_df.filter("message_id IS NULL"), reason="'no_readable_id'"
        )
        run_in_parallel(
            store.spark,
            partial(
                store.append,
                INBOX,
                keep_matching(new_df, first_arrivals_df, ["arrival_seq"]),
            ),
            partial(store.append, REJECTS, rejected_df.drop("message_id")),
        )


def start_hourly_traffic(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Count messages, bytes and failures per UTC hour and producer in `hourly_traffic`.

    No watermark is set because late rows must always be counted. State grows with the number of
    hours, not the number of messages.
    """
    keys = ["hour_start", "source"]
    totals_df = aggregate_by(
        with_columns(open_envelopes(messages), hour_start=utc_hour("received_at")),
        keys,
        messages="count(1)",
        upserts=f"count_if({IS_APPLIED})",
        ignored="count_if(status = 'ignored')",
        rejected=f"count_if({IS_REJECTED})",
        body_bytes="sum(coalesce(octet_length(body), 0))",
    )
    return job.upsert_changes(totals_df, HOURLY_TRAFFIC, keys)


def start_site_freshness(messages: DataFrame, job: StreamJob) -> StreamingQuery:
    """Track each site's latest snapshot time and last two row counts in `site_freshness`."""
    return job.commit_batches(messages, _update_freshness)


def _update_freshness(store: TableStore, batch: DataFrame) -> None:
    store.bucket_by(APPLIED_IDS, "message_id")
    store.bucket_by(SITE_FRESHNESS, "website")
    parsed_df = with_columns(
        open_envelopes(batch).filter(IS_APPLIED), adverts=payload_rows(["website"])
    )
    with Scratch(store.spark) as scratch:
        valid_df = scratch.keep(
            parsed_df.select(
                "arrival_seq", "received_at", "message_id", "status", "adverts"
            )
        )
        ids_df = valid_df.select("message_id")
        existing_ids_df = (
            store.read(APPLIED_IDS, ids_df) if store.has(APPLIED_IDS) else None
        )
        applied_df = mark_duplicates(valid_df, existing_ids_df).filter(IS_APPLIED)
        adverts_df = applied_df.selectExpr(
            "arrival_seq AS last_arrival_seq",
            "received_at AS last_received_at",
            "inline(adverts)",
        ).filter("website IS NOT NULL")
        states_df = aggregate_by(
            adverts_df,
            ["website", "last_arrival_seq", "last_received_at"],
            snapshots="1L",
            last_rows="count(1)",
            previous_rows="bigint(NULL)",
        )
        if store.has(SITE_FRESHNESS):
            states_df = states_df.unionByName(
                store.read(SITE_FRESHNESS, adverts_df.select("website"))
            )
        run_in_parallel(
            store.spark,
            partial(
                store.upsert, SITE_FRESHNESS, _merge_freshness(states_df), ["website"]
            ),
            partial(store.append, APPLIED_IDS, applied_df.select("message_id")),
        )


def _merge_freshness(states_df: DataFrame) -> DataFrame:
    """Merge each site's stored state row with one state row per new snapshot.

    The row counts depend only on the latest two states, and Spark drops the rest before the shuffle.
    """
    window_spec = "OVER (PARTITION BY website ORDER BY last_arrival_seq DESC)"
    latest_two_df = with_columns(states_df, age=f"row_number() {window_spec}").filter(
        "age <= 2"
    )
    latest_df = with_columns(
        latest_two_df,
        previous_rows=f"coalesce(lead(last_rows) {window_spec}, previous_rows)",
    ).filter("age = 1")
    counts_df = aggregate_by(states_df, ["website"], snapshots="sum(snapshots)")
    return counts_df.join(latest_df.drop("snapshots", "age"), "website")
