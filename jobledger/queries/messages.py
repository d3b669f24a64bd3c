"""Batch queries over archived messages: triage, decoding, the ingest log and producer reports."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.plans.messages import backfill, triage
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import Workspace
from jobledger.reports.messages import (
    summarize_timestamp_formats,
    detect_schema_drift,
    find_out_of_order_snapshots,
)
from jobledger.schemas import ADDRESS_COLUMNS, ADVERT, JOBS, VERSION_KEY
from jobledger.sources.ledger import RUNS
from jobledger.sources.messages import IS_APPLIED, decode_adverts
from jobledger.sources.scratch import Scratch
from jobledger.sources.tables import read_table


def triage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered message as applied, ignored, rejected or duplicate."""
    workspace = Workspace(spark, data_dir)
    statuses_df = triage(workspace.checked("bus_messages"), workspace.location).read(
        "verdicts"
    )
    return statuses_df.select(
        "arrival_seq", "status", "message_id", "source", "request"
    )


TRIAGE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE} SELECT arrival_seq, status, message_id, source, request FROM messages"""


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode applied messages into typed advert rows, with timestamps in epoch milliseconds."""
    return decode_adverts(
        read_table(spark, data_dir, "bus_messages"), ["employmentType"]
    )


DECODE_PAYLOADS_SQL = f"""
WITH {sql.DECODED_CTE} SELECT arrival_seq, row_label, {sql.ADVERT_COLUMNS_SQL} FROM decoded"""


def backfill_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived messages in one batch and count the `jobs` rows each inserts or expires."""
    workspace = Workspace(spark, data_dir)
    workspace.create_ledger(JOBS)
    runs_df = backfill(workspace.checked("bus_messages"), workspace.location).read(RUNS)
    return runs_df.filter(IS_APPLIED).selectExpr(
        "seq AS arrival_seq", "snapshot_rows", "sites", "jobs_inserted", "jobs_modified"
    )


def payload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as the missing and extra columns in each message."""
    return detect_schema_drift(read_table(spark, data_dir, "bus_messages"))


PAYLOAD_COLUMN_CHECK_SQL = f"""
WITH {sql.DECODED_CTE},
sent AS (SELECT arrival_seq, json_keys(payload) AS names FROM messages WHERE status = 'applied')
SELECT arrival_seq, (SELECT count(*) FROM cells c WHERE c.arrival_seq = s.arrival_seq) AS row_count,
    coalesce(array_to_string(list_sort(
        [n FOR n IN {ADVERT.names} IF NOT list_contains(names, n)]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(
        [n FOR n IN names IF NOT list_contains({ADVERT.names}, n)]), ','), '') AS extra_columns,
    list_has_all(names, {["website", *VERSION_KEY]}) AS can_compare,
    list_has_all(names, {list(ADDRESS_COLUMNS)}) AS can_enrich
FROM sent s"""


def timestamp_units_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats each scraper sends and the number of unparseable values."""
    return summarize_timestamp_formats(read_table(spark, data_dir, "bus_messages"))


TIMESTAMP_UNITS_BY_SITE_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT website, unit, count(*) AS row_count, min(timestamp) AS min_ms, max(timestamp) AS max_ms
FROM decoded GROUP BY ALL"""


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that arrived after a newer one for the same site and reverted its adverts."""
    return find_out_of_order_snapshots(
        read_table(spark, data_dir, "bus_messages"), Scratch(spark)
    )


LATE_SNAPSHOTS_SQL = f"""
WITH {sql.DECODED_CTE},
snapshots AS (
    SELECT arrival_seq, website, max(timestamp) AS scraped_ms FROM decoded
    WHERE website IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT *, max(scraped_ms) OVER (PARTITION BY website ORDER BY arrival_seq) AS newest_before_ms,
    arrival_seq = max(arrival_seq) OVER (PARTITION BY website) AS still_current
FROM snapshots QUALIFY scraped_ms < newest_before_ms"""
