"""Watch a directory for crawls and reconcile each one once it is complete.

A crawl spans many files with no completion marker, so its producer also writes a manifest with the
crawl date and row count. The job counts the rows received, and applies a crawl when the count
matches the manifest and every earlier crawl has been applied. It then reads only that crawl's
files, validates their schemas, and keeps any extra columns.
"""

import re
from dataclasses import replace
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobledger.matching.enrich import AnswerSource
from jobledger.operators.columns import SchemaError, aggregate_by
from jobledger.plans.reconcile import replay
from jobledger.schemas import CRAWL, DATE, LONG, build_struct
from jobledger.sources.files import Folder
from jobledger.sources.store import TableStore
from jobledger.sources.tables import read_snapshot, stream_files
from jobledger.streaming.runner import StreamJob

MANIFEST = build_struct(crawl_date=DATE, row_count=LONG)


def write_crawl_manifests(crawls_df: DataFrame, manifest_folder: str) -> None:
    """Write a manifest for each crawl. Called by the producer once the crawls are complete."""
    manifests_df = aggregate_by(crawls_df, ["crawl_date"], row_count="count(1)")
    manifests_df.write.json(manifest_folder, mode="append")


def start_reconciling_crawls(
    spark: SparkSession,
    crawl_folder: str,
    manifest_folder: str,
    job: StreamJob,
    answer_source: AnswerSource,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run each complete crawl through both stages in date order, with one commit per crawl."""
    crawls_df = stream_files(spark, crawl_folder, CRAWL, files_per_batch)
    manifests_df = stream_files(spark, manifest_folder, MANIFEST, file_format="json")
    events_df = crawls_df.selectExpr(
        "crawl_date", "1L AS seen", "_metadata.file_path AS file"
    ).unionByName(manifests_df, allowMissingColumns=True)
    options = (
        {} if Folder(spark, crawl_folder).is_file() else {"basePath": crawl_folder}
    )

    def process_batch(state_store: TableStore, batch_df: DataFrame) -> None:
        _update_pending_crawls(state_store.properties, batch_df)
        for crawl_date, files in _pop_complete_crawls(state_store.properties):
            snapshot_df = read_snapshot(spark, *map(_to_escaped_path, files), **options)
            replay(
                snapshot_df.filter(snapshot_df.crawl_date == crawl_date),
                job.location,
                answer_source,
            )

    # The row counts are committed after the crawls. If the job stops in between, the retry is
    # idempotent: it picks up the same crawls and finds them already recorded.
    tracking_job = replace(job, location=f"{job.checkpoint}/deliveries")
    return tracking_job.commit_batches(events_df, process_batch)


def _to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _update_pending_crawls(state: dict[str, Any], batch_df: DataFrame) -> None:
    """Update each pending crawl's `files` and its `seen` and `announced` row counts from a batch."""
    pending = state.setdefault("pending", {})
    agg_exprs = {
        "seen": "count(seen)",
        "announced": "max(row_count)",
        "files": "collect_set(file)",
    }
    for crawl_date, seen_count, expected_count, files in aggregate_by(
        batch_df, ["crawl_date"], **agg_exprs
    ).collect():
        if crawl_date is None:
            raise SchemaError(
                f"rows without a crawl_date in {', '.join(files) or 'a manifest'}"
            )
        if crawl_date.isoformat() > state.get("applied_through", ""):
            crawl = pending.setdefault(
                crawl_date.isoformat(), {"seen": 0, "announced": None, "files": []}
            )
            crawl["files"] += files
            crawl.update(
                seen=crawl["seen"] + seen_count,
                announced=expected_count or crawl["announced"],
            )
        elif seen_count:
            raise ValueError(
                f"rows of {crawl_date} arrived after that day had been applied"
            )


def _pop_complete_crawls(state: dict[str, Any]) -> list[tuple[date, list[str]]]:
    """Remove and return pending crawls and their files by date, stopping at the first incomplete one."""
    complete_crawls = []
    for crawl_date, crawl in sorted(state["pending"].items()):
        if crawl["announced"] is None or crawl["seen"] < crawl["announced"]:
            break
        if crawl["seen"] > crawl["announced"]:
            raise ValueError(
                f"the crawl of {crawl_date} has more rows than were announced: {crawl}"
            )
        complete_crawls.append((date.fromisoformat(crawl_date), crawl["files"]))
        state["applied_through"] = crawl_date
        del state["pending"][crawl_date]
    return complete_crawls
