"""Tests for the output and idempotency of the maintenance and dump jobs."""

import json
from datetime import date

import pytest
from jobledger.plans import upkeep
from jobledger.plans.document_sync import sync_collections
from jobledger.plans.dumps import import_dump
from jobledger.plans.runs import Run
from jobledger.schemas import JOB, POSTED_JOB
from jobledger.sources.collections import JsonLinesCollection
from jobledger.sources.tables import read_table
from tests.builders import (
    make_advert,
    assert_same_rows,
    make_df,
    make_job,
    make_empty_answers,
    records,
    snapshot,
)


def assert_only_flags_changed(store, table_name, rows_before):
    changed_ids = {row["_id"] for row in records(store.read(upkeep.CHANGES))}
    expected = [
        {**row, "isExpired": "True"} if row["_id"] in changed_ids else row
        for row in rows_before
    ]
    assert changed_ids
    assert_same_rows(store.read(table_name), expected, JOB.names)


def test_migration_reports_unparseable_value_counts(spark, location):
    rows = [
        make_job("a"),
        make_job("b", isExpired="false"),
        make_job("c", isExpired=None, scrapeDate="soon"),
    ]
    store = upkeep.migrate_published(make_df(spark, "postedjobs", rows), location)
    assert store.properties == {"rows": 3, "unreadable_flags": 2, "unreadable_dates": 1}


def test_jsonl_directory_is_imported_in_file_order(spark, tmp_path, location):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    # The truncated line and the line without an _id are synthetic test data.
    (dump_dir / "a.jsonl").write_text('{"_id": "first"}\n\n{"_id": "cut\n')
    (dump_dir / "b.jsonl").write_text("{}\n" + json.dumps(make_job("last")) + "\n")
    store = import_dump(spark, str(dump_dir), location)
    documents_df = store.read("documents").select(
        "line_id", "_id", "scrapeDate", "isExpired"
    )
    assert sorted(documents_df.collect()) == [
        (1, "first", None, None),
        (5, "last", date(2024, 1, 2), False),
    ]
    assert sorted(store.read("quarantine").collect()) == [
        (3, "corrupt", '{"_id": "cut'),
        (4, "no_id", "{}"),
    ]


class ConnectionErrorAfterInsert(JsonLinesCollection):
    def insert(self, documents):
        super().insert(documents)
        raise ConnectionError


def test_interrupted_sync_resumes_without_recomputing_changes(
    spark, tmp_path, location
):
    jobs, posted = (
        JsonLinesCollection(spark, str(tmp_path / name)) for name in ("raw", "posted")
    )
    for collection in (jobs, posted):
        collection.insert(
            make_df(spark, "jobs", [make_job("old", url="gone", jobTitle="Nurse")])
        )
    newer_duplicate = make_advert(
        url="u3", location="South", timestamp=1_800_000_000_000
    )
    snapshot_df = snapshot(spark, make_advert(), newer_duplicate)
    run = Run("run", date(2024, 6, 8))

    def sync(posted_collection):
        return sync_collections(
            snapshot_df,
            jobs,
            posted_collection,
            make_empty_answers(spark),
            run,
            location,
        )

    with pytest.raises(ConnectionError):
        sync(ConnectionErrorAfterInsert(spark, posted.folder))
    assert list(sync(posted).values()) == list(sync(posted).values()) == [2, 1, 1, 1]
    expiry_flags_df = posted.find(POSTED_JOB).select("url", "isExpired")
    assert sorted(expiry_flags_df.collect()) == [("gone", "True"), ("u1", "False")]
    assert jobs.find(JOB).count() == 3
