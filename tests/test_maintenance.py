"""Tests that maintenance on the live tables leaves the ledger consistent for later runs."""

from datetime import date

import pytest

from jobledger.plans import maintenance
from jobledger.plans.publish import publish
from jobledger.plans.runs import Run
from jobledger.queries.maintenance import maintain_live_tables, retire_silent_sites
from jobledger.queries.workspace import read_with_lineage
from tests import serial_model as model
from tests.builders import (
    make_advert,
    assert_same_rows,
    make_job,
    write_tables,
)


def make_run(name):
    return Run(name, date(2024, 6, 2))


def assert_equals_serial(ledger, serial_model):
    for table_name, expected_rows in (
        ("jobs", serial_model.jobs),
        ("postedjobs", serial_model.posted),
    ):
        columns = ["origin", "origin_id", "url", "isExpired", "listingId"]
        assert_same_rows(read_with_lineage(ledger, table_name), expected_rows, columns)
        assert ledger.active_count(table_name) == len(model.active(expected_rows))


def test_retiring_site_promotes_duplicates_from_other_sites(spark, tmp_path):
    retired_job = make_job("gone", website="silent", postedDate="2024-02-02")
    duplicate_job = make_job("copy", url="u2")
    unpublished_job = make_job("waiting", url="u3", jobTitle="Nurse")
    stale_job = make_job("stale", url="u4", jobTitle="Porter")
    data_dir = write_tables(
        tmp_path,
        jobs=[
            retired_job,
            duplicate_job,
            unpublished_job,
            make_job("old", website="silent", isExpired="True"),
        ],
        postedjobs=[
            {**retired_job, "_id": "shown"},
            stale_job,
            {**stale_job, "_id": "odd", "isExpired": None},
        ],
        scrape_snapshot=[make_advert(row_id=1)],
    )
    changes_df = retire_silent_sites(spark, data_dir).select(
        "target", "action", "origin_id"
    )
    assert sorted(changes_df.collect()) == [
        ("jobs", "retired", "gone"),
        ("postedjobs", "expired", "stale"),
        ("postedjobs", "promoted", "copy"),
        ("postedjobs", "published", "waiting"),
        ("postedjobs", "retired", "shown"),
    ]


def test_repair_requires_existing_ledger(spark, location):
    with pytest.raises(FileNotFoundError):
        maintenance.repair(spark, location, make_run("repair"))
