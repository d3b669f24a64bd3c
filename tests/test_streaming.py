"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replayed batches."""

import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from jobledger.sources.ledger import COUNT_COLUMNS, RUNS, Ledger
from jobledger.sources.tables import read_table
from jobledger.streaming.crawls import write_crawl_manifests, start_reconciling_crawls
from jobledger.streaming.runner import StreamJob
from tests import serial_model as model
from tests.builders import (
    make_advert,
    append_parquet_file,
    make_df,
    make_empty_answers,
)


def test_crawl_is_applied_only_when_complete(spark, tmp_path, location):
    def make_crawl(day, *urls):
        return [
            make_advert(
                url=url,
                jobTitle=url,
                row_id=10 * day + index,
                crawl_date=date(2024, 6, day),
            )
            for index, url in enumerate(urls)
        ]

    def run_stream_and_get_counts():
        job = StreamJob(location, str(tmp_path / "checkpoint"))
        query = start_reconciling_crawls(
            spark, crawls_dir, manifests_dir, job, make_empty_answers(spark)
        )
        query.awaitTermination()
        return (
            Ledger(spark, location)
            .read(RUNS)
            .orderBy("version")
            .select(*COUNT_COLUMNS)
            .collect()
        )

    monday_rows = make_crawl(3, "a", "b", "c")
    tuesday_rows = make_crawl(4, "a", "d")
    manifests_dir = str(tmp_path / "manifests")
    write_crawl_manifests(
        make_df(spark, "daily_crawls", monday_rows + tuesday_rows), manifests_dir
    )
    crawls_dir = append_parquet_file(
        tmp_path, "daily_crawls", monday_rows[:2] + tuesday_rows
    )
    assert run_stream_and_get_counts() == []

    append_parquet_file(
        tmp_path, "daily_crawls", monday_rows[2:] + make_crawl(5, "unannounced")
    )
    assert run_stream_and_get_counts() == [(3, 0, 3, 0), (1, 2, 1, 2)]
    assert len(run_stream_and_get_counts()) == 2

    append_parquet_file(tmp_path, "daily_crawls", make_crawl(4, "straggler"))
    with pytest.raises(
        StreamingQueryException, match="after that day had been applied"
    ):
        run_stream_and_get_counts()
