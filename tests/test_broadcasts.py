"""Tests that tables that grow with a run's input are not broadcast. All adverts are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from jobledger.operators.broadcasts import RUN_BROADCAST_BYTES, small_broadcasts
from jobledger.operators.columns import conform_to_schema
from jobledger.plans.ingest import SHORT_SCRAPES
from jobledger.plans.reconcile import replay
from jobledger.plans.runs import GUARDED_RULES
from jobledger.schemas import CRAWL, JOBS, POSTEDJOBS
from jobledger.sources.ledger import UNSETTLED, Ledger
from jobledger.sources.scratch import SMALL_RESULT_MAX_ROWS
from jobledger.streaming.crawls import write_crawl_manifests, start_reconciling_crawls
from jobledger.streaming.runner import StreamJob
from tests.builders import make_df, make_job, make_empty_answers

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_broadcast_join_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"BroadcastHashJoin (.*)", plan)))
    )


@pytest.mark.parametrize(
    ("own", "lowered"),
    [("10MB", RUN_BROADCAST_BYTES), ("256k", 256 * 1024), ("-1", -1)],
)
def test_threshold_is_never_increased_and_is_restored_on_failure(
    spark, configured, own, lowered
):
    configured({BROADCAST_THRESHOLD_KEY: own})
    with pytest.raises(OSError), small_broadcasts(spark):
        assert int(spark.conf.get(BROADCAST_THRESHOLD_KEY)) == lowered
        raise OSError
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == own


def test_threshold_is_restored_after_last_overlapping_run_ends(spark):
    original = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    first = small_broadcasts(spark)
    second = small_broadcasts(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert int(spark.conf.get(BROADCAST_THRESHOLD_KEY)) == RUN_BROADCAST_BYTES
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == original


@pytest.mark.parametrize("count", [SMALL_RESULT_MAX_ROWS, SMALL_RESULT_MAX_ROWS + 1])
def test_readers_broadcast_expiry_log_only_when_small(spark, location, count):
    ledger = Ledger.create(
        spark, location, 1, jobs=make_df(spark, JOBS, [make_job("0"), make_job("kept")])
    )
    expiries_df = spark.range(count).selectExpr(
        "string(id) AS _id", "string(NULL) AS addedBy", "'run' AS expiredBy"
    )
    ledger.append(f"{JOBS}_expiries", expiries_df)
    flags_df = ledger.table(JOBS).select("_id", "isExpired")
    assert ("_id" in get_broadcast_join_keys(flags_df)) == (
        count == SMALL_RESULT_MAX_ROWS
    )
    assert dict(flags_df.collect()) == {"0": "True", "kept": "False"}


@pytest.fixture
def broadcast_by_writes(spark, monkeypatch):
    """Collect the broadcast join keys from the physical plans of all writes in a test."""
    join_keys = set()
    dataframe_cls = type(spark.range(0))
    original_observe = dataframe_cls.observe

    def observe_spy(df, *metrics):
        join_keys.update(get_broadcast_join_keys(df))
        return original_observe(df, *metrics)

    monkeypatch.setattr(dataframe_cls, "observe", observe_spy)
    return join_keys


def make_crawl(spark, crawl_date, num_rows):
    adverts_df = spark.range(num_rows).selectExpr(
        "id AS row_id",
        f"DATE '{crawl_date}' AS crawl_date",
        "'s1' AS website",
        "'Acme' AS issuer",
        *(
            f"sha2(string(id), 256) AS {name}"
            for name in ("jobTitle", "url", "description")
        ),
    )
    return conform_to_schema(adverts_df, CRAWL)


def test_streamed_crawl_is_not_broadcast(
    spark, tmp_path, location, broadcast_by_writes
):
    adverts_df = make_crawl(spark, "2024-06-03", 40_000)
    input_dir = tmp_path / "in"
    manifest_dir = tmp_path / "m"
    adverts_df.write.parquet(str(input_dir))
    write_crawl_manifests(adverts_df, str(manifest_dir))
    stream = StreamJob(location, str(tmp_path / "checkpoint"))
    query = start_reconciling_crawls(
        spark, str(input_dir), str(manifest_dir), stream, make_empty_answers(spark)
    )
    query.awaitTermination()
    assert Ledger(spark, location).active_count(POSTEDJOBS) == 40_000
    assert broadcast_by_writes and "jobId" not in broadcast_by_writes


@pytest.mark.parametrize("count", [SMALL_RESULT_MAX_ROWS, SMALL_RESULT_MAX_ROWS + 1])
def test_unsettled_postings_are_broadcast_only_within_row_limit(
    spark, location, configured, count
):
    configured({BROADCAST_THRESHOLD_KEY: "-1"})
    ledger = Ledger.create(
        spark, location, 1, jobs=make_df(spark, JOBS, [make_job("a")])
    )
    keys_df = spark.range(count).selectExpr("unhex(md5(string(id))) AS postingKey")
    ledger.append(UNSETTLED, keys_df)
    raw_df = ledger.raw_rows_of(ledger.unsettled_postings())
    assert ("postingKey" in get_broadcast_join_keys(raw_df)) == (
        count == SMALL_RESULT_MAX_ROWS
    )


def test_guarded_replay_does_not_broadcast_crawls(spark, location, broadcast_by_writes):
    truncated_df = make_crawl(spark, "2024-06-04", 10).withColumn(
        "row_id", F.expr("row_id + 40000")
    )
    backlog_df = make_crawl(spark, "2024-06-03", 40_000).union(truncated_df)
    ledger = replay(backlog_df, location, make_empty_answers(spark), GUARDED_RULES)
    assert ledger.read(SHORT_SCRAPES).select("active_rows", "spared").collect() == [
        (40_000, True)
    ]
    assert ledger.active_count(POSTEDJOBS) == 40_000
    assert broadcast_by_writes and "jobId" not in broadcast_by_writes
