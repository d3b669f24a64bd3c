"""Small, manually verified scenarios covering the rules of the ingest and publish stages."""

import shutil
from datetime import date

import pytest
from pyspark import TaskContext

from jobledger.matching.resolver import LiveMatcher
from jobledger.operators.columns import SchemaError
from jobledger.plans.ingest import ingest, spared_sites
from jobledger.plans.publish import load_published, publish, publish_until_converged
from jobledger.plans.reconcile import reconcile, replay
from jobledger.plans.runs import (
    BY_URL_RULES,
    IDEMPOTENT_RULES,
    STANDARD_RULES,
    Rules,
    Run,
)
from jobledger.sources.ledger import COUNT_COLUMNS, RUNS, Ledger
from jobledger.sources.tables import read_snapshot
from tests.builders import (
    make_advert,
    assert_same_rows,
    make_df,
    make_job,
    make_empty_answers,
    payload,
    records,
    snapshot,
)

RUN_DATE = date(2024, 6, 8)
COOK = make_advert()
PORTER = make_advert(url="u2", jobTitle="Porter")
NEWER_DUPLICATE_ADVERT = make_advert(
    url="u3", location="South", timestamp=1_700_086_400_000
)


class Pipeline:
    def __init__(self, spark, location):
        self.spark, self.location = spark, location

    @property
    def ledger(self):
        return Ledger(self.spark, self.location)

    def next_run(self):
        return Run(f"run-{self.ledger.version}", RUN_DATE)

    def send(self, *adverts, rules=STANDARD_RULES):
        run = self.next_run()
        snapshot_df = snapshot(self.spark, *adverts)
        run_record = reconcile(
            snapshot_df, self.location, make_empty_answers(self.spark), run, rules
        ).recorded(run.id)
        return tuple(run_record[column] for column in COUNT_COLUMNS)

    def active(self, table, column):
        active_df = self.ledger.table(table).filter("isExpired = 'False'")
        return sorted(row[column] for row in active_df.collect())


@pytest.fixture
def empty(spark, location):
    return Pipeline(spark, location)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("first") / "tables")
    assert Pipeline(spark, location).send(COOK, PORTER) == (2, 0, 2, 0)
    return location


@pytest.fixture
def loaded(spark, first_load, location):
    shutil.copytree(first_load, location)
    return Pipeline(spark, location)


def test_advert_missing_from_snapshot_is_soft_deleted(loaded):
    assert loaded.send(COOK) == (0, 1, 0, 1)
    for table in ("jobs", "postedjobs"):
        expired_by_url = dict(
            loaded.ledger.table(table).select("url", "isExpired").collect()
        )
        assert expired_by_url == {"u1": "False", "u2": "True"}
    assert loaded.ledger.recorded("run-1").summary == (
        "Not insert jobs.Modified jobs 1 rows.Not insert postedjobs.Modified postedjobs 1 rows."
    )


def test_sites_missing_from_snapshot_are_unchanged(loaded):
    assert loaded.send(make_advert(url="u3", website="s2", jobTitle="Nurse")) == (
        1,
        0,
        1,
        0,
    )
    assert loaded.send() == (0, 0, 0, 0)


def test_each_update_expires_only_the_previous_version(loaded):
    assert loaded.send(make_advert(description="d2"), PORTER) == (1, 1, 1, 1)
    assert loaded.send(make_advert(description="d3"), PORTER) == (1, 1, 1, 1)
    assert loaded.active("jobs", "description") == ["d1", "d3"]
    assert loaded.active("postedjobs", "description") == ["d1", "d3"]


def test_postcode_change_is_stored_but_not_published_and_issuer_change_is_ignored(
    loaded,
):
    assert loaded.send(make_advert(postalCode="P2"), {**PORTER, "issuer": "Other"}) == (
        1,
        1,
        0,
        0,
    )
    assert loaded.active("postedjobs", "postalCode") == ["P1", "P1"]
    assert loaded.active("jobs", "issuer") == ["Acme", "Acme"]


def test_deduplication_across_sites(empty):
    newer = make_advert(url="u4", website="s2", postedDate="2024-02-01")
    tied = make_advert(url="u5", location="East")
    other_issuer = {**NEWER_DUPLICATE_ADVERT, "url": "u6", "issuer": "Other"}
    untitled = make_advert(url="u7", jobTitle=None)
    assert empty.send(COOK, COOK, newer, tied, other_issuer, untitled) == (6, 0, 3, 0)
    assert empty.active("postedjobs", "url") == ["u4", "u5", "u6"]
    assert len({*empty.active("jobs", "_id"), *empty.active("postedjobs", "_id")}) == 9


def test_newer_duplicate_is_published_on_rerun_unless_rules_are_idempotent(empty):
    assert empty.send(COOK, NEWER_DUPLICATE_ADVERT) == (2, 0, 1, 0)
    assert empty.send(COOK, NEWER_DUPLICATE_ADVERT, rules=IDEMPOTENT_RULES) == (
        0,
        0,
        0,
        0,
    )
    assert empty.send(COOK, NEWER_DUPLICATE_ADVERT) == (0, 0, 1, 0)


def test_publish_until_converged_leaves_no_pending_postings(spark, empty):
    ingest(
        snapshot(spark, COOK, NEWER_DUPLICATE_ADVERT), empty.location, empty.next_run()
    )
    ledger = publish_until_converged(
        spark, empty.location, make_empty_answers(spark), empty.next_run()
    )
    assert ledger.unsettled_postings().isEmpty()
    assert empty.send(COOK) == (0, 1, 0, 1)


def test_posting_sharing_url_with_removed_advert_is_expired_then_republished(empty):
    same_url_advert = {**PORTER, "url": "u1"}
    empty.send(COOK, same_url_advert)
    assert empty.send(same_url_advert) == (0, 1, 0, 1)
    assert empty.active("postedjobs", "url") == []
    assert empty.send(same_url_advert) == (0, 0, 1, 0)


def test_url_keyed_rules_can_publish_duplicate_ids(empty):
    lower_url_advert = make_advert(url="u0", website="s2")
    assert empty.send(COOK, rules=BY_URL_RULES) == (1, 0, 1, 0)
    assert empty.send(
        make_advert(description="edited"), lower_url_advert, rules=BY_URL_RULES
    ) == (1, 0, 1, 1)
    assert empty.send(make_advert(url="u9", website="s2"), rules=BY_URL_RULES) == (
        1,
        1,
        1,
        1,
    )
    duplicate_rows = empty.ledger.table("postedjobs").filter("url = 'u1'").collect()
    assert len({row["_id"] for row in duplicate_rows}) == 1
    assert sorted(row.isExpired for row in duplicate_rows) == ["False", "True"]


def test_publish_is_noop_without_active_raw_rows(spark, empty):
    Ledger.create(
        spark,
        empty.location,
        jobs=make_df(spark, "jobs", [make_job("j", isExpired="True")]),
        postedjobs=make_df(spark, "postedjobs", [make_job("p")]),
    )
    publish(spark, empty.location, make_empty_answers(spark), empty.next_run())
    assert empty.active("postedjobs", "_id") == ["p"]
    assert empty.send(PORTER) == (1, 0, 1, 1)


def test_publish_applies_ingested_changes_after_compaction(spark, loaded, monkeypatch):
    ingest(
        snapshot(spark, make_advert(description="d2")),
        loaded.location,
        loaded.next_run(),
    )
    rows_before = records(loaded.ledger.table("jobs"))
    monkeypatch.setattr("jobledger.sources.ledger.COMPACT_ROWS", 2)
    loaded.ledger.commit()
    assert_same_rows(loaded.ledger.table("jobs"), rows_before)
    assert loaded.ledger.stored_rows("jobs") == 1
    ledger = publish(
        spark, loaded.location, make_empty_answers(spark), loaded.next_run()
    )
    assert loaded.active("postedjobs", "description") == ["d2"]
    assert list(ledger.sizes().values()) == [3, 1, 3, 1]


def test_extra_columns_propagate_to_both_tables(spark, loaded):
    snapshot_df = snapshot(spark, COOK, NEWER_DUPLICATE_ADVERT).selectExpr(
        "*", "42 AS `page number`"
    )
    ledger = reconcile(
        snapshot_df, loaded.location, make_empty_answers(spark), loaded.next_run()
    )
    for table in ("jobs", "postedjobs"):
        page_by_url = dict(ledger.table(table).select("url", "page number").collect())
        assert page_by_url == {"u1": None, "u2": None, "u3": 42}


def test_ids_are_unique_when_input_files_have_no_row_id(spark, empty, tmp_path):
    snapshot_dir = str(tmp_path / "scrape")
    for _ in range(2):
        snapshot(spark, COOK, COOK).drop("row_id").coalesce(1).write.parquet(
            snapshot_dir, mode="append"
        )
    ingest(read_snapshot(spark, snapshot_dir), empty.location, empty.next_run())
    assert len(set(empty.active("jobs", "_id"))) == 4


def test_replay_resumes_from_first_unprocessed_crawl(spark, location):
    crawls = [
        {**COOK, "row_id": 2, "crawl_date": date(2024, 6, 3)},
        {**PORTER, "row_id": 1, "crawl_date": date(2024, 6, 4)},
    ]
    replay(
        make_df(spark, "daily_crawls", crawls[:1]), location, make_empty_answers(spark)
    )
    ledger = replay(
        make_df(spark, "daily_crawls", crawls), location, make_empty_answers(spark)
    )
    run_counts_df = ledger.read(RUNS).orderBy("run_date").select(*COUNT_COLUMNS)
    assert run_counts_df.collect() == [(1, 0, 1, 0), (1, 1, 1, 1)]


def test_retried_tasks_count_and_store_each_row_exactly_once(spark, empty, tmp_path):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_matcher(request):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("matcher busy")
        return {"listingId": request["name"]}

    snapshot_df = snapshot(spark, COOK, PORTER, NEWER_DUPLICATE_ADVERT)
    flaky_df = snapshot_df.mapInArrow(
        fail_first_attempt_after_last_batch, snapshot_df.schema
    )
    matcher = LiveMatcher(flaky_matcher, str(tmp_path / "answers"))
    run = empty.next_run()
    run_record = reconcile(flaky_df, empty.location, matcher, run).recorded(run.id)
    assert [run_record[column] for column in COUNT_COLUMNS] == [3, 0, 2, 0]
    assert empty.active("jobs", "url") == ["u1", "u2", "u3"]
    assert empty.active("postedjobs", "listingId") == ["Acme", "Acme"]


def test_invalid_schema_fails_before_any_write(spark, loaded):
    snapshot_df = snapshot(spark, COOK)
    run = loaded.next_run()
    answers = make_empty_answers(spark)
    with pytest.raises(SchemaError, match="website, postedDate"):
        reconcile(
            snapshot_df.drop("website", "postedDate"), loaded.location, answers, run
        )
    with pytest.raises(SchemaError, match="postalCode must be string"):
        ingest(
            snapshot_df.withColumn("postalCode", snapshot_df.row_id),
            loaded.location,
            run,
        )
    with pytest.raises(SchemaError, match="_id, street"):
        load_published(snapshot_df.drop("street"), loaded.location, answers, run)
    assert loaded.ledger.version == 1


def test_missing_table_raises_instead_of_reading_as_empty(spark, first_load, location):
    with pytest.raises(FileNotFoundError):
        publish(spark, location, make_empty_answers(spark), Run("r", RUN_DATE))
    shutil.copytree(first_load, location, ignore=shutil.ignore_patterns("postedjobs"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish(spark, location, make_empty_answers(spark), Run("r", RUN_DATE))


def test_low_volume_site_is_guarded_and_reported_up_to_consecutive_run_limit(
    spark, location
):
    Ledger.create(
        spark,
        location,
        jobs=make_df(spark, "jobs", [make_job(url, url=url) for url in "abcde"]),
    )
    rules = Rules(min_site_share=0.5, max_spared_runs=1)
    results = []
    for run_index, urls in enumerate(["a", "abcde", "a", "a"]):
        snapshot_df = snapshot(spark, *(make_advert(url=url) for url in urls))
        run = Run(str(run_index), RUN_DATE)
        ledger = ingest(snapshot_df, location, run, rules)
        results.append((ledger.active_count("jobs"), spared_sites(ledger).collect()))
    assert results == [
        (5, [("s1", "0", 1, 5, 1)]),
        (5, []),
        (5, [("s1", "2", 1, 5, 1)]),
        (1, []),
    ]
