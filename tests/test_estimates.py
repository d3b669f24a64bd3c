"""Tests for sketch error bounds and model performance on held-out data."""

import re
from datetime import date

from jobledger.models import expiry_risk, listing_matcher
from jobledger.operators.sketches import BloomFilter, find_frequent_values
from jobledger.reports.estimates import estimate_site_cardinality, store_site_sketches
from jobledger.schemas import REQUEST_KEY
from jobledger.sources.tables import read_table
from tests import serial_model as model
from tests.builders import make_advert, assert_same_rows, make_df, records


def test_sketches_update_incrementally_and_support_date_ranges(spark, location):
    for day, urls in ((3, "ab"), (4, "bc"), (4, "bc"), (5, "d")):
        rows = [make_advert(url=url, crawl_date=date(2024, 6, day)) for url in urls]
        store_site_sketches(make_df(spark, "daily_crawls", rows), location)

    def estimate_totals(**date_range):
        return (
            estimate_site_cardinality(spark, location, **date_range)
            .filter("level = 'all'")
            .first()[2:4]
        )

    assert estimate_totals() == (5, 4)
    assert estimate_totals(since=date(2024, 6, 4), until=date(2024, 6, 4)) == (2, 2)


def age_in_days(row):
    posted_date = (row["postedDate"] or "")[:10]
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", posted_date):
        return None
    try:
        return (row["crawl_date"] - date.fromisoformat(posted_date)).days
    except ValueError:
        return None


def test_finds_values_at_exactly_one_percent_frequency_among_unique_values(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN NULL WHEN id < 506 THEN '' ELSE string(id) END AS v"
    frequent_df = find_frequent_values(
        spark.range(50_000, numPartitions=7).selectExpr(value_expr), ["v"]
    )
    assert dict(frequent_df.select("value", "value_rows").collect()) == {
        None: 500,
        "": 500,
    }


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), "id", capacity=50_000)
    passed_df = bloom_filter.screen(spark.range(100_000), "id", "passed").filter(
        "passed"
    )
    assert passed_df.filter("id < 50000").count() == 50_000
    assert passed_df.filter("id >= 50000").count() < 500


def test_listing_matcher_on_held_out_and_unlabelled_requests(
    spark, data_root, location, scratch
):
    data_dir = str(data_root / "sf0.01")
    responses_df = read_table(spark, data_dir, "match_responses")
    listings_df = read_table(spark, data_dir, "listings")
    evaluation = listing_matcher.train(responses_df, listings_df, location, scratch)
    held_out = records(evaluation.predictions)
    accuracy = sum(row["predicted"] == row["label"] for row in held_out) / len(held_out)
    assert len(held_out) >= 100
    assert all(
        row["call_id"] % 5 == 0 and 0 <= row["confidence"] <= 1 for row in held_out
    )
    assert evaluation.accuracy == accuracy >= 0.75

    unlabelled_df = evaluation.predictions.select(*REQUEST_KEY)
    assert_same_rows(
        listing_matcher.predict(unlabelled_df, listings_df, location), held_out
    )


def test_expiry_risk_auc_and_calibration_on_held_out_adverts(
    spark, data_root, location, scratch
):
    crawls_df = read_table(spark, str(data_root / "sf0.1"), "daily_crawls")
    evaluation = expiry_risk.train(crawls_df, location, scratch)
    held_out = records(evaluation.predictions)
    pos_scores = [row["risk"] for row in held_out if row["vanished"]]
    neg_scores = [row["risk"] for row in held_out if not row["vanished"]]
    auc = (
        sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
    assert len(held_out) >= 1000
    assert auc >= 0.6
    assert abs(evaluation.area_under_roc - auc) < 0.01
    assert abs(sum(pos_scores + neg_scores) - len(pos_scores)) / len(held_out) <= 0.03
    assert (
        0
        < expiry_risk.score(make_df(spark, "daily_crawls", [{}]), location).first().risk
        < 1
    )
