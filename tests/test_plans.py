"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from jobledger.operators.columns import conform_to_schema, aggregate_by
from jobledger.operators.dedup import all_with_minimum
from jobledger.operators.joins import drop_matching, keep_matching, lookup
from jobledger.plans.publish import diff_published
from jobledger.plans.runs import BY_URL_RULES
from jobledger.queries import ingest, publish
from jobledger.schemas import JOB, POSTING_KEY
from jobledger.sources.tables import read_table


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_input_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.fixture
def nothing_fits_in_memory(configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup(df, aggregate_by(df, ["key"], size="count(1)"), ["key"]),
        lambda df: keep_matching(df, df.filter("id < 50"), ["key"]),
        lambda df: drop_matching(df, df.filter("id < 50"), ["key"]),
        lambda df: all_with_minimum(df, ["key"], "tie"),
    ],
    ids=["lookup", "keep_matching", "drop_matching", "all_with_minimum"],
)
def test_aqe_splits_skewed_join_key(spark, nothing_fits_in_memory, join):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "if((id & 255) < 85, 0, id) AS key",
        "id & 0 AS tie",
        "md5(string(id)) AS filler",
    )
    assert "skew=true" in get_final_plan(join(skewed_df))


def test_aqe_splits_skewed_url_in_diff_published(spark, nothing_fits_in_memory):
    jobs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "string(id) AS _id",
        "if(id % 3 = 0, 'hot', string(id)) AS url",
        "'False' AS isExpired",
        *(f"md5(string(id)) AS {name}" for name in POSTING_KEY),
    )
    jobs_df = conform_to_schema(jobs_df, JOB)
    assert "skew=true" in get_final_plan(
        diff_published(jobs_df, jobs_df.filter("_id < '2'"), BY_URL_RULES)
    )
