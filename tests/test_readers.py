"""Tests for input validation in the readers. All malformed text and files are synthetic."""

import json
import random

import pyarrow.parquet as pq
import pytest

from jobledger.functions.json_text import parse_json_object, json_type, json_value
from jobledger.operators.columns import SchemaError, with_columns
from jobledger.queries.documents import import_job_documents
from jobledger.queries.ingest import ingest_snapshot
from jobledger.queries.listings import parse_match_responses
from jobledger.queries.messages import decode_payloads, triage_messages
from jobledger.queries.publish import enrich_and_insert
from jobledger.queries.reconcile import replay_crawls
from jobledger.schemas import TEXT, build_struct
from jobledger.sources.tables import read_snapshot
from tests import serial_model as model
from tests.builders import (
    START_TIME,
    make_advert,
    append_parquet_file,
    make_job,
    make_message,
    write_tables,
)


def collect_columns(df, *columns):
    return df.orderBy(df.columns[0]).select(*columns).collect()


def build_messages(*bodies):
    return [make_message(seq, body) for seq, body in enumerate(bodies)]


def test_document_import_requires_single_object_and_tolerates_invalid_field(
    spark, tmp_path
):
    cases = {
        '{"_id":"a"},{"_id":"b"}]}': ("corrupt", None, None),
        '{"_id":"a","timestamp":{"a":1,"a":2}}': ("ok", "a", None),
        '{"_id":12345678.0,"timestamp":"7"}': ("ok", "12345678.0", None),
        '{"_id":"7","timestamp":7.0}': ("ok", "7", None),
        '{"_id":["7"],"timestamp":9223372036854775807}': ("ok", '["7"]', 2**63 - 1),
        '{"_id":"a","timestamp":' + "9" * 2000 + "}": ("ok", "a", None),
    }
    lines = [{"line_id": line_id, "doc": doc} for line_id, doc in enumerate(cases)]
    result_df = import_job_documents(spark, write_tables(tmp_path, job_documents=lines))
    assert collect_columns(result_df, "status", "_id", "timestamp") == list(
        cases.values()
    )


def test_response_parsing_requires_single_object_and_tolerates_invalid_score(
    spark, tmp_path
):
    cases = {
        '{"results":{"listingId":"x"}},{}]}': ("failed", None, None),
        '{"results":{"listingId":"x","score":{"a":1,"a":2}}}': ("single", "x", None),
        '{"results":{"listingId":12345678.0,"score":"7"}}': (
            "single",
            "12345678.0",
            None,
        ),
        '{"results":{"listingId":"[]","score":1e1}}': ("single", "[]", 10.0),
        '{"results":{"listingId":["1", 2]}}': ("several", '["1",2]', None),
    }
    calls = [
        {"call_id": call_id, "response": text} for call_id, text in enumerate(cases)
    ]
    result_df = parse_match_responses(
        spark, write_tables(tmp_path, match_responses=calls)
    )
    assert collect_columns(result_df, "kind", "listingId", "score") == list(
        cases.values()
    )


def test_fuzzed_json_matches_python_parser(spark):
    rng = random.Random(0)
    values = ['"x"', '"7"', '"\\u007b"', '"\\\\"', '"\\"[1.5]"', '"\'"', '"true"']
    values += ["true", "-7", "1.5", '["7",1.5]', '{"1":"[","b":null}', "null"]
    fragments = [
        "",
        '"',
        ",",
        "]",
        "}",
        "{",
        "[",
        ":",
        "\\",
        "'",
        " ",
        ",null]}",
        '],"b":[',
    ]
    texts = set()
    for _ in range(8000):
        text = '{{"b": {}, "a": {}}}'.format(*rng.choices(values, k=2))
        pos = rng.randrange(len(text) + 1)
        texts.add(text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :])
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    parsed_df = with_columns(
        df, o=parse_json_object("text", build_struct(a=TEXT), typed=True)
    )
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    rows = parsed_df.selectExpr(
        "text", "o IS NULL", json_type("o.a"), json_value("o.a")
    ).collect()
    for text, *actual in rows:
        document = model.json_object(text)
        value = (document or {}).get("a")
        assert actual == [
            document is None,
            type_names.get(type(value), "number"),
            model.as_text(value),
        ]


@pytest.mark.parametrize(
    ("query", "table", "column", "files"),
    [
        (ingest_snapshot, "scrape_snapshot", "description", 2),
        (ingest_snapshot, "scrape_snapshot", "row_id", 2),
        (ingest_snapshot, "jobs", "postalCode", 2),
        (replay_crawls, "daily_crawls", "crawl_date", 2),
        (enrich_and_insert, "jobs", "street", 1),
    ],
)
def test_schema_error_names_required_column_missing_from_last_file(
    spark, tmp_path, query, table, column, files
):
    rows = [
        make_job(str(n), row_id=n, crawl_date=START_TIME.date()) for n in range(files)
    ]
    data_dir = write_tables(tmp_path, **{table: rows[:1]})
    for row in rows[1:]:
        append_parquet_file(tmp_path, table, [row])
    last_file = max((tmp_path / f"{table}.parquet").iterdir())
    pq.write_table(pq.read_table(last_file).drop_columns(column), last_file)
    with pytest.raises(SchemaError, match=f"lacks required columns.*: {column}$"):
        query(spark, data_dir)


def test_optional_column_can_be_missing_from_some_files(spark, location):
    spark.createDataFrame([make_advert(row_id=1)]).drop("employmentType").write.parquet(
        location
    )
    spark.createDataFrame([make_advert(row_id=2, salary=9)]).write.parquet(
        location, mode="append"
    )
    snapshot_df = (
        read_snapshot(spark, location)
        .orderBy("row_id")
        .select("employmentType", "salary")
    )
    assert snapshot_df.collect() == [(None, None), ("Casual", 9)]
