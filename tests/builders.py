"""Test data builders and assertion helpers. All adverts, sites and employers are fictional."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobledger.schemas import MATCH_ANSWER, TABLES

START_TIME = datetime(2024, 6, 3, 22, 30, tzinfo=timezone.utc)


def make_advert(**overrides):
    return {
        "description": "d1",
        "issuer": "Acme",
        "jobTitle": "Cook",
        "location": "North",
        "postalCode": "P1",
        "postedDate": "2024-01-01",
        "regionLocality": "R1",
        "street": "1 Main St",
        "timestamp": 1_700_000_000_000,
        "url": "u1",
        "website": "s1",
        "employmentType": "Casual",
        **overrides,
    }


def make_job(_id, **overrides):
    return {
        "_id": _id,
        **make_advert(scrapeDate="2024-01-02", isExpired="False"),
        **overrides,
    }


def payload(adverts):
    columns = {name for row in adverts for name in row}
    values_by_column = {
        name: {
            str(index): row[name] for index, row in enumerate(adverts) if name in row
        }
        for name in sorted(columns)
    }
    return json.dumps(values_by_column)


def make_message(seq, body):
    return {
        "arrival_seq": seq,
        "received_at": START_TIME + timedelta(minutes=7 * seq),
        "body": body,
    }


def make_df(spark, schema, rows):
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def snapshot(spark, *adverts):
    rows = [{**row, "row_id": row_id} for row_id, row in enumerate(adverts)]
    return make_df(spark, "scrape_snapshot", rows)


def make_empty_answers(spark):
    return make_df(spark, MATCH_ANSWER, [])


def append_parquet_file(data_dir, name, rows):
    """Add a Parquet file to a table directory, with a later mtime than the existing files."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_index:04}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), path)
    os.utime(path, (START_TIME.timestamp() + file_index,) * 2)
    return str(table_dir)


def write_tables(data_dir, **tables):
    """Write the given tables to `data_dir`, and create all other tables empty."""
    for name in TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(Path(data_dir) / f"{name}.parquet"))
        return conn.sql(statement).to_arrow_table()


def records(df):
    return df.toArrow().to_pylist()


def to_multiset(rows, columns):
    def normalize(value):
        return f"{value:.9g}" if isinstance(value, float) else value

    return Counter(tuple(normalize(row.get(name)) for name in columns) for row in rows)


def assert_same_rows(result_df, expected_rows, columns=None):
    columns = columns or result_df.columns
    actual = to_multiset(records(result_df), columns)
    expected = to_multiset(expected_rows, columns)
    assert (
        not actual - expected and not expected - actual
    ), f"{columns}\nunexpected: {list(actual - expected)[:5]}\nmissing: {list(expected - actual)[:5]}"
