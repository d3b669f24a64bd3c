"""Parse logged matcher responses and derive the lookup table from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jobledger.functions.json_text import parse_json_object, json_type, json_value
from jobledger.operators.columns import with_columns
from jobledger.operators.dedup import first_per_key
from jobledger.schemas import (
    MATCH_ANSWER,
    MATCH_EVIDENCE,
    REQUEST_KEY,
    TEXT,
    build_struct,
)
from jobledger.sources.store import TableStore

REPLY_SCHEMA = build_struct(
    results=build_struct(listingId=TEXT, **dict.fromkeys(MATCH_EVIDENCE.names, TEXT))
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the raw `response` column into `kind`, `listingId` and the match evidence columns.

    `kind` is 'single', 'several', 'no_match' or 'failed'. It is 'failed', and the other new columns
    are null, unless the response is a single complete JSON object containing a `results` object.
    """
    return _with_parsed_replies(responses).drop("reply")


def _with_parsed_replies(responses: DataFrame) -> DataFrame:
    id_col = "reply.results.listingId"
    score_col = "reply.results.score"
    return with_columns(
        with_columns(
            responses, reply=parse_json_object("response", REPLY_SCHEMA, typed=True)
        ),
        kind=f"""CASE WHEN reply.results IS NULL THEN 'failed'
                      WHEN coalesce({id_col}, '') IN ('', '[]') THEN 'no_match'
                      WHEN {json_type(id_col)} = 'array' THEN 'several' ELSE 'single' END""",
        listingId=f"if(reply.results IS NULL, NULL, coalesce({json_value(id_col)}, ''))",
        score=f"if({json_type(score_col)} = 'number', try_cast({score_col} AS DOUBLE), NULL)",
        **{
            name: json_value(f"reply.results.{name}")
            for name in ("textMatch", "near", "notes")
        },
    )


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and filter out failed calls. Supports streaming DataFrames."""
    return parse_responses(responses).filter("listingId IS NOT NULL")


def get_latest_answers(responses: DataFrame) -> DataFrame:
    """Build the lookup table: the latest successful answer for each request, by `call_id`."""
    answers = parse_successful_responses(responses).select(
        *MATCH_ANSWER.names, "kind", "call_id"
    )
    return first_per_key(answers, REQUEST_KEY, F.desc("call_id"))


def explode_listing_ids(responses: DataFrame) -> DataFrame:
    """Return one row per successful call and `listing_id`, handling both scalar and array ids."""
    id_col = "reply.results.listingId"
    is_array = f"{json_type(id_col)} = 'array'"
    wrapped_json = f"""if({is_array}, '{{"ids":' || listingId || '}}', NULL)"""
    parsed_ids = parse_json_object(
        wrapped_json, build_struct(ids=ArrayType(TEXT)), typed=True
    )
    exploded = with_columns(
        with_columns(_with_parsed_replies(responses), listed=parsed_ids),
        item=f"explode(coalesce(listed.ids, array({id_col})))",
    ).filter(f"{json_type('item')} IN ('string', 'number') AND item <> ''")
    return with_columns(exploded, listing_id=json_value("item")).drop(
        "reply", "listed", "item"
    )


def store_responses(responses: DataFrame, location: str) -> TableStore:
    """Deduplicate and parse a call log, then overwrite the `calls` and `quarantine` tables.

    `quarantine` holds the failed calls with their request and raw response.
    """
    store = TableStore(responses.sparkSession, location)
    parsed = parse_responses(responses.distinct())
    calls = store.replace(
        "calls", with_columns(parsed, response="if(kind = 'failed', response, NULL)")
    )
    failed = calls.rows.filter("kind = 'failed'")
    store.replace(
        "quarantine", failed.select("call_id", "answered_at", *REQUEST_KEY, "response")
    )
    store.commit()
    return store
