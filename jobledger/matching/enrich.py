"""Enrich adverts with matcher answers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.json_text import to_json_line
from jobledger.functions.text import stripped
from jobledger.matching.responses import parse_responses
from jobledger.operators.columns import with_columns, missing_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.schemas import ADDRESS_COLUMNS, MATCH_ANSWER, MATCH_EVIDENCE, REQUEST_KEY

# Either a lookup table that is unique on the request key, or a callable that builds one from
# the distinct requests, such as `resolver.LiveMatcher`.
AnswerSource = DataFrame | Callable[[DataFrame], DataFrame]

MATCH_COLUMNS = ("_id", *ADDRESS_COLUMNS)


def build_requests(adverts: DataFrame) -> DataFrame:
    """Build one request per advert: the trimmed employer name and address, with nulls as ''."""
    return adverts.select(
        *(
            stripped(column).alias(field)
            for field, column in zip(REQUEST_KEY, ADDRESS_COLUMNS)
        )
    )


def with_answers(adverts: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join answers to adverts on the request key, leaving the address columns unchanged."""
    join_keys = [f"_asked_{field}" for field in REQUEST_KEY]
    keyed_adverts = adverts.withColumns(
        dict(zip(join_keys, map(stripped, ADDRESS_COLUMNS)))
    )
    keyed_answers = answers.withColumnsRenamed(dict(zip(REQUEST_KEY, join_keys)))
    return lookup(keyed_adverts, keyed_answers, join_keys).drop(*join_keys)


def attach_listings(adverts: DataFrame, answers: AnswerSource) -> DataFrame:
    """Add `listingId` ('' if unanswered) and the `matchingResults` struct to every advert.

    The input is returned unchanged if `_id` or any of the four address columns is missing.
    """
    if missing_columns(adverts, MATCH_COLUMNS):
        return adverts
    if not isinstance(answers, DataFrame):
        answers = answers(build_requests(adverts).distinct())
    nested_answers = answers.select(*MATCH_ANSWER.names).select(
        *REQUEST_KEY,
        "listingId",
        F.struct(*MATCH_EVIDENCE.names).alias("matchingResults"),
    )
    enriched = with_answers(
        adverts.drop("listingId", "matchingResults"), nested_answers
    )
    return with_columns(enriched, listingId="coalesce(listingId, '')")


def request_states(adverts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct requests in `adverts` with `job_rows`, `request_json` and `state`.

    `state` is 'answered', 'failed' (every call for the request failed) or 'never_asked'.
    """
    requests = aggregate_by(build_requests(adverts), REQUEST_KEY, job_rows="count(1)")
    call_status = aggregate_by(
        parse_responses(responses),
        REQUEST_KEY,
        answered="bool_or(listingId IS NOT NULL)",
    )
    return with_columns(
        lookup(requests, call_status, REQUEST_KEY),
        request_json=to_json_line(*REQUEST_KEY),
        state="""CASE WHEN answered THEN 'answered'
                      WHEN NOT answered THEN 'failed' ELSE 'never_asked' END""",
    ).drop("answered")


def write_unanswered(requests: DataFrame, output_dir: str) -> None:
    """Write the unanswered requests from `request_states` to a new directory as JSON Lines."""
    requests.filter("state <> 'answered'").select("request_json").write.text(output_dir)
