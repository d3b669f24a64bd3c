"""Reports on advert counts per directory listing and on listing match quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.listing_ids import is_id_list, parse_listing_ids
from jobledger.matching.enrich import with_answers
from jobledger.matching.responses import get_latest_answers, parse_successful_responses
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.schemas import IS_ACTIVE, REQUEST_KEY


def count_openings_by_listing(postedjobs: DataFrame, listings: DataFrame) -> DataFrame:
    """Count unambiguous and ambiguous active published rows, and distinct titles, per listing ID."""
    exploded_df = postedjobs.filter(IS_ACTIVE).select(
        "jobTitle",
        is_id_list("listingId").alias("ambiguous"),
        F.explode(parse_listing_ids("listingId")).alias("listing_id"),
    )
    counts_df = aggregate_by(
        exploded_df,
        ["listing_id"],
        sure_rows="count_if(NOT ambiguous)",
        ambiguous_rows="count_if(ambiguous)",
        titles="count(DISTINCT jobTitle)",
    )
    directory_df = listings.selectExpr("listing_id", "name", "true AS in_directory")
    joined_df = counts_df.join(directory_df, "listing_id", "left")
    return with_columns(joined_df, in_directory="in_directory IS NOT NULL")


def compute_match_quality(jobs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return active row counts by match type and the mean single-match score per website."""
    return aggregate_by(
        with_answers(jobs.filter(IS_ACTIVE), get_latest_answers(responses)),
        ["website"],
        active_rows="count(1)",
        unanswered="count_if(kind IS NULL)",
        no_match="count_if(kind = 'no_match')",
        several="count_if(kind = 'several')",
        single="count_if(kind = 'single')",
        mean_score="avg(score) FILTER (WHERE kind = 'single')",
    )


def find_unstable_answers(responses: DataFrame) -> DataFrame:
    """Find requests whose latest answer, which enrichment uses, is less frequent than another.

    All no-match variants are normalized to ''. Ties for the most frequent answer are broken by
    recency.
    """
    calls_df = with_columns(
        parse_successful_responses(responses),
        listing="if(kind = 'no_match', '', listingId)",
    )
    answer_counts_df = aggregate_by(
        calls_df,
        [*REQUEST_KEY, "listing"],
        votes="count(DISTINCT call_id)",
        newest="max(call_id)",
    )
    return aggregate_by(
        answer_counts_df,
        REQUEST_KEY,
        latest_listing="max_by(listing, newest)",
        latest_votes="max_by(votes, newest)",
        usual_listing="max_by(listing, struct(votes, newest))",
        usual_votes="max(votes)",
    ).filter("latest_votes < usual_votes")
