"""Dry-run reports for the next publish, and reconciliation of published rows with the history."""

from pyspark.sql import DataFrame

from jobledger.matching.enrich import AnswerSource
from jobledger.operators.adverts import (
    first_url_per_posting,
    latest_per_posting,
    with_tracking_columns,
)
from jobledger.operators.columns import aggregate_by
from jobledger.operators.diff import diff_by_key
from jobledger.operators.joins import lookup, mark_matching
from jobledger.plans.publish import (
    IS_PUBLISHABLE,
    diff_published,
    get_earliest_candidates,
    find_candidates,
)
from jobledger.schemas import IS_ACTIVE, IS_EXPIRED, PUBLISH_KEY
from jobledger.sources.scratch import Scratch


def diff_versions(jobs: DataFrame, postedjobs: DataFrame) -> DataFrame:
    """Diff the deduplication winners against the active published rows by publish key."""
    winners_df = latest_per_posting(jobs).select("_id", *PUBLISH_KEY)
    published_df = postedjobs.filter(IS_ACTIVE).filter(jobs.filter(IS_ACTIVE).exists())
    diff_df = diff_by_key(
        winners_df, published_df.select(*PUBLISH_KEY), PUBLISH_KEY, job_id="max(_id)"
    )
    return diff_df.selectExpr(
        *PUBLISH_KEY, "change", "job_id", "target_rows AS published_rows"
    )


def diff_urls(jobs: DataFrame, postedjobs: DataFrame) -> DataFrame:
    """Return the diff used by URL-keyed publishing, flagging edits it misses in `hidden_edit`."""
    keys = ["url", "publishKey"]
    published_df = with_tracking_columns(postedjobs).filter(IS_ACTIVE)
    version_diff_df = diff_by_key(
        first_url_per_posting(jobs).select(*keys), published_df.select(*keys), keys
    )
    return aggregate_by(
        version_diff_df,
        ["url"],
        change="""CASE WHEN sum(target_rows) = 0 THEN 'new'
                       WHEN sum(source_rows) = 0 THEN 'expired' ELSE 'unchanged' END""",
        job_rows="sum(source_rows)",
        published_rows="sum(target_rows)",
        hidden_edit="sum(target_rows) > 0 AND bool_or(target_rows = 0)",
    )


def build_publish_funnel(
    jobs: DataFrame, postedjobs: DataFrame, answers: AnswerSource, scratch: Scratch
) -> DataFrame:
    """Return each raw row's `outcome` in the next publish and the `winner_id` of its posting."""
    diff_df = scratch.keep(diff_published(jobs, postedjobs))
    candidates_df = scratch.keep(find_candidates(postedjobs, diff_df, answers))
    flagged_candidates_df = mark_matching(
        candidates_df, get_earliest_candidates(candidates_df), ["jobId"], "accepted"
    )
    winners_df = mark_matching(
        latest_per_posting(jobs), diff_df.filter("vanished"), ["url"], "hit"
    )
    # Winners without a title or employer are never candidates, but may have an older published row.
    incomplete_df = with_tracking_columns(postedjobs).filter(
        f"{IS_ACTIVE} AND NOT ({IS_PUBLISHABLE})"
    )
    winners_df = mark_matching(winners_df, incomplete_df, ["publishKey"], "inherited")
    outcomes_df = lookup(
        winners_df,
        flagged_candidates_df.selectExpr("jobId AS _id", "accepted"),
        ["_id"],
    ).selectExpr(
        "postingKey",
        "_id AS winner_id",
        f"""CASE WHEN accepted THEN 'published' WHEN NOT accepted THEN 'later_copy'
                 WHEN inherited OR {IS_PUBLISHABLE} THEN if(hit, 'taken_down', 'already_published')
                 ELSE 'missing_key' END AS fate""",
    )
    active_df = lookup(
        with_tracking_columns(jobs).filter(IS_ACTIVE), outcomes_df, ["postingKey"]
    ).selectExpr(
        "_id",
        "website",
        "if(_id = winner_id, fate, 'superseded') AS outcome",
        "winner_id",
    )
    inactive_df = jobs.filter(f"NOT {IS_ACTIVE}").selectExpr(
        "_id", "website", "'inactive'", "NULL"
    )
    return active_df.union(inactive_df)


def audit_published(jobs: DataFrame, postedjobs: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per published row and `problem` found.

    A row's sources are the active raw rows with the same publish key. Possible problems are
    'bad_flag' and, for active rows, 'duplicate', 'no_source', 'address_drift' and 'not_enriched'.
    """
    address_keys = ["publishKey", "postalCode", "street", "regionLocality"]
    published_df = with_tracking_columns(postedjobs)
    source_df = with_tracking_columns(jobs).filter(IS_ACTIVE).select(*address_keys)
    active_df = published_df.filter(IS_ACTIVE).select("_id", *address_keys)
    address_diff_df = diff_by_key(
        source_df, active_df, address_keys, smallest_id="min(_id)"
    )
    version_stats_df = aggregate_by(
        address_diff_df,
        ["publishKey"],
        sources="sum(source_rows)",
        first_id="min(smallest_id)",
    )
    joined_df = lookup(
        published_df,
        lookup(address_diff_df, version_stats_df, ["publishKey"]),
        address_keys,
    )
    checks = {
        "bad_flag": f"NOT {IS_ACTIVE} AND NOT {IS_EXPIRED}",
        "duplicate": f"{IS_ACTIVE} AND _id > first_id",
        "no_source": f"{IS_ACTIVE} AND sources = 0",
        "address_drift": f"{IS_ACTIVE} AND sources > 0 AND source_rows = 0",
        "not_enriched": f"{IS_ACTIVE} AND listingId IS NULL",
    }
    check_exprs = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    problem_expr = f"explode(array({check_exprs})) AS problem"
    return joined_df.selectExpr("_id", problem_expr, "website", "url").filter(
        "problem IS NOT NULL"
    )
