"""Queries that run the publish stage and its variants on the stored tables, and dry-run reports."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.matching.resolver import LiveMatcher, stand_in_matcher
from jobledger.operators.columns import with_columns
from jobledger.operators.joins import lookup
from jobledger.plans.publish import load_published, publish, publish_until_converged
from jobledger.plans.runs import (
    BY_URL_RULES,
    IDEMPOTENT_RULES,
    STANDARD_RULES,
    Rules,
    Run,
)
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import SNAPSHOT_RUN, Workspace, read_with_lineage
from jobledger.reports import publishing
from jobledger.schemas import (
    ADVERT_COLUMNS,
    IS_ACTIVE,
    JOBS,
    POSTEDJOBS,
    POSTING_KEY,
    PUBLISH_KEY,
)
from jobledger.sources.ledger import RUNS
from jobledger.sources.scratch import Scratch

_RUN = Run("publish", SNAPSHOT_RUN.date, "publish")
_SHOWN = ("url", "website", *POSTING_KEY, "postedDate", "timestamp", "scrapeDate")

_DECIDED = f"""
candidates AS ({sql.join_answers("unpublished")}),
accepted AS ({sql.filter_earliest("candidates")}),
staying AS (SELECT * FROM published p ANTI JOIN vanished v ON {sql.null_safe_equal("p", "v", ["url"])})"""

_WHOLE_ROWS = ("origin", "origin_id", *ADVERT_COLUMNS, "scrapeDate", "listingId")
_WHOLE_TABLE = f"""
SELECT 'postedjobs' AS origin, _id AS origin_id, {sql.ADVERT_COLUMNS_SQL}, scrapeDate, listingId,
    matchingResults.score AS score, _id IN (SELECT _id FROM staying) AS active
FROM postedjobs
UNION ALL SELECT 'jobs', _id, {sql.ADVERT_COLUMNS_SQL}, scrapeDate, found, score, true FROM accepted"""


def _publish(workspace: Workspace, rules: Rules) -> DataFrame:
    answers_df = workspace.prepare_pipeline()
    return read_with_lineage(
        publish(workspace.spark, workspace.location, answers_df, _RUN, rules),
        POSTEDJOBS,
    )


def publish_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `postedjobs` after one publish run syncs it with the active raw rows."""
    published_df = _publish(Workspace(spark, data_dir), STANDARD_RULES)
    return published_df.select(*_WHOLE_ROWS, "matchingResults.score", "active")


PUBLISH_POSTINGS_SQL = (
    f"WITH {sql.PUBLISH_DIFF_CTE}, {sql.ANSWERS_CTE}, {_DECIDED} {_WHOLE_TABLE}"
)


def publish_with_live_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `postedjobs` after a publish that enriches candidates with a stubbed live matcher."""
    workspace = Workspace(spark, data_dir)
    workspace.create_ledger(JOBS, POSTEDJOBS)
    matcher = LiveMatcher(stand_in_matcher, f"{workspace.folder}/answers")
    published_df = read_with_lineage(
        publish(spark, workspace.location, matcher, _RUN), POSTEDJOBS
    )
    return published_df.select(*_WHOLE_ROWS, "matchingResults.score", "active")


PUBLISH_WITH_LIVE_MATCHER_SQL = f"""
WITH {sql.PUBLISH_DIFF_CTE}, {sql.REQUESTS_CTE}, {sql.STUB_ANSWERS_CTE}, {_DECIDED} {_WHOLE_TABLE}"""


def publish_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `postedjobs` after a publish with idempotent rules, where a rerun is a no-op."""
    published_df = _publish(Workspace(spark, data_dir), IDEMPOTENT_RULES)
    return published_df.select("origin", "origin_id", *_SHOWN, "listingId", "active")


PUBLISH_IDEMPOTENT_SQL = f"""
WITH {sql.PUBLISH_DIFF_CTE}, {sql.ANSWERS_CTE},
staying AS (SELECT * FROM published ANTI JOIN vanished USING (_id)),
candidates AS (
    SELECT * FROM ({sql.join_answers("unpublished")}) c ANTI JOIN staying p
      ON c.jobTitle = p.jobTitle AND c.issuer = p.issuer
     AND {sql.normalize_listing_id("c.found")} = {sql.normalize_listing_id("p.listingId")})
SELECT 'postedjobs' AS origin, _id AS origin_id, {", ".join(_SHOWN)}, listingId,
    _id IN (SELECT _id FROM staying) AS active
FROM postedjobs
UNION ALL
SELECT 'jobs', _id, {", ".join(_SHOWN)}, found, true FROM ({sql.filter_earliest("candidates")})"""


def publish_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `postedjobs` after publishing each posting under its first URL, preserving raw IDs."""
    published_df = _publish(Workspace(spark, data_dir), BY_URL_RULES)
    return published_df.select("origin", "_id", *_SHOWN, "listingId", "active")


PUBLISH_BY_URL_SQL = f"""
WITH {sql.FIRST_URLS_CTE}, {sql.PUBLISHED_CTE}, {sql.ANSWERS_CTE},
staying AS (
    SELECT * FROM published p WHERE NOT EXISTS (SELECT 1 FROM active)
        OR EXISTS (SELECT 1 FROM first_urls f WHERE {sql.null_safe_equal("p", "f", ["url"])})),
unpublished AS (SELECT * FROM first_urls f ANTI JOIN published p ON {sql.null_safe_equal("p", "f", ["url"])}),
candidates AS ({sql.join_answers("unpublished")})
SELECT 'postedjobs' AS origin, _id, {", ".join(_SHOWN)}, listingId,
    _id IN (SELECT _id FROM staying) AS active
FROM postedjobs
UNION ALL
SELECT 'jobs', _id, {", ".join(_SHOWN)}, found, true FROM ({sql.filter_earliest("candidates")})"""


def publish_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish until convergence and return each appended row with the round that added it."""
    workspace = Workspace(spark, data_dir)
    ledger = publish_until_converged(
        spark, workspace.location, workspace.prepare_pipeline(), _RUN
    )
    rounds_df = ledger.read(RUNS).selectExpr(
        "run_id AS addedBy", "int(coalesce(seq, 1)) AS round"
    )
    appended_df = ledger.read(POSTEDJOBS).filter("addedBy IS NOT NULL")
    return lookup(appended_df, rounds_df, ["addedBy"]).selectExpr(
        "jobId AS job_id", "round", "url", *POSTING_KEY, "timestamp", "listingId"
    )


PUBLISH_UNTIL_STABLE_SQL = f"""
WITH {sql.PUBLISH_DIFF_CTE}, {sql.ANSWERS_CTE}, {_DECIDED},
left_out AS (
    SELECT * FROM winners w ANTI JOIN staying p ON {sql.null_safe_equal("p", "w", PUBLISH_KEY)}
    WHERE w._id NOT IN (SELECT _id FROM accepted)
      AND w.jobTitle IS NOT NULL AND w.issuer IS NOT NULL)
SELECT _id AS job_id, 1 AS round, url, {sql.POSTING_KEY_SQL}, timestamp, found AS listingId FROM accepted
UNION ALL
SELECT _id, 1 + (dense_rank() OVER turns)::INTEGER, url, {sql.POSTING_KEY_SQL}, timestamp, found
FROM ({sql.join_answers("left_out")})
WINDOW turns AS (PARTITION BY jobTitle, found, issuer ORDER BY timestamp NULLS LAST)"""


def enrich_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the active raw rows into a new published table, dropping later duplicates."""
    workspace = Workspace(spark, data_dir)
    active_df = workspace.checked(JOBS).filter(IS_ACTIVE)
    ledger = load_published(active_df, workspace.location, workspace.answers(), _RUN)
    return with_columns(ledger.table(POSTEDJOBS), job_id="jobId").select(
        "job_id",
        "_id",
        "url",
        *POSTING_KEY,
        "timestamp",
        "employmentType",
        "scrapeDate",
        "listingId",
        "matchingResults.*",
    )


def publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a publish: diff each posting's latest active row against active published rows."""
    workspace = Workspace(spark, data_dir)
    return publishing.diff_versions(workspace.table(JOBS), workspace.table(POSTEDJOBS))


PUBLISH_DIFF_SQL = f"""
WITH {sql.WINNERS_CTE}, {sql.PUBLISHED_CTE},
shown AS (SELECT {", ".join(PUBLISH_KEY)}, count(*) AS n FROM published GROUP BY ALL)
SELECT {", ".join(f"coalesce(w.{name}, p.{name}) AS {name}" for name in PUBLISH_KEY)},
    CASE WHEN n IS NULL THEN 'new' WHEN _id IS NULL THEN 'expired' ELSE 'unchanged' END AS change,
    _id AS job_id, coalesce(n, 0) AS published_rows
FROM winners w FULL JOIN shown p ON {sql.null_safe_equal("w", "p", PUBLISH_KEY)}
WHERE EXISTS (SELECT 1 FROM active)"""


def url_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff raw and published adverts by URL only, flagging the content edits this misses."""
    workspace = Workspace(spark, data_dir)
    return publishing.diff_urls(workspace.table(JOBS), workspace.table(POSTEDJOBS))


URL_DIFF_SQL = f"""
WITH {sql.FIRST_URLS_CTE}, {sql.PUBLISHED_CTE},
raw AS (
    SELECT url, count(*) AS n, bool_or(NOT EXISTS (
        SELECT 1 FROM published p WHERE {sql.null_safe_equal("f", "p", PUBLISH_KEY)})) AS edited
    FROM first_urls f GROUP BY url),
shown AS (SELECT url, count(*) AS n FROM published GROUP BY url)
SELECT coalesce(j.url, p.url) AS url,
    CASE WHEN p.n IS NULL THEN 'new' WHEN j.n IS NULL THEN 'expired' ELSE 'unchanged' END AS change,
    coalesce(j.n, 0) AS job_rows, coalesce(p.n, 0) AS published_rows,
    change = 'unchanged' AND edited AS hidden_edit
FROM raw j FULL JOIN shown p ON {sql.null_safe_equal("j", "p", ["url"])}"""


def publish_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the next publish run will include or exclude each raw row."""
    workspace = Workspace(spark, data_dir)
    jobs_df = workspace.table(JOBS)
    postedjobs_df = workspace.table(POSTEDJOBS)
    return publishing.build_publish_funnel(
        jobs_df, postedjobs_df, workspace.answers(), Scratch(spark)
    )


PUBLISH_FUNNEL_SQL = f"""
WITH {sql.PUBLISH_DIFF_CTE}, {sql.ANSWERS_CTE}, {_DECIDED}
SELECT j._id, j.website,
    CASE WHEN w._id IS NULL THEN 'inactive' WHEN w._id <> j._id THEN 'superseded'
         WHEN EXISTS (SELECT 1 FROM staying p WHERE {sql.null_safe_equal("j", "p", PUBLISH_KEY)})
             THEN 'already_published'
         WHEN j._id NOT IN (SELECT _id FROM unpublished) THEN 'taken_down'
         WHEN j.jobTitle IS NULL OR j.issuer IS NULL THEN 'missing_key'
         WHEN j._id IN (SELECT _id FROM accepted) THEN 'published' ELSE 'later_copy' END AS outcome,
    w._id AS winner_id
FROM jobs j LEFT JOIN (
    SELECT a._id AS member, w._id FROM active a JOIN winners w ON {sql.null_safe_equal("a", "w", POSTING_KEY)}
) w ON w.member = j._id"""


def published_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all inconsistencies between the published table and the raw history."""
    workspace = Workspace(spark, data_dir)
    return publishing.audit_published(
        workspace.table(JOBS), workspace.table(POSTEDJOBS)
    )


_ADDRESS = ("postalCode", "street", "regionLocality")

PUBLISHED_TABLE_AUDIT_SQL = f"""
WITH {sql.ACTIVE_CTE}, {sql.PUBLISHED_CTE},
sourced AS (SELECT * FROM published p SEMI JOIN active j ON {sql.null_safe_equal("p", "j", PUBLISH_KEY)}),
problems AS (
    SELECT _id, 'bad_flag' AS problem FROM postedjobs
    WHERE coalesce(isExpired, '') NOT IN ('True', 'False')
    UNION ALL SELECT p._id, 'duplicate' FROM published p SEMI JOIN published q
        ON {sql.null_safe_equal("p", "q", PUBLISH_KEY)} AND q._id < p._id
    UNION ALL SELECT _id, 'no_source' FROM published ANTI JOIN sourced USING (_id)
    UNION ALL SELECT p._id, 'address_drift' FROM sourced p ANTI JOIN active j
        ON {sql.null_safe_equal("p", "j", PUBLISH_KEY + _ADDRESS)}
    UNION ALL SELECT _id, 'not_enriched' FROM published WHERE listingId IS NULL)
SELECT _id, problem, website, url FROM problems JOIN postedjobs USING (_id)"""
