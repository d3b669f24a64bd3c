"""Document store queries: import, merge, export and sync."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.plans.document_sync import sync_collections
from jobledger.plans.dumps import import_dump, merge_dump
from jobledger.queries import sql_parts as sql
from jobledger.queries.workspace import SNAPSHOT_RUN, Workspace
from jobledger.schemas import (
    IS_ACTIVE,
    JOB,
    JOBS,
    POSTED_JOB,
    POSTEDJOBS,
    TEXT,
    build_struct,
)
from jobledger.session import run_in_parallel
from jobledger.sources.collections import JsonLinesCollection
from jobledger.sources.documents import export_documents, read_documents

_LINES = f"""
parsed AS (SELECT *, {sql.json_or_null("doc")} AS d FROM job_documents),
lines AS (
    SELECT line_id, d,
        CASE WHEN coalesce(doc, '') = '' THEN 'blank'
             WHEN json_type(d) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
             WHEN (d ->> '_id') IS NULL THEN 'no_id' ELSE 'ok' END AS status
    FROM parsed),
documents AS (
    SELECT line_id, d,
        {", ".join(f"d ->> '{name}' AS {name}" for name in JOB.names if name != "scrapeDate")},
        coalesce(d ->> 'scrapeDate', d ->> 'scrape_date') AS scrapeDate
    FROM lines WHERE status = 'ok')"""


def import_job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dump and return each line's status, plus typed columns for valid lines."""
    workspace = Workspace(spark, data_dir)
    store = import_dump(spark, workspace.checked("job_documents"), workspace.location)
    valid = store.read("documents").selectExpr("line_id", "'ok' AS status", *JOB.names)
    quarantined = store.read("quarantine").selectExpr("line_id", "reason AS status")
    blank = store.read("blank_lines").selectExpr("line_id", "'blank' AS status")
    return valid.unionByName(quarantined.union(blank), allowMissingColumns=True)


IMPORT_JOB_DOCUMENTS_SQL = f"""
WITH {_LINES},
typed AS (
    SELECT * REPLACE (
        CASE WHEN json_type(d, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(timestamp AS BIGINT) END AS timestamp,
        {sql.parse_iso_date("scrapeDate")} AS scrapeDate,
        CASE isExpired WHEN 'True' THEN true WHEN 'False' THEN false END AS isExpired)
    FROM documents)
SELECT line_id, status, {", ".join(JOB.names)} FROM lines LEFT JOIN typed USING (line_id)"""


def merge_job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the older dump into `jobs` by id, without duplicating or reactivating rows."""
    workspace = Workspace(spark, data_dir)
    store = merge_dump(
        workspace.checked(JOBS), workspace.checked("job_documents"), workspace.location
    )
    return store.read(JOBS).select(
        "_id", "action", "url", "website", "jobTitle", "scrapeDate", "isExpired"
    )


MERGE_JOB_DOCUMENTS_SQL = f"""
WITH {_LINES},
dumped AS (SELECT DISTINCT ON (_id) * FROM documents ORDER BY line_id DESC)
SELECT _id, if(j.isExpired = 'False' AND dumped.isExpired = 'True', 'expired', 'kept') AS action,
    j.url, j.website, j.jobTitle, j.scrapeDate,
    if(action = 'expired', 'True', j.isExpired) AS isExpired
FROM jobs j LEFT JOIN dumped USING (_id)
UNION ALL
SELECT _id, 'inserted', url, website, jobTitle, scrapeDate, isExpired
FROM dumped ANTI JOIN jobs USING (_id)"""


def export_published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published table as JSON Lines and read the files back."""
    workspace = Workspace(spark, data_dir)
    export_dir = f"{workspace.folder}/documents"
    export_documents(workspace.checked(POSTEDJOBS), export_dir)
    json_values_expr = "map_values(from_json(doc, 'MAP<STRING, STRING>'))"
    return read_documents(spark, export_dir, POSTED_JOB).selectExpr(
        "_id",
        "doc",
        "url",
        "description",
        "timestamp",
        "isExpired",
        "matchingResults.score AS score",
        f"size(filter({json_values_expr}, member -> member IS NULL)) AS null_members",
    )


def sync_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the snapshot to a document store and count documents per collection and site.

    The store is a pair of JSON Lines collections seeded from the stored tables.
    """
    workspace = Workspace(spark, data_dir)
    table_names = (JOBS, POSTEDJOBS)
    store = {
        name: JsonLinesCollection(spark, f"{workspace.folder}/{name}")
        for name in table_names
    }
    run_in_parallel(
        spark,
        *(partial(store[name].insert, workspace.checked(name)) for name in table_names),
    )
    snapshot = workspace.snapshot()
    answers = workspace.answers()
    journal_path = workspace.location
    sync_collections(
        snapshot, store[JOBS], store[POSTEDJOBS], answers, SNAPSHOT_RUN, journal_path
    )
    schema = build_struct(_id=TEXT, website=TEXT, isExpired=TEXT, addedBy=TEXT)
    jobs, postedjobs = (
        with_columns(store[name].find(schema), collection=f"'{name}'") for name in store
    )
    return aggregate_by(
        jobs.union(postedjobs),
        ["collection", "website"],
        documents="count(1)",
        active=f"count_if({IS_ACTIVE})",
        inserted="count(addedBy)",
    )
