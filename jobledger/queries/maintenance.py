"""Queries that run maintenance jobs on one deployment's live tables and read back the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators.adverts import latest_per_posting
from jobledger.operators.columns import with_columns
from jobledger.operators.joins import keep_matching, mark_matching
from jobledger.plans import maintenance
from jobledger.plans.reconcile import reconcile
from jobledger.queries import history
from jobledger.queries.workspace import SNAPSHOT_RUN, Workspace, read_with_lineage
from jobledger.schemas import IS_ACTIVE, JOBS, POSTEDJOBS, POSTING_KEY
from jobledger.sources.ledger import ROW_KEY, Ledger

_SHOWN = ("url", "website", *POSTING_KEY, "postedDate")


def _union_tables_with_lineage(ledger: Ledger) -> DataFrame:
    """Union both tables with lineage, flagging active rows expired by a run as `deactivated`."""

    def read_with_deactivated_flag(table_name: str) -> DataFrame:
        deactivated_df = ledger.with_expiries(table_name).filter(
            f"{IS_ACTIVE} AND expiredBy IS NOT NULL"
        )
        return mark_matching(
            read_with_lineage(ledger, table_name),
            deactivated_df,
            ROW_KEY,
            "deactivated",
        )

    return read_with_deactivated_flag(JOBS).unionByName(
        read_with_deactivated_flag(POSTEDJOBS), allowMissingColumns=True
    )


def maintain_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run merge, repair, expire, listing refresh and reconcile, then return both live tables."""
    workspace = Workspace(spark, data_dir)
    answers_df = workspace.prepare_pipeline()
    location = workspace.location
    runs = [
        replace(SNAPSHOT_RUN, id=step)
        for step in ("merge", "repair", "expire", "refresh")
    ]
    maintenance.merge(spark, location, workspace.checked("job_documents"), runs[0])
    maintenance.repair(spark, location, runs[1])
    maintenance.expire(spark, location, runs[2])
    maintenance.refresh(spark, location, answers_df, runs[3])
    ledger = reconcile(workspace.snapshot(), location, answers_df, SNAPSHOT_RUN)

    run_number = F.array_position(
        F.lit([run.id for run in (*runs, SNAPSHOT_RUN)]), F.col("expiredBy")
    )
    return _union_tables_with_lineage(ledger).select(
        "target",
        "origin",
        "origin_id",
        *_SHOWN,
        "employmentType",
        "scrapeDate",
        "listingId",
        "matchingResults.score",
        "active",
        F.when(F.col("deactivated"), run_number.cast("int")).alias("expired_in"),
    )


def retire_silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire sites that are no longer scraped and return the rows expired or newly published."""
    workspace = Workspace(spark, data_dir)
    unscraped_sites_df = history.silent_sites(spark, data_dir)
    ledger = maintenance.retire_sites(
        unscraped_sites_df,
        workspace.location,
        workspace.prepare_pipeline(),
        SNAPSHOT_RUN,
    )

    retired_sites_df = ledger.read(maintenance.RETIRED_SITES)
    retired_postings_df = keep_matching(
        latest_per_posting(workspace.table(JOBS)), retired_sites_df, ["website"]
    )
    changed_df = _union_tables_with_lineage(ledger).filter(
        "deactivated OR addedBy IS NOT NULL"
    )
    changed_df = mark_matching(changed_df, retired_sites_df, ["website"], "retired")
    action_expr = """if(deactivated, if(retired, 'retired', 'expired'),
                   if(succeeds, 'promoted', 'published'))"""
    return with_columns(
        mark_matching(changed_df, retired_postings_df, POSTING_KEY, "succeeds"),
        action=action_expr,
    ).select("target", "action", "origin_id", *_SHOWN, "scrapeDate", "listingId")
