"""Run ingest and publish directly against a document store, where no transaction spans both.

The whole run is planned and committed to a write-ahead journal before the store is modified. An
interrupted run is completed from its journal. Replanning from the partially updated store would
amount to a second publish, which can insert rows that the first one deferred.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.matching.enrich import AnswerSource
from jobledger.operators.adverts import FINGERPRINT_KEYS, with_tracking_columns
from jobledger.operators.columns import with_columns
from jobledger.operators.joins import drop_matching, keep_matching
from jobledger.plans.ingest import plan_ingest
from jobledger.plans.publish import (
    build_publications,
    diff_published,
    get_earliest_candidates,
    find_candidates,
    build_published_rows,
    find_rows_to_expire,
    skip_if_no_active_jobs,
    get_vanished_urls,
)
from jobledger.plans.runs import Run
from jobledger.schemas import ACTIVE, JOB, LINEAGE, build_struct
from jobledger.session import run_in_parallel
from jobledger.sources.collections import Collection
from jobledger.sources.ledger import COUNT_COLUMNS, PLANNING_COLUMNS, RUNS
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore
from jobledger.sources.tables import validate_snapshot

_ACTIVE_FILTER = f"isExpired = '{ACTIVE}'"


def sync_collections(
    snapshot: DataFrame,
    jobs: Collection,
    postedjobs: Collection,
    answers: AnswerSource,
    run: Run,
    journal_location: str,
) -> dict[str, int]:
    """Apply a snapshot to both collections, once per run id, and return the inserted and modified counts."""
    journal = TableStore(snapshot.sparkSession, journal_location)
    _apply_journal(journal, jobs, postedjobs)
    if journal.has(RUNS):
        if (
            recorded := journal.read(RUNS)
            .filter(F.col("run_id") == run.id)
            .select(*COUNT_COLUMNS)
            .first()
        ):
            return recorded.asDict()
    counts = _plan_sync(
        journal, validate_snapshot(snapshot), jobs, postedjobs, answers, run
    )
    run_columns = {
        "run_id": F.lit(run.id),
        **{name: f"{count}L" for name, count in counts.items()},
    }
    journal.append(
        RUNS,
        with_columns(journal.spark.range(1, numPartitions=1), **run_columns).drop("id"),
    )
    journal.properties["unfinished"] = True
    journal.commit()
    _apply_journal(journal, jobs, postedjobs)
    return counts


def _plan_sync(
    journal: TableStore,
    snapshot: DataFrame,
    jobs: Collection,
    postedjobs: Collection,
    answers: AnswerSource,
    run: Run,
) -> dict[str, int]:
    """Plan the run using only key columns, and write its changes to the journal.

    Full documents, with all their fields, are fetched only for the accepted candidates.
    """
    base_schema = build_struct(JOB, LINEAGE)
    with Scratch(journal.spark) as scratch:

        def read_active_keys(collection: Collection) -> DataFrame:
            active = with_tracking_columns(collection.find(base_schema, _ACTIVE_FILTER))
            return scratch.keep(active.select(*PLANNING_COLUMNS))

        raw, published, fields = run_in_parallel(
            journal.spark,
            partial(read_active_keys, jobs),
            partial(read_active_keys, postedjobs),
            jobs.fields,
        )
        ingest_changes = plan_ingest(snapshot, raw, run)
        counts = _write_journal_changes(
            journal, "jobs", ingest_changes.inserts, ingest_changes.expiries
        )

        new_jobs = journal.read("jobs_inserts")
        all_jobs = raw.union(new_jobs.select(*PLANNING_COLUMNS))
        active_jobs = drop_matching(all_jobs, journal.read("jobs_expiries"), ["_id"])
        diff = scratch.keep(
            skip_if_no_active_jobs(diff_published(active_jobs, published), active_jobs)
        )
        accepted = get_earliest_candidates(
            scratch.keep(find_candidates(published, diff, answers))
        )
        extra_schema = StructType(
            [field for field in fields if field.name not in base_schema.names]
        )
        stored_docs = jobs.find(build_struct(base_schema, extra_schema), _ACTIVE_FILTER)
        all_docs = stored_docs.unionByName(
            new_jobs.drop(*FINGERPRINT_KEYS), allowMissingColumns=True
        )
        inserts = build_published_rows(
            all_docs, build_publications(accepted, F.lit(run.id))
        )
        expiry_candidates = keep_matching(published, get_vanished_urls(diff), ["url"])
        expiries = find_rows_to_expire(expiry_candidates, diff)
        return counts | _write_journal_changes(
            journal, "posted", inserts.drop(*FINGERPRINT_KEYS), expiries
        )


def _write_journal_changes(
    journal: TableStore, prefix: str, inserts: DataFrame, expiries: DataFrame
) -> dict[str, int]:
    """Write one collection's changes to the journal and return their counts."""
    inserted, expired = run_in_parallel(
        journal.spark,
        partial(journal.replace, f"{prefix}_inserts", inserts),
        partial(
            journal.replace,
            f"{prefix}_expiries",
            expiries.select("_id", "effect"),
            vanished="count_if(effect = 'vanished')",
        ),
    )
    return {
        f"{prefix}_inserted": inserted.count,
        f"{prefix}_modified": expired.metrics["vanished"],
    }


def _apply_journal(
    journal: TableStore, jobs: Collection, postedjobs: Collection
) -> None:
    """Apply the journal's changes to both collections if it is marked as unfinished."""

    def apply_changes(prefix: str, collection: Collection) -> None:
        collection.expire(journal.read(f"{prefix}_expiries"))
        collection.insert(journal.read(f"{prefix}_inserts").drop(*FINGERPRINT_KEYS))

    if journal.properties.pop("unfinished", False):
        run_in_parallel(
            journal.spark,
            partial(apply_changes, "jobs", jobs),
            partial(apply_changes, "posted", postedjobs),
        )
        journal.commit()
