"""Load JSON Lines dumps of the raw collection into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators.columns import with_columns
from jobledger.operators.dedup import first_per_key
from jobledger.operators.joins import drop_matching, mark_matching
from jobledger.schemas import EXPIRED, IS_ACTIVE, IS_EXPIRED, JOB, JOBS
from jobledger.session import run_in_parallel
from jobledger.sources.documents import (
    parse_documents,
    read_json_lines,
    get_quarantine_rows,
    cast_legacy_columns,
)
from jobledger.sources.scratch import Scratch
from jobledger.sources.store import TableStore


def parse_dump(
    spark: SparkSession, dump: DataFrame | str, scratch: Scratch
) -> DataFrame:
    """Parse and materialize a directory of JSON Lines files or a DataFrame of `line_id` and `doc`."""
    lines = read_json_lines(spark, dump, scratch) if isinstance(dump, str) else dump
    return scratch.keep(parse_documents(lines))


def import_dump(
    spark: SparkSession, dump: DataFrame | str, location: str
) -> TableStore:
    """Split a dump into the typed `documents` table and the `quarantine` and `blank_lines` tables.

    `dump` is a directory of JSON Lines files, or a DataFrame of `line_id` and `doc`.
    """
    store = TableStore(spark, location)
    with Scratch(spark) as scratch:
        parsed = parse_dump(spark, dump, scratch)
        valid_docs = cast_legacy_columns(parsed.filter("status = 'ok'")).drop(
            "status", "doc"
        )
        blank_lines = parsed.filter("status = 'blank'").select("line_id")
        run_in_parallel(
            spark,
            partial(store.replace, "documents", valid_docs),
            partial(store.replace, "quarantine", get_quarantine_rows(parsed)),
            partial(store.replace, "blank_lines", blank_lines),
        )
    store.commit()
    return store


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the last valid document per `_id`, in line order, with the columns of `jobs`."""
    valid_docs = parsed.filter("status = 'ok'")
    return first_per_key(valid_docs, ["_id"], F.desc("line_id")).select(*JOB.names)


def merge_documents(jobs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge parsed documents into `jobs` by `_id`, adding the `action` taken on each row.

    The last valid line per id is used. A new id is 'inserted'. An existing row is 'expired' if it is
    active and the dump marks it expired, otherwise 'kept': a dump never reactivates or edits a row.
    """
    documents = get_latest_documents(parsed)
    marked = mark_matching(
        jobs, documents.filter(IS_EXPIRED), ["_id"], "dumped_expired"
    )
    should_expire = f"dumped_expired AND {IS_ACTIVE}"
    existing = with_columns(
        marked,
        action=f"if({should_expire}, 'expired', 'kept')",
        isExpired=f"if({should_expire}, '{EXPIRED}', isExpired)",
    ).drop("dumped_expired")
    inserts = with_columns(drop_matching(documents, jobs, ["_id"]), action="'inserted'")
    return existing.unionByName(inserts, allowMissingColumns=True)


def merge_dump(jobs: DataFrame, dump: DataFrame | str, location: str) -> TableStore:
    """Write the result of `merge_documents` to `jobs` and invalid lines to `quarantine`."""
    store = TableStore(jobs.sparkSession, location)
    with Scratch(store.spark) as scratch:
        parsed = parse_dump(store.spark, dump, scratch)
        run_in_parallel(
            store.spark,
            partial(store.replace, JOBS, merge_documents(jobs, parsed)),
            partial(store.replace, "quarantine", get_quarantine_rows(parsed)),
        )
    store.commit()
    return store
