"""Snapshot data profiling and dry-run reports for ingestion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.keys import fingerprint, stable_id
from jobledger.functions.text import stripped
from jobledger.operators.adverts import (
    ARRIVAL_ORDER,
    FINGERPRINT_KEYS,
    newest_first_sort_key,
    with_tracking_columns,
)
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.diff import (
    diff_by_key,
    filter_to_snapshot_sites,
    union_source_and_target,
)
from jobledger.operators.joins import keep_matching, lookup, mark_matching
from jobledger.plans.ingest import plan_ingest
from jobledger.plans.runs import Run
from jobledger.schemas import IS_ACTIVE, POSTING_KEY, VERSION_KEY
from jobledger.session import run_in_parallel
from jobledger.sources.store import TableStore

TRACKED_FIELDS = tuple(name for name in VERSION_KEY if name != "url")
UNTRACKED_FIELDS = ("issuer", "regionLocality", "street", "employmentType")
PROFILED_FIELDS = (*VERSION_KEY, "issuer", "regionLocality", "street")


def diff_versions(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    """Label each version in the snapshot or stored for its sites as new, expired or unchanged."""
    in_scope_df = filter_to_snapshot_sites(
        jobs.select("isExpired", "website", *VERSION_KEY), snapshot
    )
    return diff_by_key(
        snapshot.select(*VERSION_KEY), in_scope_df, VERSION_KEY
    ).selectExpr(
        *VERSION_KEY,
        "change",
        "source_rows AS snapshot_rows",
        "target_rows AS stored_rows",
    )


def count_changes_by_site(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count new, unchanged, stored and expired rows for each website in the snapshot."""
    keys = ["versionKey", "website"]
    in_scope_df = filter_to_snapshot_sites(with_tracking_columns(jobs), snapshot)
    site_diff_df = diff_by_key(
        with_tracking_columns(snapshot).select(*keys), in_scope_df.select(*keys), keys
    )
    version_flags_df = aggregate_by(
        site_diff_df,
        ["versionKey"],
        scraped="sum(source_rows) > 0",
        stored="sum(target_rows) > 0",
    )
    return aggregate_by(
        lookup(site_diff_df, version_flags_df, ["versionKey"]),
        ["website"],
        new_rows="sum(if(stored, 0, source_rows))",
        unchanged_rows="sum(if(stored, source_rows, 0))",
        stored_rows="sum(target_rows)",
        expired_rows="sum(if(scraped, 0, target_rows))",
    )


def write_change_feed(
    snapshot: DataFrame, jobs: DataFrame, run: Run, location: str
) -> TableStore:
    """Commit the full rows an ingest would add and expire to the `inserts` and `expiries` tables.

    Each row has a `reason`. An insert is 'edited' if its URL matches an active row from a site in
    the snapshot, 'returned' if it matches any other row, and 'first_seen' otherwise. An expiry is
    'edited' if its URL is still in the snapshot, and 'removed' otherwise. Null URLs never match.
    """
    changes = plan_ingest(snapshot, jobs, run)
    stored_urls_df = jobs.filter("url IS NOT NULL").select(
        "url", "website", "isExpired"
    )
    url_reasons_df = aggregate_by(
        mark_matching(stored_urls_df, snapshot, ["website"], "covered"),
        ["url"],
        reason=f"if(bool_or(covered AND {IS_ACTIVE}), 'edited', 'returned')",
    )
    inserts_df = with_columns(
        lookup(changes.inserts, url_reasons_df, ["url"]),
        reason="coalesce(reason, 'first_seen')",
    )
    expiries_df = with_columns(
        mark_matching(
            changes.expiries, snapshot.filter("url IS NOT NULL"), ["url"], "online"
        ),
        reason="if(online, 'edited', 'removed')",
    )
    store = TableStore(snapshot.sparkSession, location)
    run_in_parallel(
        store.spark,
        partial(store.replace, "inserts", inserts_df.drop(*FINGERPRINT_KEYS)),
        partial(
            store.replace,
            "expiries",
            expiries_df.drop(*FINGERPRINT_KEYS, "online", "effect"),
        ),
    )
    store.commit()
    return store


def find_field_edits(snapshot: DataFrame, jobs: DataFrame) -> DataFrame:
    """Find fields whose value sets differ for adverts in both the snapshot and the active rows.

    Full rows are compared first, so only the few edited adverts need to be unpivoted.
    """
    advert_keys = ["website", "url"]
    fields = [*TRACKED_FIELDS, *UNTRACKED_FIELDS]

    def prepare_for_diff(df: DataFrame) -> DataFrame:
        projected_df = df.dropna(subset=advert_keys).select(*advert_keys, *fields)
        return with_columns(projected_df, description=stable_id("description"))

    row_diff_df = diff_by_key(
        prepare_for_diff(snapshot),
        prepare_for_diff(jobs.filter(IS_ACTIVE)),
        advert_keys + fields,
    )
    edited_df = aggregate_by(
        row_diff_df,
        advert_keys,
        edited="max(source_rows) > 0 AND max(target_rows) > 0 AND bool_or(change <> 'unchanged')",
    ).filter("edited")
    unpivoted_df = keep_matching(row_diff_df, edited_df, advert_keys).unpivot(
        [*advert_keys, "source_rows", "target_rows"], fields, "field", "value"
    )
    value_diff_df = aggregate_by(
        unpivoted_df,
        [*advert_keys, "field", "value"],
        added="sum(target_rows) = 0",
        removed="sum(source_rows) = 0",
    )
    field_diff_df = aggregate_by(
        value_diff_df.filter("added OR removed"),
        [*advert_keys, "field"],
        values_added="count_if(added)",
        values_removed="count_if(removed)",
    )
    return with_columns(field_diff_df, noticed=F.col("field").isin(*TRACKED_FIELDS))


def find_changed_winners(snapshot: DataFrame, jobs: DataFrame, run: Run) -> DataFrame:
    """Find postings whose deduplication winner would change after ingesting the snapshot.

    `before` and `after` are structs with the winner's `_id`, `website` and lineage, or null if
    there is no winner.
    """
    changes = plan_ingest(snapshot, jobs, run)
    stored_df = mark_matching(
        with_tracking_columns(jobs).filter(IS_ACTIVE),
        changes.expiries,
        ["_id"],
        "expires",
    )
    ranked_df = with_columns(
        union_source_and_target(changes.inserts, stored_df),
        rank=newest_first_sort_key(*ARRIVAL_ORDER, "origin", "website"),
    )
    winners_df = aggregate_by(
        ranked_df,
        POSTING_KEY,
        before="min(rank) FILTER (WHERE NOT in_source)",
        after="min(rank) FILTER (WHERE in_source OR NOT expires)",
    )
    return with_columns(
        winners_df.filter("NOT before <=> after"),
        change="""CASE WHEN before IS NULL THEN 'added'
                       WHEN after IS NULL THEN 'removed' ELSE 'replaced' END""",
    )


def profile_data_quality(snapshot: DataFrame) -> DataFrame:
    """Return row, null, empty, padded and distinct counts and max length per website and field."""
    unpivoted_df = snapshot.unpivot(
        ["website"], list(PROFILED_FIELDS), "field", "value"
    )
    value_stats_df = with_columns(
        unpivoted_df,
        size="length(value)",
        is_padded=stripped("value") != F.col("value"),
        # Group long values by fingerprint to avoid shuffling advert text.
        identity=F.when(
            F.expr("octet_length(value) < 16"), F.expr("binary(value)")
        ).otherwise(fingerprint("value")),
    )
    value_counts_df = aggregate_by(
        value_stats_df,
        ["website", "field", "identity", "size", "is_padded"],
        copies="count(1)",
    )
    return aggregate_by(
        value_counts_df,
        ["website", "field"],
        row_count="sum(copies)",
        nulls="sum(if(size IS NULL, copies, 0))",
        empties="sum(if(size = 0, copies, 0))",
        padded="sum(if(is_padded, copies, 0))",
        distinct_values="count(size)",
        max_length="max(size)",
    )
