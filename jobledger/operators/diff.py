"""Detect changes between a source snapshot and a stored target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import keep_matching
from jobledger.schemas import IS_ACTIVE


def filter_to_snapshot_sites(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the active stored rows for the websites present in `snapshot`.

    A snapshot is complete for the websites it contains and implies nothing about the others.
    """
    return keep_matching(stored.filter(IS_ACTIVE), snapshot, ["website"])


def union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both sides by name, flagging each row's origin in the boolean column `in_source`."""
    return with_columns(source, in_source="true").unionByName(
        with_columns(target, in_source="false"), allowMissingColumns=True
    )


def diff_by_key(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    **aggregates: Column | str
) -> DataFrame:
    """Return one row per key on either side, with `source_rows`, `target_rows` and `change`.

    `change` is 'new' for source-only keys, 'expired' for target-only keys and otherwise
    'unchanged'. A single aggregation replaces a full outer join, so duplicate keys are counted
    instead of fanning out, and hot keys are partially aggregated before the shuffle.
    """
    key_counts = aggregate_by(
        union_source_and_target(source, target),
        keys,
        source_rows="count_if(in_source)",
        target_rows="count_if(NOT in_source)",
        **aggregates,
    )
    return with_columns(
        key_counts,
        change="""CASE WHEN target_rows = 0 THEN 'new'
                       WHEN source_rows = 0 THEN 'expired' ELSE 'unchanged' END""",
    )
