"""Distributed prefix sums in seeded random order, within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.joins import lookup

# Each group is split into at least this many hash ranges per shuffle partition.
_RANGES_PER_PARTITION = 2


def _exclusive_running_sum(
    weight: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    output_col: str,
    seed: int,
    priority_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` within each group.

    Rows are ordered by `priority_cols`, which should have low cardinality, then by a seeded hash of
    their unique `doc_id`. Hashes are uniform, so their leading bits split a group into even ranges
    without sampling, and a retried task sees the same ranges. Each range is sorted and summed
    independently, then offset by the totals of the preceding ranges. No task holds a whole group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    keyed = df.withColumns(
        {"_order": sort_key, "_range": F.shiftright(sort_key, 64 - range_bits)}
    )
    range_cols = [*priority_cols, "_range"]
    totals = keyed.groupBy(*group_cols, *range_cols).agg(F.sum(weight).alias("_shift"))
    offsets = totals.withColumn(
        "_shift", _exclusive_running_sum(F.col("_shift"), group_cols, range_cols)
    )
    local_sum = _exclusive_running_sum(
        weight, [*group_cols, *range_cols], ["_order", "doc_id"]
    )
    joined = lookup(keyed, offsets, [*group_cols, *range_cols])
    return joined.select(*df.columns, (F.col("_shift") + local_sum).alias(output_col))
