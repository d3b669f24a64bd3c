"""Row numbers, ranks and running aggregates for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from jobledger.functions.keys import quoted
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.sources.scratch import Scratch

# Maximum number of narrow rows from one group that a single task processes.
GROUP_LIMIT = 200_000

# `monotonically_increasing_id` is documented to store the partition id above this many low bits.
_ROW_BITS = 33

# SQL templates that merge two partial results of each running aggregate.
_COMBINE_SQL = {
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    scratch: Scratch,
    output_col: str = "position",
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number and return the DataFrame and its row count.

    `order_by` must have no ties. After a range-partitioned sort, each partition numbers its own
    rows and is offset by the size of the preceding partitions. Only one count per partition is
    collected to the driver.
    """
    partition_id = f"shiftright(_row, {_ROW_BITS})"
    numbered = scratch.write(
        with_columns(df.orderBy(*order_by), _row="monotonically_increasing_id()"),
        last_partition=f"coalesce(max({partition_id}), 0)",
    )
    partition_sizes = {}
    if last_partition := numbered.metrics["last_partition"]:
        partition_sizes = dict(
            with_columns(numbered.rows, _part=partition_id)
            .groupBy("_part")
            .count()
            .collect()
        )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = f"array({offsets_sql})[int({partition_id})] + _row % {2**_ROW_BITS}"
    return (
        with_columns(numbered.rows, **{output_col: row_number}).drop("_row"),
        numbered.count,
    )


def _over_preceding_sql(aggregate: str, keys: Sequence[str], order_by: str) -> str:
    return (
        f"{aggregate} OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, tuple[str, str]],
    num_positions: int,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add running aggregates per key, ordered by `position` and excluding the current row.

    `aggregates` maps an output column to ('min' | 'max' | 'sum', SQL expression); an empty sum is 0.
    `position` is a SQL expression, unique within a key, that ranges over `num_positions`
    consecutive integers. If a key could therefore exceed `group_limit` rows, it is split into
    blocks of that many positions, and each block is combined with the totals of preceding blocks.
    """
    window_keys = list(keys)
    if num_positions > group_limit:
        window_keys.append("_block")
        df = with_columns(df, _block=f"({position}) div {group_limit}")
        block_totals = {
            name: f"{func}({expr})" for name, (func, expr) in aggregates.items()
        }
        preceding_totals = {
            name: _over_preceding_sql(f"{func}({name})", keys, "_block")
            for name, (func, _) in aggregates.items()
        }
        df = lookup(
            df,
            with_columns(
                aggregate_by(df, window_keys, **block_totals), **preceding_totals
            ),
            window_keys,
        )
    running_exprs = {
        name: _COMBINE_SQL[func].format(
            name if num_positions > group_limit else "NULL",
            _over_preceding_sql(f"{func}({expr})", window_keys, position),
        )
        for name, (func, expr) in aggregates.items()
    }
    return with_columns(df, **running_exprs).drop("_block")


def with_dense_rank(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    scratch: Scratch,
    output_col: str = "rank",
) -> DataFrame:
    """Add the 1-based dense rank of `column` within each key. Nulls rank last."""
    distinct_df = df.select(*keys, column).distinct()
    numbered, _ = with_global_row_number(
        distinct_df, [*keys, distinct_df[column].asc_nulls_last()], scratch, output_col
    )
    group_starts = aggregate_by(numbered, keys, _first=f"min({output_col})")
    ranks = with_columns(
        lookup(numbered, group_starts, keys),
        **{output_col: f"{output_col} - _first + 1"},
    )
    return lookup(df, ranks.drop("_first"), [*keys, column])
