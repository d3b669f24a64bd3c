"""Deduplicate rows by key without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.operators.columns import aggregate_by
from jobledger.operators.joins import lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are grouped like any other value.

    Spark applies a window group limit before the shuffle, so each map task emits at most one
    row per key, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def all_with_minimum(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep the rows with the minimum `column` per key, including ties. Nulls rank last.

    The minimums are joined back because a ranking window would send all ties to one task.
    """
    min_values = aggregate_by(df, keys, **{column: F.min(column)})
    return lookup(df, min_values, [*keys, column], "left_semi")
