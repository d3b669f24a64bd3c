"""Null-safe many-to-one joins.

One side is always unique on the join key, so rows never fan out and only the other side can be
skewed. Adaptive query execution (AQE) splits skewed partitions only if both inputs come directly
from a shuffle. A plain equi-join to an aggregate reuses the aggregate's partitioning and cannot be
split. A null-safe condition gives each side its own shuffle, so skew handling always applies.

No broadcast hints are used, so Spark broadcasts a side only after checking its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.keys import quoted
from jobledger.operators.small import preserve_single_partition


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` to `df`. `lookup_df` must be unique on `keys`."""
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    joined = joined.drop(*aliases.values())
    return (
        preserve_single_partition(joined, df, lookup_df) if how == "inner" else joined
    )


def mark_matching(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, which is true if the row's key exists in `other`."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(df, other_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))


def keep_matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, preserving duplicates.

    Avoids a semi-join because Catalyst pushes those below projections, which would shuffle the
    full advert text instead of the fingerprints computed from it.
    """
    return lookup(df, other.select(*keys).distinct(), keys, "inner")


def drop_matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other` (an anti-join), preserving duplicates."""
    other_keys = other.select(*keys).distinct().withColumn("_found", F.lit(True))
    return lookup(df, other_keys, keys).filter("_found IS NULL").drop("_found")
