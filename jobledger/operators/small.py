"""Helpers that avoid shuffle and broadcast exchanges in small runs.

With adaptive query execution every shuffle and broadcast is a separate job, whose overhead far
exceeds the work for a few rows. Tables measured as small are therefore read as a single partition,
in a session with static broadcast planning disabled, so Spark joins and aggregates them without an
exchange. Operations involving a larger table are distributed as usual. Results are unaffected.
"""

from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Cache one per parent session, because each session compiles its own code and starts its own workers.
_SESSION_CACHE: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def get_small_table_session(spark: SparkSession) -> SparkSession:
    """Return a session for single-partition tables that inherits the current config of `spark`."""
    session = _SESSION_CACHE.get(spark) or _SESSION_CACHE.setdefault(
        spark, spark.newSession()
    )
    static_key, adaptive_key = (
        f"spark.sql{scope}.autoBroadcastJoinThreshold" for scope in ("", ".adaptive")
    )
    settings = {
        adaptive_key: spark.conf.get(static_key),
        **spark.conf.getAll,
        static_key: "-1",
        "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
    }
    for key, value in settings.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def is_small(*dfs: DataFrame) -> bool:
    """Return whether every DataFrame belongs to a small-table session."""
    return all(df.sparkSession in _SESSION_CACHE.values() for df in dfs)


def preserve_single_partition(result: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Coalesce to one partition if all inputs are small, as inner joins and unions lose that partitioning."""
    return result.coalesce(1) if is_small(*inputs) else result


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return preserve_single_partition(combined, *dfs)
