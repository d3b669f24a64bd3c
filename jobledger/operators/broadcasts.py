"""Limit broadcast joins during a run to protect driver memory.

Spark decides to broadcast based on compressed file size, but the table it collects on the driver
can be ten times larger. A run performs dozens of joins against tables that grow with its input,
so it uses a much lower threshold than a single query could afford. Results are not affected.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RUN_BROADCAST_BYTES = 2**20

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Streams can share a session, so its threshold is restored only when the last active run ends.
_LOCK = Lock()
_ACTIVE_RUN_COUNTS: Counter[SparkSession] = Counter()
_ORIGINAL_THRESHOLDS: dict[SparkSession, str] = {}


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's broadcast threshold at `RUN_BROADCAST_BYTES`."""
    with _LOCK:
        original = _ORIGINAL_THRESHOLDS.setdefault(
            spark, spark.conf.get(_BROADCAST_THRESHOLD_KEY)
        )
        spark.conf.set(
            _BROADCAST_THRESHOLD_KEY,
            min(_parse_byte_size(original), RUN_BROADCAST_BYTES),
        )
        _ACTIVE_RUN_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_RUN_COUNTS[spark] -= 1
            if not _ACTIVE_RUN_COUNTS[spark]:
                del _ACTIVE_RUN_COUNTS[spark]
                spark.conf.set(
                    _BROADCAST_THRESHOLD_KEY, _ORIGINAL_THRESHOLDS.pop(spark)
                )


def _parse_byte_size(size: str) -> int:
    """Convert a size setting such as '-1', '256k' or '10MB' to bytes."""
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
