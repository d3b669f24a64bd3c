"""Repeating a set-based step until its result stops changing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jobledger.sources.scratch import Scratch


def iterate_to_fixed_point(
    start: DataFrame,
    advance: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    state: str = "xxhash64(*)",
) -> DataFrame:
    """Apply `advance` to `start`, then to each result, until two results in a row agree.

    `state` is a SQL hash of what a row passes on to the next pass, or null if it passes nothing.
    Results are compared by the count and sum of these hashes, taken while they are written, so
    the test costs no job of its own. Writing each result keeps plans short, and a lost executor
    costs one pass at most. There is no limit on passes.
    """
    rows, previous = start, None
    while True:
        written = scratch.write(
            rows, size=f"count({state})", total=f"sum(CAST({state} AS DECIMAL(38, 0)))"
        )
        if written.metrics == previous:
            return written.rows
        rows = advance(written.rows)
        previous = written.metrics
