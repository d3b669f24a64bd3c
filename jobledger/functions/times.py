"""Parse scraped dates and timestamps independently of the session time zone.

Every function takes a column name or SQL expression and returns null for unparseable input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"
_NUMBER_PATTERN = r"-?\d+(\.\d+)?([eE][+-]?\d{1,3})?"

# Exclusive upper bounds on magnitude, used to infer the epoch unit. Larger values are nanoseconds.
_SECONDS_BELOW = 10**10
_MILLIS_BELOW = 10**13
_MICROS_BELOW = 10**16


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^{pattern}\z'"


def _as_decimal(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(38, 12))"


def _by_epoch_unit(
    expr: str, seconds: str, millis: str, micros: str, nanos: str
) -> str:
    magnitude = f"abs({_as_decimal(expr)})"
    return f"""CASE WHEN {magnitude} < {_SECONDS_BELOW} THEN {seconds}
                    WHEN {magnitude} < {_MILLIS_BELOW} THEN {millis}
                    WHEN {magnitude} < {_MICROS_BELOW} THEN {micros}
                    ELSE {nanos} END"""


def parse_iso_date(expr: str) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(expr, _DATE_PATTERN)} THEN try_cast({expr} AS DATE) END"
    )


def parse_posted_date(expr: str) -> Column:
    """Parse a site's posting date, which must start with YYYY-MM-DD or be exactly DD/MM/YYYY."""
    iso_formatted = (
        rf"regexp_replace({expr}, r'^(\d\d)/(\d\d)/(\d{{4}})\z', '$3-$2-$1')"
    )
    return parse_iso_date(f"left({iso_formatted}, 10)")


def epoch_millis(expr: str) -> Column:
    """Convert an epoch value in any unit or an ISO 8601 string to epoch milliseconds, rounded down.

    Uses decimal arithmetic because a double cannot represent nanosecond timestamps exactly.
    """
    number = _as_decimal(expr)
    numeric_millis = _by_epoch_unit(
        expr,
        seconds=f"floor(try_cast({number} AS DECIMAL(23, 12)) * 1000)",
        millis=f"floor({number})",
        micros=f"floor(floor({number}) * 0.001)",
        nanos=f"floor(floor({number}) * 0.000001)",
    )
    iso_with_offset = f"""CASE WHEN {_full_match_sql(expr, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN)} THEN {expr}
                           WHEN {_full_match_sql(expr, _DATE_PATTERN + _TIME_PATTERN)} THEN {expr} || 'Z'
                           WHEN {_full_match_sql(expr, _DATE_PATTERN)} THEN {expr} || 'T00:00:00Z' END"""
    return F.expr(
        f"""CASE WHEN {_full_match_sql(expr, _NUMBER_PATTERN)} THEN try_cast({numeric_millis} AS BIGINT)
                 ELSE unix_millis(try_cast({iso_with_offset} AS TIMESTAMP_LTZ)) END"""
    )


def detect_timestamp_format(expr: str) -> Column:
    """Return the format that `epoch_millis` detects: s, ms, us, ns, iso, missing or unreadable."""
    unit = _by_epoch_unit(expr, "'s'", "'ms'", "'us'", "'ns'")
    return (
        F.when(F.expr(f"{expr} IS NULL"), "missing")
        .when(epoch_millis(expr).isNull(), "unreadable")
        .otherwise(
            F.expr(f"if({_full_match_sql(expr, _NUMBER_PATTERN)}, {unit}, 'iso')")
        )
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")
