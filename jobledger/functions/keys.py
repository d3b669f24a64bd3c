"""Compact hashes of wide keys, and deterministic row ids that are stable across retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def stable_id(*expressions: str) -> Column:
    """Hash the SQL expressions to a deterministic id of 32 hex digits (128 bits of SHA-256).

    Values are length-prefixed, so null, '' and different splits of the same text hash differently.
    """
    parts = ", ".join(
        f"string(coalesce(octet_length(string({expr})), -1)), string({expr})"
        for expr in expressions
    )
    return F.expr(f"left(sha2(concat_ws('|', {parts}), 256), 32)")


def fingerprint(*expressions: str) -> Column:
    """Hash a key to 16 bytes to avoid shuffling full advert texts.

    The probability of any collision among a trillion distinct keys is about 1e-15.
    """
    return F.unhex(stable_id(*expressions))
