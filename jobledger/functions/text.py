"""Clean, normalise and sort scraped text."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# Characters trimmed from both ends of a value: whitespace and the four information separators.
STRIP_CHARS = WHITESPACE + "\x1c\x1d\x1e\x1f"


def stripped(text: Column | str) -> Column:
    """Trim `STRIP_CHARS` from both ends and map null to ''. Spark's `trim` removes only spaces."""
    return F.coalesce(F.btrim(text, F.lit(STRIP_CHARS)), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _nfc_lower(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC").str.lower()


def spelling_key(text: Column | str) -> Column:
    """Normalise `text` to lowercase Unicode NFC, then collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so that step uses a pandas UDF.
    """
    normalized = F.pandas_udf(_nfc_lower, "string")(text)
    return F.trim(F.regexp_replace(normalized, f"[{WHITESPACE}]+", " "))


def descending_sort_key(col_name: str) -> Column:
    """Build a string key whose ascending order is the column's descending order, nulls last.

    Structs compare all fields in the same direction. This key lets one `min(struct(...))` mix sort
    directions, so the top row can be selected with partial aggregation before the shuffle.
    Each hex digit is inverted, and the trailing 'G' sorts a prefix after strings that extend it.
    """
    inverted_hex = f"translate(hex({col_name}), '0123456789ABCDEF', 'FEDCBA9876543210')"
    return F.expr(f"coalesce({inverted_hex} || 'G', 'H')")
