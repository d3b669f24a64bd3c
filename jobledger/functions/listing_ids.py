"""Parse and normalise `listingId`, which holds a single id, a list of candidates, or no match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Represents a null listing id in rows published before this library existed.
LEGACY_NULL = "None"


def is_id_list(col_name: str) -> Column:
    """Check whether the column is formatted as a list, either JSON or single-quoted."""
    return F.expr(f"startswith({col_name}, '[') AND endswith({col_name}, ']')")


def normalize_listing_id(col_name: str) -> Column:
    """Convert a legacy value to the current format: '' for null and compact JSON for a list."""
    return F.when(is_id_list(col_name), F.translate(col_name, "' ", '"')).otherwise(
        F.expr(f"coalesce(nullif({col_name}, '{LEGACY_NULL}'), '')")
    )


def parse_listing_ids(col_name: str) -> Column:
    """Parse any supported format into an array of distinct ids, empty if there is no match."""
    items = F.split(F.translate(col_name, "[]'\" ", ""), ",")
    ids = F.when(is_id_list(col_name), items).otherwise(
        F.array(normalize_listing_id(col_name))
    )
    return F.array_remove(F.array_distinct(ids), "")
