"""Reports on scraper messages: schema drift, timestamp formats and out-of-order arrival."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from jobledger.functions.times import detect_timestamp_format, epoch_millis
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.operators.ordering import with_global_row_number, with_running_aggregates
from jobledger.schemas import ADDRESS_COLUMNS, ADVERT, VERSION_KEY
from jobledger.sources.messages import ROW_LABELS, applied_messages, decode_cells
from jobledger.sources.scratch import Scratch


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the missing and extra columns of each applied message.

    `can_compare` and `can_enrich` flag whether it has the columns needed for those steps.
    """

    def to_sql_array(names: Iterable[str]) -> str:
        return "array({})".format(", ".join(f"'{name}'" for name in names))

    applied_df = applied_messages(
        messages, row_count=f"bigint(size({ROW_LABELS}))", sent="map_keys(payload)"
    )
    expected_columns = to_sql_array(ADVERT.names)
    return with_columns(
        applied_df,
        missing_columns=f"array_join(sort_array(array_except({expected_columns}, sent)), ',')",
        extra_columns=f"array_join(sort_array(array_except(sent, {expected_columns})), ',')",
        can_compare=f"size(array_except({to_sql_array(['website', *VERSION_KEY])}, sent)) = 0",
        can_enrich=f"size(array_except({to_sql_array(ADDRESS_COLUMNS)}, sent)) = 0",
    ).drop("sent")


def summarize_timestamp_formats(messages: DataFrame) -> DataFrame:
    """Return the row count and time range per website and timestamp format."""
    decoded_df = decode_cells(messages, ["website", "timestamp"])
    timestamps_df = with_columns(
        decoded_df,
        unit=detect_timestamp_format("timestamp"),
        millis=epoch_millis("timestamp"),
    )
    return aggregate_by(
        timestamps_df,
        ["website", "unit"],
        row_count="count(1)",
        min_ms="min(millis)",
        max_ms="max(millis)",
    )


def find_out_of_order_snapshots(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """Find snapshots that arrived after a more recently scraped snapshot of the same website."""
    decoded_df = decode_cells(messages, ["website", "timestamp"]).filter(
        "website IS NOT NULL"
    )
    snapshots_df = aggregate_by(
        with_columns(decoded_df, millis=epoch_millis("timestamp")),
        ["arrival_seq", "website"],
        scraped_ms="max(millis)",
    ).filter("scraped_ms IS NOT NULL")
    ordered_df, row_count = with_global_row_number(
        snapshots_df, ["website", "arrival_seq"], scratch
    )
    running_max_df = with_running_aggregates(
        ordered_df,
        ["website"],
        "position",
        {"newest_before_ms": ("max", "scraped_ms")},
        row_count,
    )
    latest_df = aggregate_by(ordered_df, ["website"], last_seq="max(arrival_seq)")
    return lookup(
        running_max_df.filter("scraped_ms < newest_before_ms"), latest_df, ["website"]
    ).selectExpr(
        "arrival_seq",
        "website",
        "scraped_ms",
        "newest_before_ms",
        "arrival_seq = last_seq AS still_current",
    )
