"""Parse JSON Lines dumps into typed rows and export tables as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.functions.json_text import (
    to_json_line,
    parse_json_object,
    json_type,
    json_value,
)
from jobledger.functions.times import parse_iso_date
from jobledger.operators.columns import with_columns
from jobledger.operators.ordering import with_global_row_number
from jobledger.schemas import ACTIVE, EXPIRED, JOB, TEXT, build_struct
from jobledger.sources.scratch import Scratch

# Older dumps use `scrape_date` instead of `scrapeDate`. The JSON type only matters for `timestamp`.
DOCUMENT_SCHEMA = build_struct(**dict.fromkeys(JOB.names, TEXT), scrape_date=TEXT)


def read_json_lines(spark: SparkSession, folder: str, scratch: Scratch) -> DataFrame:
    """Read each line in a folder's files as `doc`, with `line_id` ordered by file and position."""
    lines_df = spark.read.text(folder).selectExpr(
        "value AS doc",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
    )
    numbered_df, _ = with_global_row_number(
        lines_df, ["file", "block", "line"], scratch, "line_id"
    )
    return numbered_df.select("line_id", "doc")


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each line into a row with a `status` and the columns of the `jobs` schema.

    `status` is 'blank', 'corrupt', 'no_id' or 'ok'. The parsed columns are populated only for 'ok'
    rows, and `doc` is retained only for the others. A malformed field does not invalidate the
    rest of its line.
    """
    parsed_df = with_columns(
        lines, fields=parse_json_object("doc", DOCUMENT_SCHEMA, typed=True)
    )
    column_exprs = {name: json_value(f"fields.{name}") for name in JOB.names}
    is_number = f"{json_type('fields.timestamp')} = 'number'"
    column_exprs["timestamp"] = (
        f"if({is_number}, try_cast(fields.timestamp AS BIGINT), NULL)"
    )
    column_exprs["scrapeDate"] = json_value(
        "coalesce(fields.scrapeDate, fields.scrape_date)"
    )
    return parsed_df.selectExpr(
        "line_id",
        """CASE WHEN coalesce(doc, '') = '' THEN 'blank' WHEN fields IS NULL THEN 'corrupt'
                WHEN fields._id IS NULL THEN 'no_id' ELSE 'ok' END AS status""",
        *(
            f"if(fields._id IS NULL, NULL, {expr}) AS {name}"
            for name, expr in column_exprs.items()
        ),
        "if(fields._id IS NULL, doc, NULL) AS doc",
    )


def get_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Return lines that are corrupt or missing an `_id`, with their raw text and the reason."""
    invalid_df = parsed_df.filter("status IN ('corrupt', 'no_id')")
    return invalid_df.selectExpr("line_id", "status AS reason", "doc")


def cast_legacy_columns(df: DataFrame) -> DataFrame:
    """Cast `scrapeDate` to date and `isExpired` to boolean. Invalid values become null."""
    return with_columns(
        df,
        scrapeDate=parse_iso_date("scrapeDate"),
        isExpired=f"CASE isExpired WHEN '{EXPIRED}' THEN true WHEN '{ACTIVE}' THEN false END",
    )


def export_documents(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row to a new folder, including null fields.

    JSON does not support NaN or infinity, so non-finite match scores are written as null.
    """
    if "matchingResults" in df.columns:
        score_col = "matchingResults.score"
        finite_score = F.expr(
            f"if(abs({score_col}) < double('inf'), {score_col}, NULL)"
        )
        df = with_columns(
            df,
            matchingResults=F.col("matchingResults").withField("score", finite_score),
        )
    df.select(to_json_line("*")).write.text(folder)


def read_documents(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported documents, returning the raw line as `doc` and its fields typed by `schema`."""
    lines_df = spark.read.text(folder).withColumnRenamed("value", "doc")
    parsed_col = F.from_json("doc", schema, {"mode": "FAILFAST"})
    return lines_df.select("doc", parsed_col.alias("members")).select(
        "doc", "members.*"
    )
