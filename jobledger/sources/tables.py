"""Batch and streaming readers for input tables with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobledger.operators.adverts import FINGERPRINT_KEYS
from jobledger.operators.columns import (
    SchemaError,
    conform_to_schema,
    with_columns,
    require_columns,
    require_types,
)
from jobledger.schemas import (
    ADDRESS_COLUMNS,
    ADVERT,
    DATE,
    JOBS,
    LINEAGE,
    LONG,
    POSTEDJOBS,
    TABLES,
    TEXT,
    TIME,
    VERSION_KEY,
    build_struct,
)
from jobledger.sources.files import Folder

SNAPSHOT = build_struct(ADVERT, row_id=LONG, row_label=TEXT)
SNAPSHOT_KEY_COLUMNS = ("website", *VERSION_KEY)
STORED_KEY_COLUMNS = ("_id", "isExpired", "issuer", *SNAPSHOT_KEY_COLUMNS)

# Columns that write jobs require in every file. Unlisted tables require all declared columns.
_REQUIRED_COLUMNS = {
    JOBS: (*STORED_KEY_COLUMNS, *ADDRESS_COLUMNS),
    POSTEDJOBS: STORED_KEY_COLUMNS,
    "scrape_snapshot": ("row_id", *SNAPSHOT_KEY_COLUMNS),
    "daily_crawls": ("row_id", "crawl_date", *SNAPSHOT_KEY_COLUMNS),
    "later_crawls": ("row_id", "crawl_date", *SNAPSHOT_KEY_COLUMNS),
}

# For each type, a SQL literal greater than any real value that marks a column missing from a file.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\U0010ffff absent'",
    LONG: f"{2**63 - 1}L",
    DATE: "DATE '9999-12-30'",
    TIME: "TIMESTAMP '9999-12-30 00:00:00Z'",
}
# Field metadata key for the default value that Spark reads when a file lacks the column.
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of table `name` in a data folder. It may be a file or a directory."""
    return f"{folder.rstrip('/')}/{name}.{file_format}"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    condition: Column | str | None = None,
    columns: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Read a known table by name, pushing the filter and column selection down to the file scan.

    An unreadable table raises an error rather than returning an empty result. Columns missing from
    a file are read as null, so write jobs use `read_validated_table`.
    """
    path = table_path(folder, name, file_format)
    df = spark.read.load(path, file_format, TABLES[name], mode="FAILFAST")
    if condition is not None:
        df = df.filter(condition)
    return df.select(*columns) if columns else df


def validate_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Validate a snapshot and conform it to the declared schema, keeping extra columns.

    `row_id`, together with `row_label` if present, must be unique. A missing key column is an
    error: read as null, it would expire and re-insert every advert of the snapshot's sites.
    """
    require_columns(snapshot_df, ["row_id", *SNAPSHOT_KEY_COLUMNS], "the snapshot")
    return conform_to_schema(
        snapshot_df.drop(*FINGERPRINT_KEYS, *LINEAGE.names), SNAPSHOT, "the snapshot"
    )


def read_validated_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Sequence[str],
    source_name: str,
    **options: str,
) -> DataFrame:
    """Read Parquet files and validate them against `schema`, keeping extra columns.

    Fails if a type differs from `schema`, or if any file lacks a `required` column, or a `row_id`
    that other files have. Spark would read the column as null, and a run would expire live adverts.
    To distinguish missing columns from nulls, a probe scan uses sentinel defaults. Parquet
    statistics exclude the sentinel wherever the column exists, so valid files cost little more than
    a footer read.
    """
    df = spark.read.load(list(paths), "parquet", mergeSchema=True, **options)
    require_columns(df, dict.fromkeys(required), source_name)
    require_types(df.schema, schema, source_name)
    if len(df.inputFiles()) > 1:
        checked_columns = [name for name in df.columns if name in (*required, "row_id")]
        fields = [field for field in schema if field.name in checked_columns]
        probe_schema = StructType()
        for field in fields:
            probe_schema.add(
                field.name,
                field.dataType,
                True,
                {_DEFAULT_METADATA_KEY: _MISSING_COLUMN_SENTINELS[field.dataType]},
            )
        predicates = [
            f"{field.name} = {_MISSING_COLUMN_SENTINELS[field.dataType]}"
            for field in fields
        ]
        probe_df = spark.read.load(list(paths), "parquet", probe_schema, **options)
        violations_df = probe_df.filter(" OR ".join(predicates)).selectExpr(
            "_metadata.file_path", *predicates
        )
        if violation := violations_df.orderBy("file_path").first():
            missing_columns = ", ".join(
                field.name
                for field, is_missing in zip(fields, violation[1:])
                if is_missing
            )
            raise SchemaError(
                f"{source_name} lacks required columns in {violation.file_path}: {missing_columns}"
            )
    return df


def read_snapshot(spark: SparkSession, *paths: str, **options: str) -> DataFrame:
    """Read Parquet snapshot files, validating each against the declared schema.

    If the files have no `row_id`, each row is identified by its file path and row index.
    """
    df = read_validated_parquet(
        spark, paths, SNAPSHOT, SNAPSHOT_KEY_COLUMNS, "the snapshot", **options
    )
    if "row_id" not in df.columns:
        df = with_columns(
            df, row_id="_metadata.row_index", row_label="_metadata.file_path"
        )
    return validate_snapshot(df)


def read_validated_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a known table with `read_validated_parquet`, adding missing optional columns as null."""
    required = _REQUIRED_COLUMNS.get(name, TABLES[name].names)
    return conform_to_schema(
        read_validated_parquet(spark, [path], TABLES[name], required, name),
        TABLES[name],
        name,
    )


def stream_messages(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read messages as a stream of `arrival_seq`, `received_at` and `body`.

    'parquet' and 'json' watch a directory of files with those three fields. A malformed JSON line
    is passed on as the `body`, so it is rejected with its raw text. Any other Spark source must
    have those columns or, like a single-partition topic, `offset`, `timestamp` and `value`.
    """
    schema = TABLES["bus_messages"]
    reader = spark.readStream.options(**options)
    if source_format == "json":
        json_df = reader.load(path, "json", build_struct(schema, _corrupt_record=TEXT))
        return with_columns(json_df, body="coalesce(_corrupt_record, body)").drop(
            "_corrupt_record"
        )
    df = reader.load(
        path, source_format, schema if source_format == "parquet" else None
    )
    if "offset" in df.columns:
        df = with_columns(
            df, arrival_seq="offset", received_at="timestamp", body="string(value)"
        )
    require_columns(df, schema.names, f"the {source_format} source")
    return df.select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that appear at `path`, oldest first. The path may also be a single file."""
    if Folder(spark, path).is_file():
        # The file source rejects a plain path to a file, but accepts a glob that matches one.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, file_format, schema, **options)
