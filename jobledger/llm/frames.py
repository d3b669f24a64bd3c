"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.functions.keys import quoted
from jobledger.sources.files import WriteResult
from jobledger.sources.scratch import Scratch

# Broadcast threshold, measured in 8-byte values (32 MB).
MAX_BROADCAST_VALUES = 4_000_000

# Spark settings applied while a step is written. They do not affect results.
_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is in the shared directory.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 8 MB, unless the session already sets it.

    Several copies of each batch are held off-heap during transfer to Python. The setting is not
    restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


class StepMaterializer(Scratch):
    """Materializes an operator's steps to a scratch directory and cleans up their shuffle files."""

    def write(self, rows: DataFrame, **metrics: str) -> WriteResult:
        limit_arrow_batch_size(self.spark)
        conf = self.spark.conf
        original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
        try:
            for key, value in _STEP_SETTINGS.items():
                conf.set(key, value)
            return super().write(rows, **metrics)
        finally:
            for key, value in original_settings.items():
                conf.set(key, value)

    def keep_for_join(self, rows: DataFrame, nested: str = "0") -> DataFrame:
        """Materialize a numeric table before joining it to the document texts.

        If its measured size is small enough, the table is broadcast to avoid shuffling the texts.
        Otherwise the join shuffles. `nested` is a SQL expression for the number of array elements
        per row.
        """
        written = self.write(
            rows, size=f"coalesce(sum({nested} + {len(rows.columns) + 2}L), 0)"
        )
        can_broadcast = written.metrics["size"] <= MAX_BROADCAST_VALUES
        return F.broadcast(written.rows) if can_broadcast else written.rows


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return the row with the smallest `order_col` (nulls last) for each non-null `id_col`.

    Ties are broken by the remaining columns. Uniqueness is checked first using only the id column,
    so full rows are not shuffled if the ids are already unique.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    max_rows_per_id = (
        rows.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    if max_rows_per_id is None or max_rows_per_id == 1:
        return rows
    row = F.col("row")
    window = Window.partitionBy(row[id_col]).orderBy(
        row[order_col].asc_nulls_last(), F.to_json(row)
    )
    ranked = pack_rows(rows).withColumn("rank", F.row_number().over(window))
    return unpack_rows(ranked.filter("rank = 1"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions, and select `columns` alongside."""
    return rows.select(F.struct(*map(quoted, rows.columns)).alias("row"), *columns)


def unpack_rows(rows: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Reverse `pack_rows`. A non-null `new_text` replaces `text` and updates `n_chars` if present."""
    row_schema = rows.schema["row"].dataType
    columns = {name: F.col("row")[name] for name in row_schema.names}
    if new_text is not None:
        rows = rows.select("row", new_text.alias("new_text"))
        columns["text"] = F.coalesce("new_text", columns["text"])
        if "n_chars" in columns:
            length = F.length("new_text").cast(row_schema["n_chars"].dataType)
            columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def finite_vector(column: str) -> Column:
    """Cast `column` to `array<double>`, or return null if any element is null, infinite or NaN."""
    vector = F.col(column).cast("array<double>")
    return F.when(F.forall(vector, lambda value: F.abs(value) < float("inf")), vector)
