"""Document collections that the pipeline can read and update in place.

All writes are keyed on `_id` and idempotent, so tasks and runs can be retried safely.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobledger.operators.columns import with_columns
from jobledger.operators.joins import drop_matching, mark_matching
from jobledger.schemas import EXPIRED
from jobledger.sources.files import Folder


class Collection(Protocol):
    """The document store interface required by the pipeline."""

    def fields(self) -> StructType:
        """Infer the schema of the stored documents."""

    def find(self, schema: StructType, where: str = "true") -> DataFrame:
        """Read the documents matching the SQL predicate `where`, using `schema`."""

    def insert(self, documents: DataFrame) -> None:
        """Bulk insert documents. Inserting the same document again is a no-op."""

    def expire(self, ids: DataFrame) -> None:
        """Set `isExpired` on the documents with these `_id`s."""


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection. Requires MongoDB Connector for Spark 10 or later on the classpath.

    The connection is configured by the session's `spark.mongodb.read.connection.uri` and
    `spark.mongodb.write.connection.uri`. The connector pushes down filters and projections to the
    server and performs bulk writes from the executors.
    """

    spark: SparkSession
    database: str
    name: str

    def fields(self) -> StructType:
        return self._read(None).schema

    def find(self, schema: StructType, where: str = "true") -> DataFrame:
        return self._read(schema).filter(where)

    def _read(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            format="mongodb",
            schema=schema,
            database=self.database,
            collection=self.name,
        )

    def insert(self, documents: DataFrame) -> None:
        self._write(documents, operationType="replace", upsertDocument="true")

    def expire(self, ids: DataFrame) -> None:
        updates_df = ids.selectExpr("_id", f"'{EXPIRED}' AS isExpired")
        self._write(updates_df, operationType="update", upsertDocument="false")

    def _write(self, df: DataFrame, **options: str) -> None:
        df.write.save(
            format="mongodb",
            mode="append",
            database=self.database,
            collection=self.name,
            **options,
        )


@dataclass(frozen=True)
class JsonLinesCollection:
    """A collection backed by JSON Lines files on shared storage, for use without a database.

    Documents are appended to `documents/` and the IDs of expired documents to `expired/`.
    """

    spark: SparkSession
    folder: str

    def fields(self) -> StructType:
        return self.spark.read.json(
            f"{self.folder}/documents", dropFieldIfAllNull=True
        ).schema

    def find(self, schema: StructType, where: str = "true") -> DataFrame:
        documents_df = self._read("documents", schema)
        if Folder(self.spark, self.folder).has("expired"):
            flagged_df = mark_matching(
                documents_df, self._read("expired", "_id STRING"), ["_id"], "gone"
            )
            documents_df = with_columns(
                flagged_df, isExpired=f"if(gone, '{EXPIRED}', isExpired)"
            ).drop("gone")
        return documents_df.filter(where)

    def insert(self, documents: DataFrame) -> None:
        if Folder(self.spark, self.folder).has("documents"):
            documents = drop_matching(
                documents, self._read("documents", "_id STRING"), ["_id"]
            )
        documents.write.json(
            f"{self.folder}/documents", mode="append", ignoreNullFields=False
        )

    def expire(self, ids: DataFrame) -> None:
        ids.select("_id").write.json(f"{self.folder}/expired", mode="append")

    def _read(self, subfolder: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.json(
            f"{self.folder}/{subfolder}", schema, mode="FAILFAST"
        )
