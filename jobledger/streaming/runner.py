"""Exactly-once streaming writes to a `TableStore`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobledger.sources.store import TableStore

Store = TypeVar("Store", bound=TableStore)


@dataclass(frozen=True)
class StreamJob:
    """Table location, checkpoint location and trigger for a streaming job.

    With an `interval` such as '1 minute', the job runs until stopped. Without one, it processes
    all available data and terminates.
    """

    location: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` for each micro-batch. The last batch is replayed after a failure."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def commit_batches(
        self,
        stream: DataFrame,
        write_batch: Callable[[Store, DataFrame], object],
        store_type: type[Store] = TableStore,
    ) -> StreamingQuery:
        """Write each micro-batch to the store with `write_batch` and commit it with its batch ID.

        A batch committed just before a failure is recognised by its ID and skipped on replay.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = store_type(spark, self.location)
            last_batch_ids = store.properties.setdefault("last_batch", {})
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if batch_id > last_batch_ids.get(query_id, -1):
                write_batch(store, batch_df)
                last_batch_ids[query_id] = batch_id
                store.commit()

        return self.start(stream, process_batch)

    def upsert_changes(
        self, agg_df: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Sync `table` with a streaming aggregate, upserting only the keys each batch changes.

        Spark's state store holds the running totals, so replaying a batch is idempotent.
        """
        spark = agg_df.sparkSession

        def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
            store = TableStore(spark, self.location)
            store.upsert(table, updates_df, keys)
            store.commit()

        return self.start(agg_df, process_batch, "update")
