"""Helpers for running streaming queries with checkpoints stored alongside their output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.operators.keyed import first_row_per_key
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import scratch_scope

# State never expires, so use RocksDB to store it on executor disk instead of the JVM heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A merge-on-read table with one current row per key, maintained by streaming upserts.

    Each micro-batch appends only new and updated rows, versioned by `batch_id`. Every
    `compact_every` batches, the table is compacted to drop superseded versions.
    """

    name: str
    keys: Sequence[str]
    compact_every: int = 256

    def read(self, books: Books) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(books[self.name]).drop("batch_id")

    def change(self, books: Books, batch_df: DataFrame, batch_id: int) -> ChangeSet:
        """Build the change set that upserts a micro-batch, compacting the table when due."""
        versioned_df = batch_df.withColumn("batch_id", lit(batch_id))
        if (batch_id + 1) % self.compact_every:
            return ChangeSet(append={self.name: versioned_df})
        return ChangeSet(
            replace={
                self.name: self._latest(books[self.name].unionByName(versioned_df))
            }
        )

    def compact(self, books: Books) -> None:
        """Compact to one row per key for direct file readers. The stream must be stopped first."""
        books.commit({self.name: self._latest(books[self.name])})

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        with_age_df = versioned_df.withColumn("age", -col("batch_id"))
        return first_row_per_key(with_age_df, self.keys, ["age"]).drop("age")


def start(
    writer: DataStreamWriter, books: Books, name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query `name`, or resume it from its checkpoint.

    `interval` sets a processing-time trigger, such as "1 minute". Without it, the query processes
    all available data and stops. Existing state store settings in the session take precedence.
    """
    writer = writer.option("checkpointLocation", f"{books.state_dir}/streams/{name}")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = books.spark.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def commit_batches(
    stream_df: DataFrame,
    books: Books,
    name: str,
    build_changes: Callable[[DataFrame, int], ChangeSet],
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that commits each micro-batch's change set exactly once.

    The batch ID is stored with the commit. If the query stops between the commit and the checkpoint,
    Spark replays the batch, which is then written to the noop sink only to update the state store.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= books.last_batch(name):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(books.spark):
            books.commit(*build_changes(batch_df, batch_id), batches={name: batch_id})

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        books,
        name,
        interval,
    )
