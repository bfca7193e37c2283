"""Base classes for streaming jobs, providing checkpointing and an exactly-once micro-batch sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.operators.measured import checkpoint
from termweave.sources.versioned import VersionedFolder

# State grows with the input, so keep it off-heap in RocksDB unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Commits each micro-batch idempotently, using its batch ID as the output version number.

    After a restart, Spark replays the last batch with the same ID. The write is skipped if that version is already
    committed, and any partial write from the earlier attempt is never visible.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, location: str):
        self.stream = stream
        self.location = location
        self.output = VersionedFolder(stream.sparkSession, f"{location}/output")

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes as output version ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result committed so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or by default process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit_once
        )
        with _with_default_conf(self.stream.sparkSession, STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", f"{self.location}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.output.last_number():
            self.commit(batch, batch_id)
        else:
            # Spark only updates its state store when the batch is evaluated, so run it through the noop sink.
            batch.write.format("noop").mode("append").save()


class UpsertJob(StreamJob):
    """A job that upserts by key. Each batch writes only changed rows, and reads return the latest row per key."""

    keys: tuple[str, ...]
    # Once reads have to merge this many versions, the next batch compacts the table into a full snapshot.
    max_versions = 50

    @abstractmethod
    def changed_rows(self, batch: DataFrame) -> DataFrame:
        """Return the updated row for each key affected by this micro-batch."""

    def derived_tables(self, changed: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Return additional tables to commit in the same version as the changed rows."""
        return {}

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.changed_rows(batch)
        output_df = changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
        should_compact = len(self.output.live_versions()) >= self.max_versions
        if should_compact:
            output_df = self._newest(self.output.read("rows").unionByName(output_df))
        self.output.write(
            {"rows": output_df} | self.derived_tables(changed, batch_id),
            full=should_compact,
            number=batch_id,
        )

    def stored(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest stored row per key, optionally filtered to the keys in ``keys_df``."""
        version_paths = self.output.locations("rows")
        df = self.output.spark.read.parquet(*version_paths)
        if keys_df is not None:
            df = df.join(keys_df, list(self.keys), "left_semi")
        return (self._newest(df) if len(version_paths) > 1 else df).drop("batch_id")

    def add_to_stored(self, increments: DataFrame) -> DataFrame:
        """Add ``increments`` to the stored totals and return the updated rows for those keys."""
        if self.output.is_empty():
            return increments
        increments = checkpoint(increments)
        sum_exprs = [
            F.sum(name).alias(name) for name in increments.drop(*self.keys).columns
        ]
        return (
            increments.unionByName(self.stored(increments))
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_exprs = [
            F.max_by(name, "batch_id").alias(name)
            for name in df.drop(*self.keys).columns
        ]
        return df.groupBy(*self.keys).agg(*latest_exprs)


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that a query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
