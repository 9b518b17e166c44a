"""Shared streaming utilities: file sources, checkpointing and exactly-once batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from carehouse.session import temporary_settings
from carehouse.sources.schemas import INPUT_TABLES, to_ddl
from carehouse.sources.scratch import scratch_scope
from carehouse.sources.warehouse import Warehouse

# Split a large backlog into several batches, so completed batches stay committed if a later one fails.
FILES_PER_BATCH = 10_000

# State never expires, so it must be stored on disk, and each batch should access only the keys it updates.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A streaming query copies the session config at startup, so queries must start one at a time.
_STARTING = Lock()


def read_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, with the schema of the named input table."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(INPUT_TABLES[table]))
        .parquet(folder)
    )


def read_delivered_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the CSV files at `<folder>/<feed>/<name>` as one delivery row per file, identified by path.

    Spark skips zero-byte files, so they never appear in the stream.
    """
    return (
        _file_stream_reader(spark, files_per_batch)
        .text(folder, wholetext=True)
        .select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("feed"),
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.col("value").alias("csv_text"),
        )
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Publishing a table with its `receipt` metadata marks the batch as committed to that table."""

    stream: str
    number: int
    rows: DataFrame
    warehouse: Warehouse

    @property
    def receipt(self) -> dict[str, int]:
        return {f"{self.stream}_batch": self.number}

    def is_in(self, table: str) -> bool:
        """Return whether this batch is already committed to the table, e.g. by an attempt that later failed."""
        metadata = self.warehouse.notes(table)
        return all(
            metadata.get(key, -1) >= batch_id for key, batch_id in self.receipt.items()
        )

    def add_to(
        self,
        table: str,
        increments: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Idempotently merge increments into a small table of running totals."""
        if self.is_in(table):
            # Force evaluation: Spark commits streaming state only for batches that are computed.
            increments.write.format("noop").mode("append").save()
            return
        if self.warehouse.exists(table):
            increments = increments.unionByName(
                self.warehouse.read(table), allowMissingColumns=True
            )
        self.warehouse.replace(table, combine(increments), **self.receipt)


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[MicroBatch], None],
    state_partitions: int | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of data that arrived or changed since the previous run.

    The checkpoint is stored under the warehouse root so that it has the same lifetime as the tables. The
    first run permanently fixes `state_partitions`, which defaults to the session's shuffle partition count.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(MicroBatch(stream_name, batch_id, batch_df, warehouse))

    spark = stream.sparkSession
    settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .foreachBatch(run_batch)
    )
    with _STARTING, temporary_settings(spark, settings):
        query = writer.start()
    query.awaitTermination()


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp used by `is_new_in_batch`. Spark checkpoints it, so a replay gets the same value."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def is_new_in_batch() -> Column:
    """Return a streaming aggregate that is true only in the batch where a key first appears.

    This deduplicates like `dropDuplicates`, but partially aggregates each key before the shuffle, so a
    heavily duplicated record does not skew a single task.
    """
    return F.min("_batch_time") == F.max("_batch_time")


def deduplicate_stream_keys(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. The query must run in update mode."""
    flagged_keys = (
        with_batch_time(stream).groupBy(*keys).agg(is_new_in_batch().alias("is_first"))
    )
    return flagged_keys.filter("is_first").select(*keys)


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a reader that accepts late files. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
