"""Run streaming queries with idempotent table writes, so micro-batches can be replayed safely."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import temporary_tables
from riskframe.sources.tables import write_table

# Deduplication state holds every ID and outgrows the executor heap, so store it on disk with RocksDB.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available data and stops; with an ``interval`` such as "1 minute" it
    keeps running. Deduplication state never expires, so duplicates are detected however late they arrive.
    """

    interval: str | None = None
    files_per_batch: int | None = None


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: StreamConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint under ``output``.

    Temporary tables created by ``process_batch`` are deleted after each micro-batch.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_with_cleanup)
    )
    with _session_defaults(stream.sparkSession, _LARGE_STATE_CONFIG):
        query = writer.option("checkpointLocation", join(output, "checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Append a micro-batch and return the written rows. A replay overwrites the same folder, so this is idempotent."""
    return write_table(rows, join(table, f"batch-{batch_id:010d}"))
