"""Session utilities for multi-step jobs: shared scratch space, caching and concurrency."""

import io
import posixpath
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.files import resolve_hadoop_path, write_bytes

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_session_lock = threading.RLock()
_shipped_app_ids: set[str] = set()
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="riskframe-", ignore_cleanup_errors=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder. On a cluster
    such a folder would be invisible to the other machines.
    """
    sc = spark.sparkContext
    with _session_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _local_temp_dir().name)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return posixpath.join(ensure_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing ``temporary_tables`` block, if any."""
    folder = scratch_folder(spark, purpose)
    if (folders := _temporary_folders.get()) is not None:
        folders.append(folder)
    return folder


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet on shared storage, so it is computed once and survives executor loss."""
    return _write_and_reload(frame, temporary_folder(frame.sparkSession, purpose))


def materialize_bucketed(frame: DataFrame, purpose: str, key: str) -> DataFrame:
    """Materialize ``frame`` bucketed by ``key``, so later joins and aggregations on that key do not shuffle it.

    Spark stores bucketing metadata in the catalog, so the table is temporarily registered there.
    """
    spark = frame.sparkSession
    table_name = f"riskframe_{uuid.uuid4().hex}"
    n_buckets = min(
        target_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = frame.write.format("parquet").bucketBy(n_buckets, key)
    try:
        writer.saveAsTable(
            table_name, path=temporary_folder(spark, purpose), compression="zstd"
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    folder = temporary_folder(spark, purpose)
    with temporary_tables(spark):
        return _write_and_reload(build_fn(), folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables materialized inside the block and delete them on exit.

    DataFrames built inside the block may depend on those tables, so do not use them after it exits.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            fs, path = resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions run inside the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, unless it was loaded from an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _session_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, for rows that are small but expensive to process."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_once: int | None = None,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted state or configuration to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
