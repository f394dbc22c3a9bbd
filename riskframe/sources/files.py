"""File utilities that use the Hadoop FileSystem API to support any storage Spark can access."""

import posixpath
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    fs, path = resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(content)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a marker file indicating that all writes to ``folder`` are complete."""
    write_bytes(spark, posixpath.join(folder, _FINISHED_MARKER), b"")


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, posixpath.join(folder, _FINISHED_MARKER))


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file, or a directory containing Spark's ``_SUCCESS`` marker."""
    return is_file(spark, location) or exists(
        spark, posixpath.join(location, "_SUCCESS")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subdirectories marked complete by ``mark_finished``."""
    markers = glob_paths(spark, posixpath.join(folder, "*", _FINISHED_MARKER))
    return [posixpath.basename(posixpath.dirname(marker)) for marker in markers]
