"""Readers for data deliveries. A delivery is a single file or a directory of part files ordered by name.

Spark's CSV reader cannot parse loan exports: a banner line precedes the header, and headers vary between
files. They are read as text instead, which also allows large files to be split across tasks.
"""

import posixpath
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from riskframe.operators.joins import join_lookup
from riskframe.runtime import materialize, create_local_dataframe
from riskframe.sources.files import glob_paths, resolve_hadoop_path

_SPLIT_KEYS = ["file_name", "part", "split_start"]
_SCHEME_AND_HOST = r"^[^/]*(?://[^/]*)?/"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def _decode_path_segment(segment: Column) -> Column:
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def source_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports percent-encoded."""
    return _decode_path_segment(col("_metadata.file_name"))


def _path_depth(spark: SparkSession, folder: str) -> int:
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).depth()


def delivery_path_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Return the ``file_name`` (delivery) and ``part`` (source file) columns for rows read from ``folder``."""
    segments = split(regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""), "/")
    delivery_name = coalesce(
        _decode_path_segment(get(segments, _path_depth(spark, folder))),
        source_file_name(),
    )
    return [delivery_name.alias("file_name"), source_file_name().alias("part")]


def _read_text(spark: SparkSession, locations: str | list[str]) -> DataFrame:
    return spark.read.text(locations, recursiveFileLookup=True)


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every delivery that Spark lists in ``folder``, including empty ones."""
    depth = _path_depth(spark, folder)
    paths = (
        re.sub(_SCHEME_AND_HOST, "", path).split("/")
        for path in _read_text(spark, folder).inputFiles()
    )
    return create_local_dataframe(
        spark, {(unquote(path[: depth + 1][-1]),) for path in paths}, "file_name string"
    )


def list_hidden_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each delivery that Spark skips because of a leading dot or underscore."""
    names = map(posixpath.basename, glob_paths(spark, posixpath.join(folder, "[._]*")))
    rows = [(name,) for name in names if not _MARKER_FILE_PATTERN.fullmatch(name)]
    return create_local_dataframe(spark, rows, "file_name string")


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first line of each non-empty file as (file_name, part, line_text)."""
    first_splits = _read_text(spark, folder).where("_metadata.file_block_start = 0")
    lines = first_splits.select(
        "_metadata", "value", monotonically_increasing_id().alias("line_id")
    )
    first_lines = lines.groupBy("_metadata").agg(
        min_by("value", "line_id").alias("line_text")
    )
    return first_lines.select(*delivery_path_columns(spark, folder), "line_text")


def read_export_files(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read all exports in ``folder``, or those named in ``only``, as (file_name, line_no, line_text).

    Each input split is read sequentially by one task, so its lines get consecutive IDs. A per-split offset
    converts these to 1-based line numbers within each export without sorting or shuffling the lines.
    """
    selected_paths = only and [
        posixpath.join(folder, _WILDCARD.sub(r"\\\g<0>", name)) for name in only
    ]
    raw_lines = _read_text(spark, selected_paths or folder).select(
        *delivery_path_columns(spark, folder),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
        monotonically_increasing_id().alias("line_id"),
    )
    # Materialize because the generated IDs are only comparable within a single scan.
    lines = materialize(raw_lines, "lines")
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("line_id").alias("first_id"), count("*").alias("n_lines")
    )
    # Order by name length first so that part 9 precedes part 10.
    export_window = Window.partitionBy("file_name").orderBy(
        length("part"), "part", "split_start"
    )
    n_preceding_lines = F.sum("n_lines").over(export_window) - col("n_lines")
    offsets = splits.select(
        *_SPLIT_KEYS, (n_preceding_lines + 1 - col("first_id")).alias("shift")
    )
    return join_lookup(lines, offsets, _SPLIT_KEYS, spread_by="line_id").select(
        "file_name", (col("line_id") + col("shift")).alias("line_no"), "line_text"
    )
