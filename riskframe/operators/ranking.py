"""Compute ranks and running sums within groups of any size.

A standard window function processes each group in a single task. This module range-partitions the rows
into buckets of similar size, ranks each bucket independently and combines only the bucket totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from riskframe.runtime import ensure_checkpoint_dir

RANGE_BUCKET = "_slice"
_GROUP = "_group"


def global_report_window() -> WindowSpec:
    """Return a single-partition window for reports whose row count is fixed by a schema or feature list."""
    return Window.partitionBy(lit(0))


def with_range_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``RANGE_BUCKET``, a partition ID that increases with ``order``. Sampled boundaries balance the buckets."""
    return df.repartitionByRange(*order).withColumn(RANGE_BUCKET, spark_partition_id())


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum of each measure within each ``keys`` group. ``order`` should have no ties."""
    ensure_checkpoint_dir(df.sparkSession)
    # Checkpoint so that both uses below see the same partition boundaries.
    bucketed_df = with_range_buckets(df, [*keys, *order]).checkpoint()
    bucketed_df = bucketed_df.withColumn(_GROUP, struct(lit(0).alias(_GROUP), *keys))

    offset_window = (
        Window.partitionBy(_GROUP)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each bucket boundary, so there are fewer offsets than shuffle partitions.
    offsets_df = (
        bucketed_df.groupBy(_GROUP, RANGE_BUCKET)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            _GROUP,
            RANGE_BUCKET,
            array(*(F.sum(name).over(offset_window) for name in measures)).alias(
                "_offsets"
            ),
        )
        .where(col("_offsets")[0].isNotNull())
    )
    running_window = (
        Window.partitionBy(_GROUP, RANGE_BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = (
        (
            coalesce(col("_offsets")[i], lit(0)) + F.sum(measure).over(running_window)
        ).alias(name)
        for i, (name, measure) in enumerate(measures.items())
    )
    return bucketed_df.join(
        broadcast(offsets_df), [_GROUP, RANGE_BUCKET], "left"
    ).select(*df.columns, *running_sums)


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each ``keys`` group. ``order`` should have no ties."""
    return with_running_sums(df, order, keys, {output_col: lit(1)}).withColumn(
        output_col, col(output_col).cast("int")
    )
