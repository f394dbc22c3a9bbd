"""Joins that handle arbitrarily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from riskframe.runtime import target_parallelism, materialize

MAX_BROADCAST_BYTES = 64 * 1024**2
_SALT_BUCKETS = 64
_SALT = "_salt"
_BITMAP_CELLS = 1 << 20


def measure_json_bytes(df: DataFrame) -> int:
    """Return the JSON size of ``df`` in bytes. The optimizer cannot estimate size after a selective filter."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``lookup``, which has few rows per key, onto ``rows``.

    The lookup is materialized and, if small enough, broadcast to avoid shuffling ``rows``.
    Otherwise the join is salted on the ``spread_by`` column to distribute each key across tasks.
    """
    lookup = materialize(lookup, "lookup")
    if measure_json_bytes(lookup) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), "left")
    salted = rows.withColumn(_SALT, pmod(F.hash(spread_by), lit(_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: the optimizer underestimates the exploded lookup and might broadcast it.
    return salted.join(replicated_lookup.hint("merge"), [*keys, _SALT], "left").drop(
        _SALT
    )


def split_by_bitmap_filter(
    rows: DataFrame, build_df: DataFrame, hash_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``build_df`` on the 64-bit ``hash_col``.

    Only a fixed-size bitmap is broadcast, and ``rows`` is not shuffled. The false positive rate rises as the
    bitmap fills up.
    """
    word_index = pmod(shiftright(hash_col, 6), lit(_BITMAP_CELLS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        build_df.groupBy(word_index.alias("_cell")).agg(
            bit_or(bit_mask).alias("_marks")
        ),
        "marks",
    )
    probed = rows.join(broadcast(bitmap), word_index == col("_cell"), "left")
    might_match = coalesce("_marks", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.where(might_match).drop(*bitmap.columns), probed.where(
        ~might_match
    ).drop(*bitmap.columns)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``name=(F.sum | F.min | F.max, value)``.

    Unlike a window, this salts large groups across all tasks by ``spread_by`` and merges only their subtotals.
    ``rows`` is read twice, and its keys must not be null.
    """
    salted = rows.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(target_parallelism(rows.sparkSession)))
    )
    subtotals = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(totals, [*keys, _SALT]).drop(_SALT)
