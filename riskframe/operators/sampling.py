"""Exact-size sampling, splitting and class balancing, independent of row order and partitioning.

Each row is assigned a *draw*: a seeded hash used as a pseudorandom number. Sampling k rows from a stratum
selects its k lowest draws. The k-th draw is located from counts per hash prefix, so no stratum needs
a full sort, and the selection itself is a simple filter.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from riskframe.functions.columns import (
    column,
    with_columns_no_pushdown,
    first_match,
    lookup,
)
from riskframe.loans import LABEL, SPLIT, TEST, TRAIN
from riskframe.operators.joins import split_by_bitmap_filter
from riskframe.runtime import collect_at_most, target_parallelism, materialize

DEFAULT_SEED = 42
DRAW = "_draw"
COPY_NO = "copy_no"

# Strata are statuses or classes. Their cardinality must not grow with data volume.
MAX_STRATA = 100

_PREFIX_BITS = 10
_MAX_SORT_ROWS = 1_000_000
_COPIES_PER_BLOCK = 10_000

StratumSizes = Mapping[Hashable, int]


def repeat_rows(
    df: DataFrame, n_copies: Column, most: int, block: int = _COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``n_copies`` times (between 1 and ``most``) and number the copies in ``COPY_NO``.

    Rows with more than ``block`` copies are expanded in blocks, distributed across tasks.
    """
    total, start = col("_times"), col("_start")
    blocks_df = df.withColumns(
        {"_times": n_copies.cast("bigint"), "_start": lit(1).cast("bigint")}
    )
    if most > block:
        repartitioned_df = (
            blocks_df.where(total > block)
            .withColumn("_start", explode(sequence(start, total, lit(block))))
            .repartition(target_parallelism(df.sparkSession), "_times", "_start")
        )
        blocks_df = blocks_df.where(total <= block).union(repartitioned_df)
    copy_numbers = sequence(start, least(total, start + (block - 1)))
    return blocks_df.withColumn(COPY_NO, explode(copy_numbers)).drop("_times", "_start")


def seeded_hash(column_names: Sequence[str], seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of the given columns. Each ``salt`` gives an independent hash."""
    values = [column(name) for name in column_names]
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 5) from (5, null).
    return xxhash64(
        lit(f"{salt}/{seed}"), *values, *(isnull(value) for value in values)
    )


class RandomizedRows(NamedTuple):
    """Full rows with a ``DRAW`` column, plus a cheap-to-scan DataFrame of only the draws and strata."""

    rows: DataFrame
    draws: DataFrame


def draw(
    df: DataFrame, seed: int, salt: str, strata: Sequence[str] = ()
) -> RandomizedRows:
    """Assign a draw to each row without requiring a unique key. Duplicate rows get independent draws.

    Duplicates are counted by fingerprint and flagged in a fixed-size bitmap filter. Only rows matching the
    filter are shuffled in full, to number their copies. False positives do not affect the result.
    """
    fingerprint = seeded_hash(df.columns, seed, salt)
    group_keys = [
        fingerprint.alias(DRAW),
        F.hash(*map(column, df.columns)).alias("_check"),
        *map(column, strata),
    ]
    counts_df = materialize(
        df.groupBy(*group_keys).agg(count("*").alias("_copies")).drop("_check"), "draws"
    )
    max_copies = counts_df.agg(F.max("_copies")).first()[0] or 1

    def expand_copies(grouped_df: DataFrame) -> DataFrame:
        copies_df = repeat_rows(grouped_df, col("_copies"), max_copies)
        return copies_df.withColumn(DRAW, xxhash64(DRAW, COPY_NO)).drop(
            "_copies", COPY_NO
        )

    candidates_df, unique_df = split_by_bitmap_filter(
        with_columns_no_pushdown(df, {DRAW: fingerprint}),
        counts_df.where("_copies > 1"),
        col(DRAW),
    )
    duplicates_df = candidates_df.groupBy(*map(column, candidates_df.columns)).agg(
        count("*").alias("_copies")
    )
    unique_draws_df = unique_df.withColumn(DRAW, xxhash64(DRAW, lit(1).cast("bigint")))
    return RandomizedRows(
        unique_draws_df.union(expand_copies(materialize(duplicates_df, "repeats"))),
        expand_copies(counts_df),
    )


def with_draws(df: DataFrame, seed: int, salt: str) -> DataFrame:
    """Add the ``DRAW`` column. See ``draw`` for details."""
    return draw(df, seed, salt).rows


@dataclass(frozen=True)
class StratifiedSelection:
    """The row count and quota of each stratum, and a predicate that selects exactly those quotas."""

    sizes: StratumSizes
    quotas: StratumSizes
    chosen: Column


class _DrawBucket(NamedTuple):
    """A bucket of ``n_rows`` draws from one stratum, ranging from ``low`` to ``high``."""

    low: int
    high: int
    n_rows: int


def select_stratified(
    randomized_df: DataFrame,
    stratum: Column,
    allocate: Callable[[StratumSizes], StratumSizes],
    max_sort_rows: int = _MAX_SORT_ROWS,
) -> StratifiedSelection:
    """Select the lowest draws in each stratum. ``allocate`` maps stratum sizes to quotas."""
    draws_df = randomized_df.select(stratum.alias("stratum"), DRAW)
    prefix_bits = _PREFIX_BITS
    histograms = _count_prefixes(draws_df, prefix_bits)
    sizes = {
        name: sum(bucket.n_rows for bucket in buckets)
        for name, buckets in histograms.items()
    }
    quotas = allocate(sizes)

    cutoffs = {
        name: _find_bucket_at_rank(histograms[name], quotas[name])
        for name in sizes
        if quotas.get(name)
    }
    while prefix_bits < 64 and (
        oversized := {n: b for n, (b, _) in cutoffs.items() if b.n_rows > max_sort_rows}
    ):
        prefix_bits = min(prefix_bits + _PREFIX_BITS, 64)
        sub_buckets = _count_prefixes(
            _filter_to_buckets(draws_df, oversized), prefix_bits
        )
        cutoffs |= {
            name: _find_bucket_at_rank(sub_buckets[name], cutoffs[name][1])
            for name in oversized
        }

    cutoff_draws = _find_cutoff_draws(draws_df, cutoffs)
    threshold = first_match(
        (stratum.eqNullSafe(name), cutoff) for name, cutoff in cutoff_draws.items()
    )
    # This predicate does not depend on the stratum, so it can be pushed down below the stratum computation.
    prefilter = col(DRAW) <= max(cutoff_draws.values(), default=0)
    return StratifiedSelection(
        sizes, quotas, prefilter & coalesce(col(DRAW) <= threshold, lit(False))
    )


def _count_prefixes(
    draws_df: DataFrame, prefix_bits: int
) -> dict[Hashable, list[_DrawBucket]]:
    counts_df = draws_df.groupBy("stratum", shiftright(DRAW, 64 - prefix_bits)).agg(
        F.min(DRAW), F.max(DRAW), count("*")
    )
    histograms: dict[Hashable, list[_DrawBucket]] = {}
    for name, _, *bucket_fields in collect_at_most(
        counts_df, MAX_STRATA << _PREFIX_BITS, "stratum cells"
    ):
        histograms.setdefault(name, []).append(_DrawBucket(*bucket_fields))
    return histograms


def _find_bucket_at_rank(
    cells: list[_DrawBucket], rank: int
) -> tuple[_DrawBucket, int]:
    """Return the bucket containing the draw at the 1-based ``rank``, and that draw's rank within the bucket."""
    for bucket in sorted(cells):
        if rank <= bucket.n_rows:
            return bucket, rank
        rank -= bucket.n_rows
    raise ValueError("A quota is larger than its stratum")


def _filter_to_buckets(
    draws_df: DataFrame, cells: Mapping[Hashable, _DrawBucket]
) -> DataFrame:
    cases = (
        (col("stratum").eqNullSafe(name), col(DRAW).between(bucket.low, bucket.high))
        for name, bucket in cells.items()
    )
    return draws_df.where(first_match(cases, otherwise=False))


def _find_cutoff_draws(
    draws_df: DataFrame, cutoffs: Mapping[Hashable, tuple[_DrawBucket, int]]
) -> dict[Hashable, int]:
    cutoff_draws = {
        name: bucket.high
        for name, (bucket, rank) in cutoffs.items()
        if rank == bucket.n_rows
    }
    unresolved = {
        name: bucket
        for name, (bucket, _) in cutoffs.items()
        if name not in cutoff_draws
    }
    if unresolved:
        row_num = row_number().over(Window.partitionBy("stratum").orderBy(DRAW))
        rank = first_match(
            (col("stratum").eqNullSafe(name), cutoffs[name][1]) for name in unresolved
        )
        cutoff_df = (
            _filter_to_buckets(draws_df, unresolved)
            .withColumn("place", row_num)
            .where(col("place") == rank)
        )
        cutoff_draws |= {row.stratum: row[DRAW] for row in cutoff_df.collect()}
    return cutoff_draws


def _to_fraction(value: float) -> Fraction:
    return Fraction(str(value))


def fraction_quotas(
    sizes: StratumSizes, fraction: float | Fraction
) -> dict[Hashable, int]:
    """Allocate the same fraction of every stratum, rounding half to even."""
    return {name: round(size * _to_fraction(fraction)) for name, size in sizes.items()}


def allocate_proportional_quotas(
    sizes: StratumSizes, sample_size: int
) -> dict[Hashable, int]:
    """Allocate proportional quotas that sum to at most ``sample_size``. A rounding shortfall is not filled.

    If the rounded total is too large, the quotas that were rounded up the most are each reduced by one.
    """
    total = sum(sizes.values())
    if total <= sample_size:
        return dict(sizes)
    fraction = Fraction(sample_size, total)
    quotas = fraction_quotas(sizes, fraction)
    by_rounding_error = sorted(
        quotas, key=lambda name: (sizes[name] * fraction - quotas[name], str(name))
    )
    for name in by_rounding_error[: max(sum(quotas.values()) - sample_size, 0)]:
        quotas[name] -= 1
    return quotas


def holdout_quotas(sizes: StratumSizes, fraction: float) -> dict[Hashable, int]:
    """Allocate ``fraction`` of all rows, rounded up, proportionally between the two classes."""
    total = sum(sizes.values())
    n_test = ceil(total * _to_fraction(fraction))
    n_defaults = floor(Fraction(sizes.get(1, 0) * n_test, total or 1) + Fraction(1, 2))
    return {0: n_test - n_defaults, 1: n_defaults}


def sample_rows(df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly without replacement, or all rows if there are fewer."""
    randomized_df, draws_df = draw(df, seed, "sample")
    selection = select_stratified(
        draws_df,
        lit("all"),
        lambda sizes: allocate_proportional_quotas(sizes, sample_size),
    )
    return randomized_df.where(selection.chosen).drop(DRAW)


def sample_strata(
    df: DataFrame, stratum_col: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``fraction`` of each stratum and add ``stratum_rows``, the stratum size before sampling."""
    randomized_df, draws_df = draw(df, seed, "strata", [stratum_col])
    selection = select_stratified(
        draws_df, column(stratum_col), lambda sizes: fraction_quotas(sizes, fraction)
    )
    stratum_size = first_match(
        (column(stratum_col).eqNullSafe(name), n) for name, n in selection.sizes.items()
    )
    return (
        randomized_df.where(selection.chosen)
        .drop(DRAW)
        .withColumn("stratum_rows", stratum_size.cast("bigint"))
    )


def split_train_test(
    labelled_df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    allocate: Callable[[StratumSizes, float], StratumSizes] = holdout_quotas,
) -> tuple[DataFrame, StratifiedSelection]:
    """Add ``SPLIT``, stratified by label so that train and test have the same default rate. Keeps ``DRAW``."""
    randomized_df, draws_df = draw(labelled_df, seed, "split", [LABEL])
    selection = select_stratified(
        draws_df, col(LABEL), lambda sizes: allocate(sizes, test_fraction)
    )
    return (
        randomized_df.withColumn(SPLIT, when(selection.chosen, TEST).otherwise(TRAIN)),
        selection,
    )


def class_sizes(labelled_df: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    counts = labelled_df.agg(
        *(count_if(col(LABEL) == label) for label in (0, 1))
    ).first()
    return dict(enumerate(counts))


def balanced_weight(sizes: StratumSizes) -> Column:
    """Return a sample weight that gives each class half of the total weight."""
    total = sum(sizes.values())
    weights = {label: total / (2 * size) for label, size in sizes.items() if size}
    return lookup(col(LABEL), weights).cast("double")


def positive_weight(sizes: StratumSizes) -> Column:
    """Return a sample weight: the negative-to-positive class ratio for defaults, and 1 for all other rows."""
    return when(col(LABEL) == 1, sizes.get(0, 0) / (sizes.get(1) or 1)).otherwise(1.0)


def oversample(randomized_df: DataFrame) -> DataFrame:
    """Repeat minority class rows, as evenly as possible, until both classes are the same size."""

    def allocate_remainders(sizes: StratumSizes) -> StratumSizes:
        return {label: max(sizes.values()) % size for label, size in sizes.items()}

    selection = select_stratified(randomized_df, col(LABEL), allocate_remainders)
    base_copies = {
        label: max(selection.sizes.values()) // size
        for label, size in selection.sizes.items()
    }
    n_copies = lookup(col(LABEL), base_copies, otherwise=1) + selection.chosen.cast(
        "int"
    )
    return repeat_rows(
        randomized_df, n_copies, most=max(base_copies.values(), default=1) + 1
    )


def balance(labelled_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply ``oversample`` to a DataFrame that has no ``DRAW`` column yet."""
    return oversample(with_draws(labelled_df, seed, "balance")).drop(DRAW)
