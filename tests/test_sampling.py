"""Tests that sampling, splitting and class balancing give exact sizes and are independent of row order."""

from collections import Counter
from math import ceil, floor, sqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from riskframe.operators import sampling
from riskframe.operators.cleaning import clean_loans, filter_resolved_loans
from riskframe.queries import preparation
from riskframe.runtime import create_local_dataframe
from riskframe.sources.tables import load_table


def count_resolved_rows(spark, data_dir, *columns):
    return Counter(
        filter_resolved_loans(load_table(spark, data_dir, "loans"))
        .select(*columns)
        .collect()
    )


def test_fraction_quotas_round_half_to_even():
    assert list(
        sampling.fraction_quotas({n: n for n in (1, 3, 5, 7)}, 0.5).values()
    ) == [0, 2, 2, 4]
    assert sampling.fraction_quotas({"a": 25, "b": 35}, 0.1) == {"a": 2, "b": 4}


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=5), st.integers(0, 100))
def test_quotas_are_proportional_and_never_exceed_sample_size(counts, size):
    quotas = sampling.allocate_proportional_quotas(dict(enumerate(counts)), size)
    target_size = min(size, sum(counts))
    assert sum(quotas.values()) <= target_size
    assert all(
        abs(quotas[n] - count * target_size / sum(counts)) <= 1
        for n, count in enumerate(counts)
    )


@pytest.mark.parametrize("sortable_rows", [1, 10_000])
def test_selects_lowest_hash_values_per_stratum(spark, sortable_rows):
    stratum = when(col("id") % 4 > 0, col("id") % 4)
    hashed_df = spark.range(20_000).select(
        stratum.alias("s"), xxhash64("id").alias(sampling.DRAW)
    )
    quotas = {None: 1234, 1: 0, 2: 5000, 3: 1}
    selection = sampling.select_stratified(
        hashed_df, col("s"), lambda _: quotas, sortable_rows
    )
    rows = hashed_df.collect()
    expected = {
        row
        for key, quota in quotas.items()
        for row in sorted(r for r in rows if r.s == key)[:quota]
    }
    assert set(hashed_df.where(selection.chosen).collect()) == expected


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = create_local_dataframe(spark, [(1,), (10,), (11,), (205,)], "times int")
    repeated_df = sampling.repeat_rows(df, col("times"), most=205, block=10)
    copies = repeated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in copies) == [
        (k, n + 1) for k in (1, 10, 11, 205) for n in range(k)
    ]
    assert len({row.task for row in copies if row.times == 205}) > 3


def test_duplicates_are_sampled_individually_regardless_of_row_order(spark):
    df = spark.range(36_000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    baseline, shuffled, other_seed = (
        Counter(row.id for row in sampling.sample_rows(input_df, 900, seed).collect())
        for input_df, seed in ((df, 42), (df.repartition(7), 42), (df, 43))
    )
    assert baseline == shuffled != other_seed
    assert baseline.total() == 900
    assert baseline[None] / 900 == pytest.approx(1 / 3, abs=0.06)


def test_monitoring_sample_is_uniform_subset_of_clean_loans(spark, medium_dir):
    sample_df = preparation.monitoring_sample(spark, medium_dir)
    clean_rows = (
        clean_loans(load_table(spark, medium_dir, "loans"))
        .select(sample_df.columns)
        .collect()
    )
    sampled_rows = sample_df.collect()
    assert len(sampled_rows) == 5000
    assert Counter(sampled_rows) <= Counter(clean_rows)
    median = sorted(row.id for row in clean_rows)[len(clean_rows) // 2]
    assert sum(row.id <= median for row in sampled_rows) / 5000 == pytest.approx(
        0.5, abs=2.5 / sqrt(5000)
    )


def test_stratified_sample_takes_ten_percent_of_each_status(spark, rough_dir):
    sample = preparation.stratified_sample(spark, rough_dir).collect()
    sizes = {
        row.loan_status: n
        for row, n in count_resolved_rows(spark, rough_dir, "loan_status").items()
    }
    assert Counter(row.loan_status for row in sample) == Counter(
        {s: round(n / 10) for s, n in sizes.items()}
    )
    assert all(row.stratum_rows == sizes[row.loan_status] for row in sample)
    assert Counter((row.id, row.grade) for row in sample) <= count_resolved_rows(
        spark, rough_dir, "id", "grade"
    )


def test_split_keeps_every_row_and_has_exact_sizes(spark, rough_dir):
    split = preparation.stratified_split(spark, rough_dir).collect()
    assert Counter(row[:2] for row in split) == count_resolved_rows(
        spark, rough_dir, "id", "is_default"
    )
    n_test = ceil(len(split) / 5)
    n_test_defaults = floor(
        sum(row.is_default for row in split) * n_test / len(split) + 0.5
    )
    test_class_counts = Counter(
        row.is_default for row in split if row.split_name == "test"
    )
    assert test_class_counts == {1: n_test_defaults, 0: n_test - n_test_defaults}
    assert all(
        row.class_test_rows == test_class_counts[row.is_default] for row in split
    )


@pytest.mark.parametrize(
    ("n_paid", "n_defaults", "copies"),
    [(11, 3, {3: 1, 4: 2}), (2, 6, {1: 6}), (0, 4, {1: 4})],
)
def test_balancing_oversamples_rows_evenly(spark, n_paid, n_defaults, copies):
    labels_df = create_local_dataframe(
        spark, enumerate([0] * n_paid + [1] * n_defaults), "id int, is_default int"
    )
    balanced = sampling.balance(labels_df).collect()
    assert set(Counter(row.is_default for row in balanced).values()) == {
        max(n_paid, n_defaults)
    }
    assert (
        Counter(Counter(row.id for row in balanced if row.is_default).values())
        == copies
    )


def test_balancing_preserves_each_input_row_as_first_copy(spark, rough_dir):
    balanced = preparation.balance_classes(spark, rough_dir).collect()
    first_copies = Counter(row[:2] for row in balanced if row.copy_no == 1)
    assert first_copies == count_resolved_rows(spark, rough_dir, "id", "is_default")
    assert 2 * sum(row.is_default for row in balanced) == len(balanced)
