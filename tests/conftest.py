"""Shared fixtures: the Spark session, the sample tables and their edge-case variants."""

import os
from pathlib import Path

import pytest

from riskframe.plans.preparation import preprocess
from riskframe.session import build_session
from riskframe.sources.tables import load_table
from tests import variants


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries, so compilation dominates the run time.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Dates must be computed in UTC regardless of the session time zone, so test with a non-UTC zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("riskframe tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session config values for one test and restore them afterwards."""
    original = {}

    def set_conf(key: str, value: object) -> None:
        original.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles stay partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def _sample_data_dir(scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(data_dir) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    return variants.write(
        variants.make_skewed_variant(variants.read(small_dir)),
        tmp_path_factory.mktemp("rough"),
    )


@pytest.fixture(scope="session")
def sparse_dir(small_dir, tmp_path_factory) -> str:
    return variants.write(
        variants.make_sparse_variant(variants.read(small_dir)),
        tmp_path_factory.mktemp("sparse"),
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return variants.write(
        variants.empty(variants.read(small_dir)), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def clean_table(spark, medium_dir, tmp_path_factory):
    """Return the encoded training table of about 6,000 loans."""
    loans = load_table(spark, medium_dir, "loans")
    return preprocess(loans, str(tmp_path_factory.mktemp("prepared"))).table
