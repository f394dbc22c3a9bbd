"""Score requests for many endpoints, each with its own model.

Models are never collected or broadcast. Each model's requests are hashed into shards of bounded size, and
the model's pieces are replicated to those shards, so a high-traffic endpoint is scored by many tasks.
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskframe.functions.decisions import main_factors
from riskframe.loans import AS_OF
from riskframe.operators.applications import (
    build_application_features,
    is_valid_request,
    parse_payloads,
)
from riskframe.operators.encoding import SERVING_LAYOUT, feature_array
from riskframe.operators.joins import join_lookup
from riskframe.runtime import target_parallelism, ship_library
from riskframe.sources.saved_models import ModelScorer

SCORED = "scored"
UNKNOWN_ENDPOINT = "unknown_endpoint"
NO_MODEL = "no_model"
MODEL_MISSING = "model_missing"
ROUTE_COLUMNS = (
    "request_id",
    "endpoint_id",
    "model_version",
    "model_path",
    "family",
    "score_status",
)
SHARD_REQUESTS = 50_000


def with_model_family(endpoints_df: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each endpoint's model family, or null if the model is missing from ``pieces``."""
    families_df = (
        pieces.where("model_path = owner").select("model_path", "family").distinct()
    )
    return endpoints_df.join(families_df, "model_path", "left")


def route_requests(requests: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Parse batch or streaming requests and add ``ROUTE_COLUMNS``. ``endpoints_df`` must have a family column.

    ``score_status`` is ``SCORED`` or the reason a request cannot be scored. Only unscored requests keep their payload.
    """
    route_error = when(isnull("model_path"), NO_MODEL).when(
        isnull("family"), MODEL_MISSING
    )
    routes_df = endpoints_df.select(
        "endpoint_id",
        "model_version",
        "model_path",
        "family",
        route_error.alias("problem"),
    )
    routed_df = join_lookup(
        requests, routes_df, ["endpoint_id"], spread_by="request_id"
    )
    parsed_df = parse_payloads(routed_df.withColumn("sent", col("payload")))
    status = (
        when(isnull("family"), coalesce("problem", lit(UNKNOWN_ENDPOINT)))
        .when(is_valid_request(), SCORED)
        .otherwise(col("request_status"))
    )
    validated_df = parsed_df.withColumns(
        {"score_status": status, "payload": when(status != SCORED, col("sent"))}
    )
    return validated_df.drop("problem", "sent")


def is_served() -> Column:
    return col("score_status") == SCORED


def get_unscored_requests(routed_df: DataFrame) -> DataFrame:
    """Return the requests that cannot be scored, with their payload and the reason."""
    reason = col("score_status").alias("reason")
    return routed_df.where(~is_served()).select(
        "request_id", "endpoint_id", "payload", reason
    )


def union_unscored_requests(scored_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Append the unscored requests, with nulls in all columns other than ``ROUTE_COLUMNS``."""
    return scored_df.unionByName(
        routed_df.where(~is_served()).select(*ROUTE_COLUMNS), allowMissingColumns=True
    )


def _score_shard(requests: pa.Table, pieces: pa.Table, explain: bool) -> pa.Table:
    values = (
        requests["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    scorer = ModelScorer(
        pieces, SERVING_LAYOUT.names, values.reshape(len(requests), -1).T.copy()
    )
    model_path = requests["model_path"][0].as_py()
    features, contributions = (
        scorer.contributions(model_path) if explain else ((), np.zeros(0))
    )
    offsets = np.arange(len(requests) + 1, dtype=np.int32) * len(features)
    feature_names = pa.array(features, pa.string()).take(
        np.tile(np.arange(len(features)), len(requests))
    )
    return (
        requests.select(ROUTE_COLUMNS)
        .append_column("probability", pa.array(scorer.probabilities(model_path)))
        .append_column("feature", pa.ListArray.from_arrays(offsets, feature_names))
        .append_column(
            "contribution", pa.ListArray.from_arrays(offsets, contributions.T.ravel())
        )
    )


def score_routed(
    routed_df: DataFrame,
    pieces: DataFrame,
    explain: bool = False,
    as_of: date = AS_OF,
    shard_requests: int = SHARD_REQUESTS,
) -> DataFrame:
    """Score routed requests, returning ``ROUTE_COLUMNS``, the unrounded ``probability`` and ``main_factors``.

    ``routed_df`` must be stored or cached. The factors are empty unless ``explain`` is set and the model is tree-based.
    """
    spark = routed_df.sparkSession
    ship_library(spark)
    valid_df = build_application_features(
        routed_df.where(is_served()), as_of
    ).withColumn("owner", col("model_path"))
    shard_counts_df = valid_df.groupBy("owner").agg(
        ceil(count("*") / shard_requests).alias("n_shards")
    )
    features = feature_array(valid_df, SERVING_LAYOUT.names).alias("features")
    shard = pmod(xxhash64("request_id"), col("n_shards")).alias("shard")
    sharded_df = join_lookup(valid_df, shard_counts_df, ["owner"], "request_id").select(
        "owner", shard, *ROUTE_COLUMNS, features
    )
    all_shards = explode(sequence(lit(0), col("n_shards") - 1))
    replicas_df = pieces.join(shard_counts_df, "owner").withColumn("shard", all_shards)

    grouped_requests, grouped_models = (
        df.repartition(target_parallelism(spark), "owner", "shard").groupBy(
            "owner", "shard"
        )
        for df in (sharded_df, replicas_df)
    )
    score_schema = (
        "probability double, feature array<string>, contribution array<double>"
    )
    schema = ", ".join(
        [
            *(
                f"{name} {dtype}"
                for name, dtype in routed_df.select(*ROUTE_COLUMNS).dtypes
            ),
            score_schema,
        ]
    )
    scored_df = grouped_requests.cogroup(grouped_models).applyInArrow(
        partial(_score_shard, explain=explain), schema
    )
    factors = main_factors(arrays_zip("feature", "contribution")).alias("main_factors")
    return union_unscored_requests(
        scored_df.select(*ROUTE_COLUMNS, "probability", factors), routed_df
    )
