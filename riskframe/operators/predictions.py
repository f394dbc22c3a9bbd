"""Transformations for the endpoint prediction log, which may contain duplicate deliveries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskframe.functions.columns import nans_to_null
from riskframe.functions.decisions import main_factors, round_factors
from riskframe.functions.features import derived_features
from riskframe.functions.times import utc_day
from riskframe.loans import AS_OF, DERIVED_INPUTS, LABEL
from riskframe.operators.cleaning import filter_resolved_loans

PROBABILITY = "default_probability"


def prepare_prediction_log(predictions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Replace NaN with null in the raw log, and add ``score_day`` and derived features where their inputs exist."""
    input_columns = set(predictions.columns)
    derived_columns = {
        name: expr
        for name, expr in derived_features(as_of).items()
        if input_columns.issuperset(DERIVED_INPUTS[name])
    }
    if "scored_at" in input_columns:
        derived_columns["score_day"] = utc_day(col("scored_at"))
    return nans_to_null(predictions).withColumns(derived_columns)


def deduplicate_predictions(traffic: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``prediction_id`` and the given columns, dropping duplicate deliveries.

    Rows with the same ID are exact duplicates, so this is a hash aggregate over few columns whose
    map-side partial aggregation drops duplicates before the shuffle.
    """
    return traffic.select("prediction_id", *columns).distinct()


def get_labelled_predictions(predictions: DataFrame, key: str) -> DataFrame:
    """Return ``key``, label and probability for each scored loan with a known outcome."""
    resolved = filter_resolved_loans(prepare_prediction_log(predictions)).dropna(
        subset=[PROBABILITY]
    )
    return deduplicate_predictions(
        resolved, key, LABEL, col(PROBABILITY).alias("probability")
    )


def logged_factors(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated predictions with their ``main_factors``, rounded for reporting, and the factor names."""
    attributions = nans_to_null(
        predictions.select("prediction_id", *columns, "attributions")
    )
    top_factors = deduplicate_predictions(
        attributions, *columns, main_factors(col("attributions")).alias("strongest")
    )
    return top_factors.select(
        "prediction_id",
        *columns,
        round_factors(col("strongest")).alias("main_factors"),
        col("strongest.feature").alias("factors"),
    )
