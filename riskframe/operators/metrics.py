"""Classification metrics per group, for rows with a 0/1 label and a ``probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from riskframe.loans import LABEL
from riskframe.operators.joins import join_lookup
from riskframe.operators.ranking import (
    RANGE_BUCKET,
    with_range_buckets,
    with_running_sums,
)

# Probabilities at or above this threshold are classified as defaults.
CUTOFF = 0.5

_SCORES = ("precision_score", "recall_score", "f1")


def _count_classes_by_bucket(
    scored: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Count each class per score ``bucket``. Tied pairs add 0.5 each to ``wins``, the Mann-Whitney U statistic."""
    counts = scored.groupBy(*keys, bucket.alias("step")).agg(
        count_if(col(LABEL) == 1).alias("n_defaults"),
        count_if(col(LABEL) == 0).alias("n_paid"),
    )
    return counts.withColumn("wins", col("n_defaults") * (col("n_paid") / 2))


def _merge_score_buckets(
    buckets: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Sum ordered score buckets, adding to ``wins`` each pair of a default and a paid loan in a lower bucket."""
    window = Window.partitionBy(lit(0), *keys).orderBy(order)
    paid_below = (F.sum("n_paid").over(window) - col("n_paid")).cast("double")
    totals = [
        F.sum(name).alias(name)
        for name in buckets.columns
        if name not in (*keys, order)
    ]
    return (
        buckets.withColumn("wins", col("wins") + col("n_defaults") * paid_below)
        .groupBy(*keys)
        .agg(*totals)
    )


def _auc() -> Column:
    return try_divide("wins", col("n_defaults").cast("double") * col("n_paid")).alias(
        "auc"
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _class_scores(
    true_positives: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, using 0 where a metric is undefined."""
    return {
        "precision_score": _divide_or_zero(true_positives, n_predicted),
        "recall_score": _divide_or_zero(true_positives, n_actual),
        "f1": _divide_or_zero(2 * true_positives, n_predicted + n_actual),
    }


def model_quality(
    scored: DataFrame, keys: Sequence[str] = (), cutoff: float = CUTOFF
) -> DataFrame:
    """Compute exact ROC AUC, mean probability, and precision, recall and F1 for defaults in one pass.

    Rows are first aggregated by probability. The distinct probabilities are then range-partitioned, so
    even a heavily skewed group is ranked across many tasks.
    """
    probability = col("step")
    n_defaults = col("n_defaults")
    n_loans = n_defaults + col("n_paid")
    buckets = _count_classes_by_bucket(scored, keys, col("probability")).withColumns(
        {
            "n_caught": when(probability >= cutoff, n_defaults).otherwise(0),
            "n_flagged": when(probability >= cutoff, n_loans).otherwise(0),
            "probability_sum": probability * n_loans,
        }
    )
    range_totals = _merge_score_buckets(
        with_range_buckets(buckets, [*keys, "step"]), [*keys, RANGE_BUCKET], "step"
    )
    metrics = _class_scores(col("n_caught"), col("n_flagged"), n_defaults)
    return (
        _merge_score_buckets(range_totals, keys, RANGE_BUCKET)
        .fillna(0, ["n_defaults", "n_paid"])
        .select(
            *keys,
            n_loans.alias("n_loans"),
            "n_defaults",
            "n_paid",
            try_divide("probability_sum", n_loans).alias("mean_probability"),
            _auc(),
            *(value.alias(name) for name, value in metrics.items()),
        )
    )


def binned_auc(
    scored: DataFrame, keys: Sequence[str] = (), bins: int = 2048
) -> DataFrame:
    """Approximate ROC AUC using ``bins`` equal-width bins, treating probabilities in the same bin as ties.

    No range partitioning is needed, and each task shuffles at most ``bins`` + 1 rows per group.
    """
    buckets = _count_classes_by_bucket(scored, keys, floor(col("probability") * bins))
    return _merge_score_buckets(buckets, keys, "step").select(
        *keys, "n_defaults", "n_paid", _auc()
    )


def cutoff_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute classification metrics per group, using each distinct probability as the cutoff.

    ``is_best`` marks the lowest cutoff that maximizes F1. It is always false for a group without defaults.
    """
    buckets = _count_classes_by_bucket(
        scored, keys, col("probability")
    ).withColumnRenamed("step", "cutoff")
    count_exprs = {
        "n_flagged": col("n_defaults") + col("n_paid"),
        "n_caught": col("n_defaults"),
    }
    cumulative = with_running_sums(buckets, [desc("cutoff")], keys, count_exprs)
    class_totals = cumulative.groupBy(*keys).agg(
        F.sum("n_defaults").alias("defaults"), F.sum("n_paid").alias("paid")
    )
    n_flagged, tp, n_defaults = map(col, ("n_flagged", "n_caught", "defaults"))
    curve = join_lookup(cumulative, class_totals, keys, spread_by="cutoff").withColumns(
        {
            **_class_scores(tp, n_flagged, n_defaults),
            "false_alarm_rate": _divide_or_zero(n_flagged - tp, col("paid")),
        }
    )
    best_cutoffs = curve.groupBy(*keys).agg(
        min_by("cutoff", struct(-col("f1"), "cutoff")).alias("best")
    )
    return join_lookup(curve, best_cutoffs, keys, spread_by="cutoff").select(
        *keys,
        "cutoff",
        *count_exprs,
        "precision_score",
        "recall_score",
        "false_alarm_rate",
        "f1",
        ((col("cutoff") == col("best")) & (n_defaults > 0)).alias("is_best"),
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}{predicted}")


def _confusion_counts(
    scored: DataFrame, keys: Sequence[str], cutoff: float
) -> DataFrame:
    prediction_col = (col("probability") >= cutoff).cast("int")
    return scored.groupBy(*keys).agg(
        *(
            count_if((col(LABEL) == actual) & (prediction_col == predicted)).alias(
                f"cell_{actual}{predicted}"
            )
            for actual in (0, 1)
            for predicted in (0, 1)
        )
    )


def _support(label: int) -> Column:
    return _confusion_cell(label, 0) + _confusion_cell(label, 1)


def _scores_for_label(label: int) -> dict[str, Column]:
    return _class_scores(
        _confusion_cell(label, label),
        _confusion_cell(0, label) + _confusion_cell(1, label),
        _support(label),
    )


def cutoff_scores(
    scored: DataFrame, keys: Sequence[str] = (), cutoff: float = CUTOFF
) -> DataFrame:
    """Compute precision, recall and F1 for defaults at ``cutoff``."""
    return _confusion_counts(scored, keys, cutoff).select(
        *keys,
        (_support(0) + _support(1)).alias("n_loans"),
        *(value.alias(name) for name, value in _scores_for_label(1).items()),
    )


def confusion_cells(
    scored: DataFrame, keys: Sequence[str] = (), cutoff: float = CUTOFF
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including cells with a zero count."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("n_loans"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return _confusion_counts(scored, keys, cutoff).select(*keys, inline(array(*cells)))


def class_report(
    scored: DataFrame, keys: Sequence[str] = (), cutoff: float = CUTOFF
) -> DataFrame:
    """Build a classification report: per-class metrics and support, macro and weighted averages, and accuracy."""
    paid = _scores_for_label(0)
    default = _scores_for_label(1)
    total = _support(0) + _support(1)
    macro_avg = {name: (paid[name] + default[name]) / 2 for name in _SCORES}
    weighted_avg = {
        name: _divide_or_zero(
            paid[name] * _support(0) + default[name] * _support(1), total
        )
        for name in _SCORES
    }
    report_rows = [
        struct(
            lit(title).alias("report_row"),
            *(metrics[name].alias(name) for name in _SCORES),
            support.alias("support"),
        )
        for title, metrics, support in (
            ("paid", paid, _support(0)),
            ("default", default, _support(1)),
            ("macro_avg", macro_avg, total),
            ("weighted_avg", weighted_avg, total),
        )
    ]
    accuracy = _divide_or_zero(
        _confusion_cell(0, 0) + _confusion_cell(1, 1), total
    ).alias("accuracy")
    return _confusion_counts(scored, keys, cutoff).select(
        *keys, inline(array(*report_rows)), accuracy
    )
