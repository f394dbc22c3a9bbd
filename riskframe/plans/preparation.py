"""Preprocessing jobs that build the training table from raw loans."""

from dataclasses import dataclass
from datetime import date
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from riskframe.loans import AS_OF, LABEL, SPLIT
from riskframe.operators.cleaning import (
    MAX_MISSING_SHARE,
    MODEL_INPUTS,
    CleaningRules,
    fit_cleaning,
    filter_resolved_loans,
)
from riskframe.operators.encoding import (
    MAX_LEVELS,
    FeatureLayout,
    fit_layout,
    collect_category_levels,
    vocabulary,
)
from riskframe.operators.sampling import (
    DEFAULT_SEED,
    DRAW,
    StratumSizes,
    split_train_test,
)
from riskframe.runtime import run_concurrently, create_local_dataframe
from riskframe.sources.tables import write_report, write_table

CLEAN_TABLE = "clean"


@dataclass(frozen=True)
class PreparedData:
    """The stored training table with its fitted cleaning rules, feature layout and summary statistics."""

    table: DataFrame
    rules: CleaningRules
    layout: FeatureLayout
    n_clean: int
    default_rate: float | None

    def __str__(self) -> str:
        return f"Kept {self.n_clean:,} of {self.rules.n_rows:,} loans, with {len(self.layout.names)} features"


def preprocess(
    loans: DataFrame,
    output: str,
    as_of: date = AS_OF,
    max_missing_share: float = MAX_MISSING_SHARE,
    max_levels: int = MAX_LEVELS,
) -> PreparedData:
    """Write the training table ``clean`` and a ``cleaning_report``, overwriting any existing ones.

    The table contains the id, the label, the numeric and derived features and the one-hot indicators.
    Status, free text and other identifiers are excluded to prevent data leakage. Any train/test assignment
    from ``split_loans`` is preserved and used by every training job. The job fails if the categorical
    columns have more than ``max_levels`` levels, since each level becomes a column.
    """
    spark = loans.sparkSession
    rules, levels = run_concurrently(
        spark,
        [
            lambda: fit_cleaning(loans, max_missing_share, audit=True),
            lambda: collect_category_levels(loans, max_levels),
        ],
    )
    layout = fit_layout(levels, rules)
    split_columns = [SPLIT] if SPLIT in loans.columns else []
    encoded = layout.encode(
        rules.apply(loans, as_of, keep=split_columns),
        keep=["id", LABEL, *split_columns],
    )
    clean = write_table(encoded, join(output, CLEAN_TABLE))
    prepared = PreparedData(
        clean, rules, layout, *clean.agg(count("*"), avg(LABEL)).first()
    )

    handled_columns = ("id", "loan_status", SPLIT, *MODEL_INPUTS, *rules.dropped)
    unused_columns = [name for name in loans.columns if name not in handled_columns]
    counts = (rules.n_rows, rules.n_resolved, prepared.n_clean)
    report = create_local_dataframe(
        spark,
        [
            (
                list(rules.dropped),
                unused_columns,
                *counts,
                prepared.default_rate,
                list(layout.names),
            )
        ],
        "sparse_columns array<string>, unused_columns array<string>, n_raw bigint, n_resolved bigint, "
        "n_clean bigint, default_rate double, features array<string>",
    )
    write_report(report, join(output, "cleaning_report"))
    return prepared


def save_vocabulary(loans: DataFrame, output: str) -> DataFrame:
    """Write the ``vocabulary`` of category levels and their indicators."""
    return write_table(vocabulary(loans), join(output, "vocabulary"))


def split_loans(
    loans: DataFrame, output: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, StratumSizes]:
    """Write the resolved loans to ``split``, in train and test partitions that training jobs can share.

    Returns the stored rows and the number of test rows per label.
    """
    input_columns = [name for name in MODEL_INPUTS if name in loans.columns]
    labelled = filter_resolved_loans(loans).select(
        "id", "loan_status", LABEL, *input_columns
    )
    with_split, holdout = split_train_test(labelled, test_fraction, seed)
    return (
        write_table(with_split.drop(DRAW), join(output, "split"), partition_by=[SPLIT]),
        holdout.quotas,
    )
