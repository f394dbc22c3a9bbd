"""Match decisions to underwriting policy documents and evaluate the policy rules."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from riskframe.functions import underwriting
from riskframe.functions.columns import nested_literal
from riskframe.functions.decisions import decision_columns
from riskframe.operators.joins import join_lookup, measure_json_bytes
from riskframe.operators.predictions import PROBABILITY, deduplicate_predictions
from riskframe.runtime import cached, materialize, create_local_dataframe

GENERAL_POLICY = "general.txt"

# Placeholder text for a policy file that is listed in the index but missing from the manual.
ABSENT_POLICY_TEXT = (
    "[Policy document not available. Apply standard lending guidelines.]"
)

# A manual within these limits is inlined in the query plan as literals. A larger one is joined.
MAX_INLINE_BYTES = 1024**2
MAX_INLINE_KEYWORDS = 200

# Maps each rule to its check function and the application fields it takes.
RULES = {
    "debt": (underwriting.debt_check, ("dti",)),
    "rate": (underwriting.rate_check, ("grade", "int_rate")),
    "utilization": (underwriting.utilization_check, ("revol_util",)),
    "loan_size": (underwriting.loan_size_check, ("loan_amnt", "annual_inc", "dti")),
    "derogatory": (underwriting.derogatory_check, ("pub_rec", "delinq_2yrs")),
    "verification": (
        underwriting.verification_check,
        ("loan_amnt", "grade", "verification_status"),
    ),
    "credit_score": (underwriting.credit_score_check, ("fico_range_low",)),
}


def policy_manual(keywords: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """Return one row per citable policy file, with its keywords and its text if available."""
    fallback = create_local_dataframe(
        keywords.sparkSession,
        [(None, GENERAL_POLICY)],
        "keyword string, file_name string",
    )
    index = (
        keywords.select("keyword", "file_name")
        .union(fallback)
        .groupBy("file_name")
        .agg(collect_set("keyword").alias("keywords"))
    )
    if documents is None:
        return index.withColumn("doc_text", lit(None).cast("string"))
    return index.join(documents.select("file_name", "doc_text"), "file_name", "left")


def with_policy_citations(
    decisions: DataFrame,
    key: str,
    manual: DataFrame,
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Add ``citations`` to decisions that have a unique ``key`` and an array of ``factors``.

    The array holds a (file_name, n_factors, doc_text) struct for each file with a keyword that occurs in a
    lowercased factor, sorted by file name. If nothing matches, only the general policy is cited.
    """
    normalized = decisions.withColumn(
        "_lowered", transform("factors", lambda name: lower(name))
    )
    with cached(manual):
        files = (
            manual.collect() if measure_json_bytes(manual) <= max_inline_bytes else None
        )
    if files and sum(len(file.keywords) for file in files) <= MAX_INLINE_KEYWORDS:
        with_citations = _cite_inline(
            normalized, sorted(files, key=lambda file: file.file_name)
        )
    else:
        with_citations = _cite_by_join(
            materialize(normalized, "decisions"), key, manual
        )
    return with_citations.select(*decisions.columns, "citations")


def _citation(file_name: Column, n_factors: Column, doc_text: Column) -> Column:
    n_factors = n_factors.cast("int").alias("n_factors")
    return struct(file_name.alias("file_name"), n_factors, doc_text.alias("doc_text"))


def _cite_inline(decisions: DataFrame, files: Sequence[Row]) -> DataFrame:
    """Add citations by inlining the manual as literals, which avoids a shuffle."""
    file_names = [file.file_name for file in files]

    def match_file_indices(factor: Column) -> Column:
        match_flags = [
            reduce(or_, map(factor.contains, file.keywords), lit(False))
            for file in files
        ]
        return array(
            *(
                when(is_match, file_index).otherwise(-1)
                for file_index, is_match in enumerate(match_flags)
            )
        )

    def build_citation(file_index: Column) -> Column:
        return _citation(
            nested_literal(file_names, "array<string>")[file_index],
            size("_hits") - size(array_remove("_hits", file_index)),
            nested_literal([file.doc_text for file in files], "array<string>")[
                file_index
            ],
        )

    matches = array_remove(flatten(transform("_lowered", match_file_indices)), -1)
    cited_indices = when(
        size("_hits") > 0, sort_array(array_distinct("_hits"))
    ).otherwise(lit([file_names.index(GENERAL_POLICY)]))
    return decisions.withColumn("_hits", matches).withColumn(
        "citations", transform(cited_indices, build_citation)
    )


def _cite_by_join(decisions: DataFrame, key: str, manual: DataFrame) -> DataFrame:
    """Add citations by equi-joining keywords to every substring of each factor.

    Decisions are skewed toward a few factors and files, so both use ``join_lookup``. Document texts are
    aggregated once per distinct set of files and joined last.
    """
    factors = decisions.select(key, explode("_lowered").alias("factor"))
    length, start = F.length("factor"), col("start")
    substrings = (
        factors.select("factor")
        .distinct()
        .withColumn("start", explode(sequence(lit(0), length)))
        .withColumn("size", explode(sequence(lit(0), length - start)))
        .select("factor", substring("factor", start + 1, col("size")).alias("keyword"))
    )
    keyword_index = manual.select("file_name", explode("keywords").alias("keyword"))
    factor_files = join_lookup(
        substrings, keyword_index, ["keyword"], spread_by="factor"
    )
    factor_files = factor_files.groupBy("factor").agg(
        collect_set("file_name").alias("files")
    )
    matches = join_lookup(factors, factor_files, ["factor"], spread_by=key)
    matches = matches.groupBy(key).agg(flatten(collect_list("files")).alias("_hits"))
    files = when(size("_hits") > 0, sort_array(array_distinct("_hits"))).otherwise(
        lit([GENERAL_POLICY])
    )
    with_files = materialize(
        decisions.join(matches, key, "left").withColumn("_files", files), "matches"
    )

    exploded_files = (
        with_files.select("_files")
        .distinct()
        .withColumn("file_name", explode("_files"))
    )
    texts = join_lookup(
        exploded_files, manual.drop("keywords"), ["file_name"], spread_by="_files"
    )
    texts = texts.groupBy("_files").agg(
        sort_array(collect_list(struct("file_name", "doc_text"))).alias("_texts")
    )

    def build_citation(file: Column) -> Column:
        n_factors = size(
            F.filter(coalesce("_hits", array()), lambda name: name == file.file_name)
        )
        return _citation(file.file_name, n_factors, file.doc_text)

    with_texts = join_lookup(with_files, texts, ["_files"], spread_by=key)
    return with_texts.withColumn("citations", transform("_texts", build_citation))


def missing_policy_files(citations: Column) -> Column:
    """Return the names of cited files whose text is missing from the manual."""
    return F.filter(citations, lambda citation: citation.doc_text.isNull())["file_name"]


def cited_text(citations: Column) -> Column:
    """Concatenate the cited documents, each preceded by a header line with its file name."""

    def format_citation(citation: Column) -> Column:
        text = coalesce(citation.doc_text, lit(ABSENT_POLICY_TEXT))
        return concat(lit("--- "), citation.file_name, lit(" ---\n"), text)

    return array_join(transform(citations, format_citation), "\n\n")


def policy_check(rule: str) -> Column:
    """Evaluate one policy rule against the raw application fields."""
    check_fn, fields = RULES[rule]
    return check_fn(*map(col, fields))


def policy_checks() -> dict[str, Column]:
    return {rule: policy_check(rule) for rule in RULES}


def policy_findings(traffic: DataFrame, rule: str) -> DataFrame:
    """Return one rule's findings for each logged prediction."""
    rule_inputs = deduplicate_predictions(traffic, *RULES[rule][1])
    return rule_inputs.withColumn("found", policy_check(rule)).select(
        "prediction_id", "found.*"
    )


def policy_verdict(checks: dict[str, Column]) -> Column:
    """Return ``blocked`` if any rule declines, else ``escalated`` if any requires review, else ``clear``."""
    action_rules = ("debt", "utilization", "loan_size", "derogatory", "credit_score")
    actions = array(*(checks[name].policy_action for name in action_rules))
    is_blocked = arrays_overlap(actions, lit(list(underwriting.BLOCKING_ACTIONS)))
    is_escalated = (
        array_contains(actions, "senior_review") | checks["verification"].escalate
    )
    return (
        when(is_blocked, "blocked").when(is_escalated, "escalated").otherwise("clear")
    )


def review_recommendations(traffic: DataFrame) -> DataFrame:
    """Count policy verdicts and mispriced applications per endpoint and recommendation."""
    checks = policy_checks()
    verdicts = deduplicate_predictions(
        traffic.dropna(subset=[PROBABILITY]),
        "endpoint_id",
        decision_columns(col(PROBABILITY))["recommendation"].alias("recommendation"),
        policy_verdict(checks).alias("verdict"),
        (checks["rate"].rate_fit != "within").alias("mispriced"),
    )
    return verdicts.groupBy("endpoint_id", "recommendation").agg(
        count("*").alias("n_applications"),
        *(
            count_if(col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in ("blocked", "escalated", "clear")
        ),
        count_if("mispriced").alias("n_mispriced"),
    )
