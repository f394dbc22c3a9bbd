"""Plain-language explanations generated by a caller-supplied language model.

Spark assembles the facts and validates the responses; the model only generates the wording. Each explanation
therefore takes one call, and the model cannot change a decision or leave an application without a narrative.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    when,
    zip_with,
)

from riskframe.functions.decisions import TIER_RECOMMENDATIONS
from riskframe.operators.briefs import HEADINGS

# Takes a batch of prompts and returns one response, or None, per prompt.
LanguageModel = Callable[[Sequence[str]], Sequence[str | None]]

_INSTRUCTIONS = (
    "Explain the credit decision below to a loan officer who has no background in statistics. "
    f"Use the headings {', '.join(HEADINGS)}, in that order. Say what each factor means for this applicant, "
    "with the applicant's own value, and quote the policy that applies. A factor value that the application "
    "lacks was assumed. Use only the facts given, name no other recommendation and promise no outcome."
)


def narrative_prompt() -> Column:
    """Build the prompt for a row from ``build_decision_briefs``."""
    factor_lines = zip_with(
        "factors", "factor_values", lambda name, value: concat_ws(" = ", name, value)
    )
    sections = {
        "APPLICATION": col("application_json"),
        "SCORE": col("response_json"),
        "FACTOR VALUES": array_join(factor_lines, "\n"),
        "DRAFT": col("brief"),
        "POLICY": col("policy_text"),
    }
    formatted_sections = (
        concat(lit(f"{title}\n"), text) for title, text in sections.items()
    )
    return concat_ws("\n\n", lit(_INSTRUCTIONS), *formatted_sections)


def _generate_responses(
    model_factory: Callable[[], LanguageModel], prompts_per_call: int, max_attempts: int
) -> Column:
    def call_with_retries(
        model: LanguageModel, prompts: list[str]
    ) -> Sequence[str | None]:
        for _ in range(max_attempts):
            try:
                if len(responses := model(prompts) or ()) == len(prompts):
                    return responses
                error_message = f"{len(responses)} answers to {len(prompts)} prompts"
            except OSError as error:
                error_message = str(error)
            logging.getLogger(__name__).warning(
                "The language model failed: %s", error_message
            )
        return [None] * len(prompts)

    @arrow_udf("string")
    def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_factory()
        for batch in batches:
            offsets = range(0, len(batch), prompts_per_call)
            chunks = (
                batch.slice(offset, prompts_per_call).to_pylist() for offset in offsets
            )
            yield pa.array(
                [text for chunk in chunks for text in call_with_retries(model, chunk)],
                pa.string(),
            )

    return run_inference.asNondeterministic()(col("prompt"))


def narrate(
    briefs: DataFrame,
    model_factory: Callable[[], LanguageModel] | None = None,
    prompts_per_call: int = 16,
    max_attempts: int = 3,
) -> DataFrame:
    """Add ``prompt``, ``narrative`` and ``narrative_source`` to the output of ``build_decision_briefs``.

    ``model_factory`` is called once per task to initialize the model. The decision summary always comes from
    the brief, and the model generates the other sections. These are used only if they keep the required headings
    and mention no conflicting recommendation. If validation fails or no model is given, the narrative falls back
    to the brief, as recorded in ``narrative_source``.
    """
    response = (
        _generate_responses(model_factory, prompts_per_call, max_attempts)
        if model_factory
        else lit(None).cast("string")
    )
    generated_sections = regexp_substr(
        "answer", lit("(?s)" + ".*".join(HEADINGS[1:]) + ".*")
    )
    recommendation_pattern = (
        rf"\b({'|'.join(TIER_RECOMMENDATIONS.values()).lower()})d?\b"
    )
    mentioned_recommendations = regexp_extract_all(
        lower(generated_sections), lit(recommendation_pattern)
    )
    # Any decision may call for a review of something, so only the other two recommendations can conflict.
    is_valid = forall(
        mentioned_recommendations,
        lambda word: word.isin(lit("review"), lower("recommendation")),
    )
    narrative = concat(substring_index("brief", HEADINGS[1], 1), generated_sections)
    return (
        briefs.withColumn("prompt", narrative_prompt())
        .withColumn("answer", response)
        .withColumn("narrative", when(is_valid, narrative).otherwise(col("brief")))
        .withColumn(
            "narrative_source", when(is_valid, "language_model").otherwise("template")
        )
        .drop("answer")
    )
