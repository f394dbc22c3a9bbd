"""Tests for the policy manual, citations and narratives, using synthetic documents and LLM responses."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from riskframe.operators import policies
from riskframe.operators.briefs import HEADINGS
from riskframe.operators.narratives import narrate
from riskframe.queries.explanation import decision_narratives
from riskframe.runtime import create_local_dataframe
from riskframe.sources.policy_files import read_policies
from tests.support import get_physical_plan, collect_by_key


def test_directory_and_bundle_load_same_documents(spark, tmp_path):
    texts = {"a b.txt": "Débt\n====\nsee FILE: b", "b.txt": "Rates\n\n  1. Low"}
    (tmp_path / "manual").mkdir()
    for name, text in texts.items():
        (tmp_path / "manual" / name).write_text(f"\n \t{text}\n\n")
    separator = "=" * 20
    (tmp_path / "bundle.txt").write_text(
        f"Preface\n{separator}\nFILE: docs/a b.txt\n{separator}\n{texts['a b.txt']}\n\nFILE: b.txt\n{texts['b.txt']}\n"
    )
    for location in ("manual", "bundle.txt"):
        assert dict(read_policies(spark, str(tmp_path / location)).collect()) == texts


@pytest.mark.parametrize("max_inline_bytes", [0, policies.MAX_INLINE_BYTES])
def test_citations_match_for_inlined_and_joined_manual(spark, max_inline_bytes):
    keyword_index = [
        ("dti", "debt"),
        ("_to_", "debt"),
        ("grade", "debt"),
        ("grade", "absent"),
        (".*", "never"),
    ]
    manual = policies.policy_manual(
        create_local_dataframe(
            spark, keyword_index, "keyword string, file_name string"
        ),
        create_local_dataframe(
            spark,
            [("debt", "D"), ("general.txt", "G")],
            "file_name string, doc_text string",
        ),
    )
    factors = [["GRADE_C", "dti_to_x", "dti_to_x"], ["term_60"], []]
    decisions_df = create_local_dataframe(
        spark, enumerate(factors), "id int, factors array<string>"
    )
    cited_df = policies.with_policy_citations(
        decisions_df, "id", manual, max_inline_bytes
    )
    assert [row.citations for row in sorted(cited_df.collect())] == [
        [("absent", 1, None), ("debt", 3, "D")],
        [("general.txt", 0, "G")],
        [("general.txt", 0, "G")],
    ]
    assert ("Exchange" in get_physical_plan(cited_df)) == (max_inline_bytes == 0)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_factor_is_spread_across_partitions_without_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        policies, "join_lookup", partial(policies.join_lookup, max_broadcast_bytes=0)
    )
    manual = policies.policy_manual(
        create_local_dataframe(
            spark, [("dti", "debt")], "keyword string, file_name string"
        )
    )
    decisions_df = spark.range(4000).withColumn("factors", lit(["dti"]))
    cited_df = policies.with_policy_citations(
        decisions_df, "id", manual, max_inline_bytes=0
    )
    rows = cited_df.withColumn("task", spark_partition_id()).collect()
    assert [row.citations for row in rows] == [[("debt", 1, None)]] * 4000
    assert max(Counter(row.task for row in rows).values()) < 1200


def test_narrate_falls_back_to_template_on_invalid_or_failed_llm_response(spark):
    summary = f"{HEADINGS[0]} Review 31.0% "
    generated_sections = " ".join(HEADINGS[1:]) + " Review the file."
    response = f"{HEADINGS[0]} Approve at once, no Review needed. {generated_sections}"

    def create_llm_client():
        calls = []

        def fake_llm(prompts):
            calls.append(prompts)
            if "outage" in prompts[0] or calls.count(prompts) == 1:
                raise TimeoutError("no answer")
            if "twice" in prompts[0]:
                return [response, response]
            return [
                (
                    response.replace("Review the", "Approve the")
                    if "wrong" in p
                    else response
                )
                for p in prompts
            ]

        return fake_llm

    brief = f"{summary}{HEADINGS[1]} draft"
    briefs_df = create_local_dataframe(
        spark,
        [
            (brief, text, "Review", "{}", "{}", ["dti"], [40.0])
            for text in ("right", "wrong", "outage", "twice")
        ],
        "brief string, policy_text string, recommendation string, application_json string, "
        "response_json string, factors array<string>, factor_values array<double>",
    )
    actual = collect_by_key(
        narrate(briefs_df, create_llm_client, prompts_per_call=1), "policy_text"
    )
    assert {
        case: (row.narrative, row.narrative_source) for case, row in actual.items()
    } == {
        "right": (summary + generated_sections, "language_model"),
        "wrong": (brief, "template"),
        "outage": (brief, "template"),
        "twice": (brief, "template"),
    }


def test_prompts_are_built_without_llm(spark, small_dir):
    narratives = decision_narratives(spark, small_dir).collect()
    assert {row.narrative_source for row in narratives} == {"template"}
    assert all(
        row.narrative in row.prompt and ".txt ---\n" in row.prompt for row in narratives
    )
