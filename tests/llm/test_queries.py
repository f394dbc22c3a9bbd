"""Test the built-in queries and the corpus pipeline on the sample tables."""

from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from riskframe.llm import queries, queries_sql
from riskframe.llm.cli import main
from riskframe.llm.pieces import PieceModel
from riskframe.runtime import materialize
from riskframe.sources.tables import load_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_matches_sql, brute_force_auc, collect_by_key


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.jaccard_classes, queries_sql.JACCARD_CLASSES),
    ],
    ids=["nearest_vectors", "jaccard_classes"],
)
def test_query_matches_sql(spark, small_dir, query, statement):
    assert_matches_sql(query(spark, small_dir), statement, small_dir)


def test_license_phrases_match_sql_and_preserve_labels(spark, medium_dir):
    result = queries.licenses(spark, medium_dir)
    assert_matches_sql(
        result.drop("labels", "score"), queries_sql.LICENSE_PHRASES, medium_dir
    )
    rows = result.where("labels != ''").collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and row.score >= 0.9
        for row in rows
    )
    assert {"mit", "apache-2.0"} <= {row.labels for row in rows}


def test_unigram_scores_match_sql_and_model_outperforms_baseline(spark, medium_dir):
    result = queries.language_model_scores(spark, medium_dir)
    assert_matches_sql(
        result.drop("score", "perplexity"), queries_sql.UNIGRAM_SCORES, medium_dir
    )
    score, base_score = (
        result.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_auc"),
    [(queries.toxicity, "toxic", 4, 2, 0.9), (queries.quality, "quality", 5, 0, 0.98)],
)
def test_classifiers_meet_minimum_held_out_auc(
    spark, medium_dir, query, label, folds, fold, least_auc
):
    results = collect_by_key(query(spark, medium_dir), "doc_id")
    assert len(results) == load_table(spark, medium_dir, "documents").count()
    for doc_id, row in results.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in load_table(spark, medium_dir, "labels").collect()
        if results[row.doc_id].held_out
    ]
    assert (
        brute_force_auc(
            [row[label] for row in held_out],
            [results[row.doc_id].score for row in held_out],
        )
        >= least_auc
    )


def test_documents_quoting_benchmark_items_are_contaminated(spark, medium_dir):
    items = load_table(spark, medium_dir, "benchmark").collect()
    results = collect_by_key(queries.benchmark_leaks(spark, medium_dir), "doc_id")
    for doc in load_table(spark, medium_dir, "documents").collect():
        assert {item.item_id for item in items if item.text in doc.text} <= set(
            results[doc.doc_id].item_ids
        )
    assert 0 < sum(row.contaminated for row in results.values()) < 0.05 * len(results)


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    samples = (
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    docs = make_documents(
        spark,
        [
            *map(tuple, samples),
            tuple(samples[0]),
            *enumerate(EDGE_CASE_TEXTS, 1000),
            (None, None),
        ],
    )
    # Append a truncated UTF-8 sequence to one text.
    docs = docs.withColumn(
        "text", expr("if(doc_id = 1005, concat(text, string(X'C3')), text)")
    )
    columns, row_counts = docs.columns, [docs.count()]
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        row_counts.append(docs.count())
    assert (
        row_counts == sorted(set(row_counts), reverse=True)
        and row_counts[-1] > row_counts[0] / 2
    )

    docs_by_text = collect_by_key(docs, "text")
    items = load_table(spark, small_dir, "benchmark").collect()
    assert not any(item.text in text for item in items for text in docs_by_text)
    tokens = collect_by_key(tokenize(spark, docs, small_dir), "doc_id")
    processor = PieceModel.load().processor
    assert {n: row.token_ids for n, row in tokens.items()} == {
        r.doc_id: processor.encode(t) for t, r in docs_by_text.items()
    }


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [("near_duplicates", 8), ("decontamination", 9), ("sentencepiece", 9)],
)
def test_downstream_stages_handle_edge_case_rows(spark, small_dir, stage, n_kept):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, (3, EDGE_CASE_TEXTS[3])])
    # Append a truncated UTF-8 sequence to one text.
    docs = docs.withColumn(
        "text", expr("if(doc_id = 5, concat(text, string(X'C3')), text)")
    )
    assert (
        len(
            dict(corpus_pipeline.STAGES)[stage](spark, docs, small_dir)
            .select("doc_id")
            .collect()
        )
        == n_kept
    )


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(Path(small_dir, name)).slice(0, 0), tmp_path / name
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.isEmpty()


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    main(
        [
            "chat-perspectives",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "examples"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "examples"))
    speakers = (
        load_table(spark, small_dir, "conversations")
        .where("role != 'system'")
        .select("conv_id", "role")
    )
    assert sorted(output_df.select("conv_id", "perspective").collect()) == sorted(
        speakers.distinct().collect()
    )
