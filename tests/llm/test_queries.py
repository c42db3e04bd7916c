"""Integration tests for the queries and the pipeline on the stored corpus tables."""

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

import corpus_pipeline
from orderlens.llm import queries
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import table_path
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.llm.samples import documents
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import brute_force_components


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL, "documents"),
        (queries.top_k_search, queries.TOP_K_SEARCH_SQL, "embeddings"),
    ],
    ids=["exact_dedup", "top_k_search"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_dir, table)).create_view(table)
        expected = connection.sql(statement)
        result_df = query(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, medium_dir, query, label):
    scored_df = (
        query(spark, medium_dir)
        .filter("held_out")
        .join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(collect_rows(scored_df, label, "predicted"))
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert (
        confusion_matrix[0, 0] > confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )


def test_personal_data_lists_and_counts_known_formats(spark, small_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    for row in queries.personal_data(spark, small_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if not span.startswith("identifier")
            )
            == expected
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
    assert not texts


def stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_consumes_previous_output_despite_task_failures(spark, small_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost by the test")

    docs_df = queries.read_table(spark, small_dir, "documents")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    filtered_df, exact_dedup_df, near_dedup_df, mixed_df, packed_df = stage_results(
        spark, flaky_df, small_dir
    )
    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, exact_dedup_df, near_dedup_df, mixed_df)
    )
    labelled_df = queries.read_table(spark, small_dir, "labels").join(
        filtered_df, "doc_id", "left"
    )
    retention_rate = dict(
        collect_rows(labelled_df.groupBy("quality").agg(count("text") / count("*")))
    )
    assert retention_rate[1] >= 0.95 and retention_rate[0] <= 0.3

    max_ids = {
        text.encode().lower(): doc_id
        for doc_id, text in sorted(collect_rows(filtered_df, "doc_id", "text"))
    }
    assert sorted(collect_column(exact_dedup_df, "doc_id")) == sorted(max_ids.values())
    canonical_ids = {
        min_id
        for _, _, min_id in brute_force_components(
            collect_rows(exact_dedup_df, "doc_id", "text")
        )
    }
    assert sorted(collect_column(near_dedup_df, "doc_id")) == sorted(canonical_ids)
    assert set(collect_column(mixed_df, "doc_id")) < canonical_ids
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), mixed_df.select("doc_id")
    )
    baseline_df = corpus_pipeline.run(spark, small_dir)
    assert_same_rows(
        baseline_df.select("doc_id", "piece", "ids"),
        packed_df.select("doc_id", "piece", "ids"),
    )


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_stages_handle_edge_case_and_empty_input(spark, small_dir, request, name):
    docs_df = request.getfixturevalue(name)
    *stage_dfs, packed_df = stage_results(spark, docs_df, small_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert (
        packed_df.filter("piece = 0").count() == stage_dfs[-1].count()
        and packed_df.isEmpty() == docs_df.isEmpty()
    )
