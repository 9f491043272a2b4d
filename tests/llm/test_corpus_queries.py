"""Tests for the built-in queries on the sample corpus."""

import duckdb
import pytest

from mailtally.llm import queries
from mailtally.llm.corpus import read_corpus_table
from mailtally.queries import load_reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_components,
        queries.nearest_embeddings,
    ],
)
def test_queries_match_reference_sql(spark, small_export, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_export}/{name}.parquet'"
            )
        expected = connection.sql(load_reference_sql(query))
        result_df = query(spark, small_export)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def compute_positive_rates(
    spark, data_dir: str, query, label_col: str
) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each true label."""
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    return dict(held_out_df.groupBy(label_col).avg("predicted").collect())


def test_quality_scores_predict_held_out_labels(spark, large_export):
    positive_rates = compute_positive_rates(
        spark, large_export, queries.quality_scores, "quality"
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.95


def test_toxicity_scores_predict_held_out_labels(spark, large_export):
    """In the sample, 40% of toxic texts contain only rare insults, which have few labelled examples."""
    positive_rates = compute_positive_rates(
        spark, large_export, queries.toxicity_scores, "toxic"
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_contamination_flags_all_verbatim_matches_and_few_other_documents(
    spark, small_export
):
    items = [
        row.text
        for row in read_corpus_table(spark, small_export, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, small_export, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_export)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )


@pytest.mark.parametrize(
    "query",
    [queries.pseudonymised_documents, queries.shard_assignment, queries.source_mixture],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_export, capsys, query
):
    query(spark, small_export).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
