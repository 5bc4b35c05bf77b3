"""Tests for the output of each pipeline stage, using the sample corpus plus edge-case rows."""

import pytest

import corpus_pipeline
from moodgrid.llm import queries_sql
from moodgrid.llm.tables import CorpusTables
from moodgrid.session import materialize
from tests.compare import run_sql
from tests.rows import values


def run_stages(spark, docs, data_dir) -> dict:
    results = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


def ids(df) -> set[int]:
    return set(values(df, "doc_id"))


def select_doc_ids(sql: str, condition: str, data_dir) -> set[int]:
    return set(
        run_sql(f"SELECT doc_id FROM ({sql}) WHERE {condition}", data_dir)[
            "doc_id"
        ].to_pylist()
    )


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    return run_stages(spark, CorpusTables(spark, corpus_dir).documents, corpus_dir)


def test_only_last_stage_changes_schema_or_row_contents(results):
    *upstream_dfs, final_df = results.values()
    assert all(
        df.dtypes == upstream_dfs[0].dtypes and df.subtract(upstream_dfs[0]).isEmpty()
        for df in upstream_dfs
    )
    assert final_df.columns == [*upstream_dfs[0].columns, "shard", "slot"]


def test_drops_toxic_documents(results, corpus_dir):
    removed_ids = ids(results["documents"]) - ids(results["toxicity"])
    toxic_ids, non_toxic_ids = (
        select_doc_ids("FROM labels", f"toxic = {label}", corpus_dir)
        for label in (1, 0)
    )
    assert (
        len(removed_ids & toxic_ids) > len(toxic_ids) / 2
        and not removed_ids & non_toxic_ids
    )


def test_keeps_one_document_per_near_duplicate_group(results, corpus_dir):
    input_cte = f"WITH documents AS (FROM documents WHERE doc_id IN {sorted(ids(results['toxicity']))})"
    groups_sql = f"{input_cte} FROM ({queries_sql.NEAR_DUPLICATE_GROUPS.replace('>= 85', '>= 80')})"
    assert (
        ids(results["near_duplicates"])
        == select_doc_ids(groups_sql, "kept", corpus_dir)
        < ids(results["toxicity"])
    )


def test_drops_contaminated_documents(results, corpus_dir):
    contaminated_ids = select_doc_ids(
        queries_sql.BENCHMARK_CONTAMINATION, "contaminated", corpus_dir
    )
    input_df = results["near_duplicates"]
    assert (
        ids(results["decontamination"])
        == ids(input_df) - contaminated_ids
        < ids(input_df)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, "s t u v w x y z", None),
            (1, None, None),
            (2, "c d", "s"),
            (2, "c d", "s"),
        ],
    ],
)
def test_handles_empty_input_nulls_duplicates_and_column_name_collisions(
    spark, make, corpus_dir, rows
):
    extra_cols = ["doc", "kept", "position", "predicted", "toxic", "size", "spans"]
    docs = make.table("doc_id bigint, text string, source string", *rows).selectExpr(
        "*", *(f"7 AS {n}" for n in extra_cols)
    )
    sharded = run_stages(spark, docs.withColumn("doc_id", -docs.doc_id), corpus_dir)[
        "sharding"
    ]
    assert set(values(sharded, "text", *extra_cols)) == {
        (text, *[7] * len(extra_cols)) for _, text, _ in rows if text
    }
