"""Tests for the built-in reports on the sample tables, using reference SQL where possible, otherwise held-out rows."""

import zlib

import pytest

from moodgrid.llm import queries, queries_sql
from moodgrid.llm.chat import ChatFormat
from moodgrid.llm.tables import CorpusTables
from tests.compare import assert_same_rows, run_sql


def conversation_digests(spark, data_dir):
    return queries.conversation_digests(
        CorpusTables(spark, data_dir).conversations, ChatFormat.load()
    )


EXPECTED_SQL = {
    conversation_digests: queries_sql.CONVERSATION_DIGESTS,
    queries.document_quality: queries_sql.QUALITY_MEASURES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


def join_ground_truth(report, data_dir):
    ground_truth = run_sql(
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id)", data_dir
    ).to_pandas()
    result = report.toPandas()
    assert sorted(result.doc_id) == sorted(ground_truth.doc_id)
    return result.merge(ground_truth, on="doc_id")


@pytest.mark.parametrize("report", EXPECTED_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, corpus_dir, report):
    expected = run_sql(EXPECTED_SQL[report], corpus_dir)
    assert_same_rows(report(spark, corpus_dir).select(*expected.column_names), expected)


def test_quality_predictions_match_labels(spark, medium_dir):
    result = join_ground_truth(queries.document_quality(spark, medium_dir), medium_dir)
    assert not result.kept[result.base_failed].any()
    eligible = result[~result.base_failed]
    assert eligible.kept[eligible.quality == 1].mean() >= 0.98
    assert eligible.kept[eligible.quality == 0].mean() <= 0.02
    assert eligible.kept[eligible.quality.isna()].mean() == pytest.approx(
        eligible.quality.mean(), abs=0.03
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    result = join_ground_truth(
        queries.document_languages(spark, medium_dir), medium_dir
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    result = join_ground_truth(queries.document_toxicity(spark, data_dir), data_dir)
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out = result[result.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01


def test_document_shards_are_balanced_with_contiguous_slots(spark, medium_dir):
    result = join_ground_truth(queries.document_shards(spark, medium_dir), medium_dir)
    assert list(result["size"]) == [len(text.encode()) + 1 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    shards = result.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [result["size"].sum() / 8] * 8, rel=0.05
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)
