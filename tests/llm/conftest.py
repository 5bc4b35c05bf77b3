"""Fixtures for the corpus operators: small inline tables, and the input tables with edge-case rows added."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, EDGE_CASE_TURNS, EDGE_CASE_URLS


@pytest.fixture(scope="session")
def documents(make):
    """Return a factory that builds a multi-partition DataFrame of texts, with ``doc_id`` starting at 0."""
    return lambda *texts: make.table(
        "doc_id bigint, text string", *enumerate(texts)
    ).repartition(3)


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_ids = range(10_000, 10_000 + len(EDGE_CASE_TEXTS))
    benchmark_items = [
        (900, None),
        (901, "?!"),
        (902, "B, c"),
        (902, "B, c"),
        (10, "ÉTÉ"),
        (9, "b c"),
    ]
    records_by_table = {
        "documents": [
            {"doc_id": n, "text": text, "source": [None, "", "é"][n % 3]}
            for n, text in zip(edge_case_ids, EDGE_CASE_TEXTS)
        ],
        "labels": [
            {"doc_id": n, "quality": [None, 0, 1][n % 3], "toxic": [0, None][n % 2]}
            for n in edge_case_ids
        ],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in benchmark_items
        ],
        "pages": [
            {"page_id": -n, "url": url} for n, url in enumerate(EDGE_CASE_URLS, 1)
        ],
        "conversations": [
            dict(zip(("conv_id", "turn", "role", "text"), turn))
            for turn in EDGE_CASE_TURNS
        ],
    }
    for name, records in records_by_table.items():
        source_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(records, source_table.schema)]
        )
        pq.write_table(combined_table, data_dir / f"{name}.parquet")
    return str(data_dir)
