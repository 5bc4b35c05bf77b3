"""Tests for the FM-index and contaminated span detection, checked against brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodgrid.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from moodgrid.llm.fm_index import FMIndex, suffix_array
from moodgrid.llm.tables import BENCHMARK_SCHEMA
from tests.llm.texts import words
from tests.rows import values

SYMBOLS = st.lists(st.sampled_from([1, 2, 70_000]), max_size=40)


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 6), st.sampled_from([0, 5]))
def test_suffix_array_is_sorted(symbols, repeats, last_symbol):
    text = [*symbols * repeats, last_symbol]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    SYMBOLS,
    st.integers(1, 6),
    st.lists(st.sampled_from([1, 2, 70_000]), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, repeats, phrase, sample_rate):
    text = [*symbols * repeats, 0]
    index = FMIndex(np.array(text), sample_rate)
    query = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first,), (count,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "block_bytes": 250}],
    ids=["whole", "shards and blocks"],
)
def test_contamination_matches_brute_force(make, documents, sizes):
    texts = [words(n, 3 * n, 4) for n in range(40)]
    items = [words(-n, n % 7, 4) for n in range(2, 14) if n != 8]
    benchmark = make.table(
        BENCHMARK_SCHEMA,
        *((n, "; ".join(item).upper()) for n, item in enumerate(items)),
    )
    for row in find_contamination(
        documents(*map(" ".join, texts)), benchmark, window=4, **sizes
    ).collect():
        text = texts[row.doc_id]
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item in enumerate(items):
            width = min(len(item), 4)
            ngrams = [
                item[pos : pos + width] for pos in range(len(item) - width + 1) if item
            ]
            for pos in range(len(text)):
                if text[pos : pos + width] in ngrams:
                    matched_positions.update(range(pos, pos + width))
                    matched_item_ids.add(str(item_id))
        assert [
            pos for span in row.spans for pos in range(span.start_word, span.end_word)
        ] == sorted(matched_positions)
        assert all(a.end_word < b.start_word for a, b in zip(row.spans, row.spans[1:]))
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            len(text),
            len(matched_positions),
            sorted(matched_item_ids),
            bool(matched_positions),
        )


def test_removes_contaminated_spans_and_documents(make):
    rows = [
        (1, "Été: one, TWO three! é one two"),
        (2, "ends with one"),
        (3, "two begins"),
        (4, None),
        (None, "one two"),
    ]
    docs = (
        make.table("doc_id bigint, text string", *rows, rows[0])
        .selectExpr("*", "7 AS spans", "8 AS doc")
        .coalesce(1)
    )
    findings = find_contamination(
        docs,
        make.table(BENCHMARK_SCHEMA, (None, "one two"), (5, "two three"), (6, None)),
    )
    assert values(findings.filter("contaminated"), "doc_id", "n_hit", "item_ids") == [
        (None, 2, []),
        (1, 5, ["5"]),
    ]
    assert values(drop_contaminated(docs, findings)) == [
        (*row, 7, 8) for row in rows[1:4]
    ]
    expected = [(None, ""), (1, "Été: ! é "), (1, "Été: ! é "), *rows[1:4]]
    assert values(remove_contaminated_spans(docs, findings)) == [
        (*row, 7, 8) for row in expected
    ]


def test_long_run_of_repeated_word_yields_single_span(make, documents):
    findings = find_contamination(
        documents("la " * 200_000), make.table(BENCHMARK_SCHEMA, (1, "la " * 500))
    )
    assert [(row.n_hit, len(row.spans)) for row in findings.collect()] == [(200_000, 1)]


def test_handles_empty_input(make, documents):
    assert (
        find_contamination(
            documents(), make.table(BENCHMARK_SCHEMA, (1, "a"))
        ).collect()
        == []
    )
    findings = find_contamination(documents("a b", None), make.table(BENCHMARK_SCHEMA))
    assert values(findings, "n_words", "contaminated") == [(0, False), (2, False)]
