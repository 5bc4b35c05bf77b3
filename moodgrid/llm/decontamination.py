"""Benchmark decontamination: find passages in training documents that also occur in test items.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it for the
benchmark's phrases. Document text is never shuffled, and when many documents share a passage, each shard only
processes its local occurrences.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from moodgrid.llm.batches import (
    ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    make_text_udf,
)
from moodgrid.llm.columns import let, text_or_empty
from moodgrid.llm.fm_index import FMIndex
from moodgrid.llm.frames import replace_spans, join_narrow, with_fields

_SPAN_TYPE = (
    "struct<start_word: bigint, end_word: bigint, start_byte: bigint, end_byte: bigint>"
)
_OCCURRENCES_SCHEMA = (
    f"n_words bigint, spans array<{_SPAN_TYPE}>, item_ids array<string>"
)
_ITEM_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Phrases:
    """Word n-grams of benchmark items, stored as slices of ``word_ids``, each with an index into ``item_ids``."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        words = Words.of(
            items["text"].cast(pa.large_string()).combine_chunks(), ALPHANUMERIC
        )
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        return cls(
            words.vocabulary,
            words.ids,
            starts,
            lengths[item_idx],
            item_idx,
            items["item_id"].combine_chunks(),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 1 << 22,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row per ``doc_id`` with the spans that match a phrase in ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item's phrases are its
    n-grams of ``window`` words, or the whole item if it is shorter. The output columns are ``n_words``, the merged
    ``spans`` to remove (half-open ranges, in words and in UTF-8 bytes), ``n_hit`` (the number of words in those
    spans), the sorted distinct ``item_ids`` as strings, and ``contaminated``.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``; each block requires one scan of the
    documents. A shard holds about ``shard_bytes`` of whole texts, or one longer text. Null and empty texts have no
    words. Items with a null id still match but are omitted from ``item_ids``. Rows with the same ``doc_id``,
    including null, are treated as duplicates of one document.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        phrases = docs.sparkSession.sparkContext.broadcast(
            Phrases.of(block_items.toArrow(), window)
        )
        search_udf = make_text_udf(
            lambda shard: _search_shard(shard, phrases.value),
            _OCCURRENCES_SCHEMA,
            shard_bytes,
        )
        matches = with_fields(docs.select("doc_id", "text"), search_udf("text"))
        return matches.select(
            "doc_id", "n_words", "item_ids", merge_spans(col("spans")).alias("spans")
        )

    block_results = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    merged = block_results.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        merge_spans(flatten(collect_set("spans"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return merged.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``."""
    return join_narrow(docs, findings.filter("contaminated").select("doc_id"), "anti")


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the spans flagged by ``find_contamination`` from ``text``, keeping all rows of ``docs``."""
    return replace_spans(docs, findings.filter("contaminated"), "")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends separately and splitting at each gap."""

    def sort_endpoints(side: str) -> Column:
        return sort_array(
            transform(
                spans,
                lambda span: struct(
                    *(span[f"{side}_{unit}"].alias(unit) for unit in ("word", "byte"))
                ),
            )
        )

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(ends, i - 1)["word"] < get(starts, i)["word"], lit(True)
            )

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_before(i)),
            F.filter(ends, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: struct(
                start["word"], end["word"], start["byte"], end["byte"]
            ).cast(_SPAN_TYPE),
        )

    return let(
        sort_endpoints("start"),
        lambda starts: let(sort_endpoints("end"), lambda ends: merge(starts, ends)),
    )


def _search_shard(texts: pa.LargeStringArray, phrases: Phrases) -> dict:
    """Index one shard and return each text's word count, matching spans and matching benchmark item ids."""
    words = Words.of(texts, ALPHANUMERIC)
    n_texts = len(texts)
    # Terminate each text with a unique sentinel so that matches cannot cross document boundaries.
    index = FMIndex(
        np.insert(words.ids + n_texts, words.bounds[1:], np.arange(n_texts))
    )
    shard_word_ids = (
        pc.index_in(phrases.vocabulary, value_set=words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    symbols = np.where(shard_word_ids < 0, -1, shard_word_ids + n_texts)[
        phrases.word_ids
    ]
    first_rows, n_rows = index.search(symbols, phrases.starts, phrases.lengths)

    # Identical phrases from different items share index rows, so deduplicate them and locate each once.
    hits = np.flatnonzero(n_rows)
    matches, inverse = np.unique(
        np.stack([first_rows, n_rows, phrases.lengths])[:, hits],
        axis=1,
        return_inverse=True,
    )
    match_idx = np.repeat(np.arange(matches.shape[1]), matches[1])
    positions = index.locate(concat_ranges(matches[0], matches[1]))
    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    match_idx = match_idx[sort_order]
    doc_idx = np.searchsorted(words.bounds[1:] + np.arange(n_texts), positions)
    start_words = positions - doc_idx
    end_words = start_words + matches[2][match_idx]
    spans = {
        "start_word": start_words - words.bounds[doc_idx],
        "end_word": end_words - words.bounds[doc_idx],
        "start_byte": words.starts[start_words],
        "end_byte": words.ends[end_words - 1],
    }
    hit_docs, hit_items = _join_pairs(
        np.stack([doc_idx, match_idx]), np.stack([inverse.ravel(), phrases.items[hits]])
    )
    return {
        "n_words": words.counts,
        "spans": to_list_array(
            pa.record_batch(spans).to_struct_array(),
            np.bincount(doc_idx, minlength=n_texts),
        ),
        "item_ids": _collect_item_ids(phrases.item_ids, hit_docs, hit_items, n_texts),
    }


def _join_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join ``left`` pairs (a, b) to ``right`` pairs (b, c) on b and return the sorted distinct pairs (a, c)."""
    (sources, left_keys), (right_keys, targets) = np.unique(left, axis=1), np.unique(
        right, axis=1
    )
    n_targets = np.bincount(right_keys)
    matched_targets = targets[
        concat_ranges(lengths_to_offsets(n_targets)[left_keys], n_targets[left_keys])
    ]
    return np.unique(
        np.stack([np.repeat(sources, n_targets[left_keys]), matched_targets]), axis=1
    )


def _collect_item_ids(
    item_ids: pa.Array, doc_idx: np.ndarray, item_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    matched_ids = item_ids.take(item_idx)
    is_not_null = matched_ids.is_valid().to_numpy(zero_copy_only=False)
    return to_list_array(
        matched_ids.drop_null(), np.bincount(doc_idx[is_not_null], minlength=n_texts)
    )
