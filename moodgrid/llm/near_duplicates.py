"""Near-duplicate detection with bottom-k MinHash sketches.

An inverted index over the sketch values generates candidates. These are compared in tiles of bounded size, filtered
by overlap, the union-sketch estimate and exact Jaccard similarity, and each tile emits only the groups it merged.
Document pairs are never materialized as rows, so the cost of a duplicate group is linear in its size.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Prefix filtering: similar sketches overlap so much that they must share one of each sketch's rarest values. Only
   those values are indexed, which keeps boilerplate out of the posting lists.
3. Each posting list nominates its most typical member. Each document is compared with the best nominee among its
   lists, its *anchor* (the ``home`` column).
4. Posting lists that still span multiple groups and multiple tiles are resolved exactly by comparing pairs of blocks.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodgrid.llm.batches import to_list_array, make_text_udf
from moodgrid.llm.bottom_k import SimilarityOptions, Tile, shingle_sets
from moodgrid.llm.frames import join_narrow, with_fields
from moodgrid.operators.graph import connected_components
from moodgrid.operators.joins import shuffle_join, skew_aware_join
from moodgrid.session import materialize

# Approximate fixed cost of comparing a document, in shingles, added to its own shingle count.
_DOCUMENT_WEIGHT = 1_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    block_weight: int = 500_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms a single shingle;
    a null or blank text has none and matches nothing. ``block_weight`` is the approximate number of shingles in half
    a tile and does not affect the result. For duplicate ``doc_id`` values, the row with the most shingles is used.
    A null ``doc_id`` matches nothing and is kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(_hash_shingles(docs, similarity, similarity.sketch_size))
    members = materialize(_with_canonical_ids(sketches))
    canonical_docs = members.filter(col("doc_id") == col("original")).select(
        "doc_id", "fingerprint"
    )
    canonical_sketches = join_narrow(
        sketches, canonical_docs, "semi", canonical_docs.columns
    )
    postings = materialize(_build_inverted_index(canonical_sketches, similarity))

    anchored = materialize(
        _assign_blocks(
            _with_anchors(postings).join(members, "doc_id"), ["home"], block_weight
        )
    )
    full_sets = _hash_shingles(
        join_narrow(
            docs, anchored.select("doc_id", col("fingerprint").alias("wanted")), "inner"
        ),
        similarity,
    )
    sets = materialize(
        full_sets.filter(col("fingerprint") == col("wanted"))
        .select("doc_id", "hashes")
        .distinct()
    )

    anchor_edges = _compare(_assign_anchor_tiles(anchored), sets, similarity)
    roots = anchor_edges.selectExpr("tile AS block", "label AS doc_id", "root")
    labelled = anchored.join(roots, ["block", "doc_id"], "left")
    labelled = labelled.select(
        "doc_id",
        "n_shingles",
        "home",
        "block",
        coalesce("root", "doc_id").alias("label"),
    )
    remaining_edges = _compare(
        _assign_remaining_tiles(postings, labelled, sets, similarity, block_weight),
        sets,
        similarity,
    )

    edges = anchor_edges.union(remaining_edges)
    components = connected_components(
        edges.selectExpr("least(label, root) AS a", "greatest(label, root) AS b")
    )
    component_id = coalesce("component", "original", "doc_id")
    return skew_aware_join(
        members, components.withColumnRenamed("node", "original"), "original", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_near_duplicates`` marked as duplicates in ``groups``."""
    return join_narrow(docs, groups.filter(~col("kept")).select("doc_id"), "anti")


def _hash_shingles(
    docs: DataFrame, similarity: SimilarityOptions, max_hashes: int | None = None
) -> DataFrame:
    """Replace ``text`` with its shingle count, 128-bit fingerprint and ``max_hashes`` smallest hashes (all if None)."""

    def compute_sketches(texts: pa.LargeStringArray) -> dict:
        sets = shingle_sets(texts, similarity.shingle_words)
        sketches = [hashes[:max_hashes] for hashes in sets]
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                (hashlib.sha256(hashes).digest()[:16] for hashes in sets), pa.binary()
            ),
            "hashes": to_list_array(
                np.concatenate([np.empty(0, np.int64), *sketches]),
                np.fromiter(map(len, sketches), np.int64),
            ),
        }

    schema = "n_shingles bigint, fingerprint binary, hashes array<bigint>"
    return with_fields(docs, make_text_udf(compute_sketches, schema)("text")).drop(
        "text"
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Map each document to ``original``, the smallest id with the same shingle set; null without an id or shingles."""
    documents = sketches.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "fingerprint")).alias("set")
    )
    documents = documents.select("doc_id", "set.*")
    min_ids = (
        documents.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"))
    )
    joined = skew_aware_join(documents, min_ids, "fingerprint", "left")
    return joined.withColumn(
        "original", when(col("doc_id").isNotNull(), col("original"))
    )


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return (doc_id, typicality, value) postings. Typicality sums the frequencies of a sketch's shared values.

    A sketch of n values shares at least s with any match, so both have a shared value among their n - s + 1 rarest.
    Values unique to one sketch are the rarest of all and need no posting list.
    """
    n_values = size("hashes")
    min_overlap = ceil(n_values * similarity.min_shared / similarity.sketch_size).cast(
        "int"
    )
    postings = sketches.select(
        "doc_id", min_overlap.alias("needed"), explode("hashes").alias("value")
    )
    frequencies = (
        postings.groupBy("value")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    shared_values = (
        skew_aware_join(postings, frequencies, "value")
        .groupBy("doc_id", "needed")
        .agg(
            sort_array(collect_set(struct("length", "value"))).alias("lists"),
            F.sum("length").alias("typicality"),
        )
    )
    prefix = F.slice(
        "lists.value", 1, greatest(size("lists") - col("needed") + 1, lit(0))
    )
    return shared_values.select("doc_id", "typicality", explode(prefix).alias("value"))


def _with_anchors(postings: DataFrame) -> DataFrame:
    """Return the anchor (``home``) of each document that shares a posting list with another document."""
    list_anchors = postings.groupBy("value").agg(
        F.max(struct("typicality", "doc_id")).alias("elected"),
        count("*").alias("length"),
    )
    candidates = skew_aware_join(
        postings, list_anchors.filter(col("length") > 1), "value"
    )
    return candidates.groupBy("doc_id").agg(F.max("elected")["doc_id"].alias("home"))


def _assign_blocks(
    documents: DataFrame, keys: list[str], block_weight: int
) -> DataFrame:
    """Add a ``block`` id that hash-partitions each key's documents into blocks of about ``block_weight``."""
    n_parts = ceil(F.sum(col("n_shingles") + _DOCUMENT_WEIGHT) / block_weight).alias(
        "n_parts"
    )
    with_counts = skew_aware_join(
        documents, documents.groupBy(*keys).agg(n_parts), keys
    )
    return with_counts.withColumn(
        "block", xxhash64(*keys, pmod(xxhash64("doc_id"), "n_parts"))
    ).drop("n_parts")


def _assign_anchor_tiles(anchored: DataFrame) -> DataFrame:
    """Create one tile per block, with the anchor first so that all blocks of a large group get the same label."""
    members = anchored.select(
        col("block").alias("tile"),
        "home",
        explode(array("doc_id", "home")).alias("doc_id"),
    )
    return members.distinct().selectExpr(
        "tile", "doc_id", "doc_id AS label", "doc_id = home AS leads"
    )


def _assign_remaining_tiles(
    postings: DataFrame,
    labelled: DataFrame,
    sets: DataFrame,
    similarity: SimilarityOptions,
    block_weight: int,
) -> DataFrame:
    """Create two-block tiles covering all documents that share a posting list and may have an undetected match.

    Documents already merged into their anchor's group get separate blocks. Those in a list's main group need no
    comparison with each other, so the number of tiles scales with the documents outside that group.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    labelled_postings = postings.join(labelled, "doc_id")
    summaries = labelled_postings.groupBy("value").agg(
        (has_multiple_values("label") & has_multiple_values("block")).alias("is_open"),
        F.max(struct("typicality", "label"))["label"].alias("main_group"),
    )
    unresolved = materialize(
        skew_aware_join(labelled_postings, summaries.filter("is_open"), "value")
    )
    documents = _prune_candidates(
        unresolved.select(*labelled.columns).distinct(), sets, similarity
    )
    documents = documents.withColumn("is_settled", col("label") == col("home"))
    doc_blocks = materialize(
        _assign_blocks(documents, ["home", "is_settled"], block_weight)
    )

    block_postings = unresolved.select("doc_id", "value", "main_group").join(
        doc_blocks, "doc_id"
    )
    is_main = col("is_settled") & (col("label") == col("main_group"))
    blocks = block_postings.select(
        "value", "block", is_main.alias("is_main")
    ).distinct()
    other_blocks = blocks.filter(~col("is_main")).select(
        "value", col("block").alias("other")
    )
    pairs = shuffle_join(blocks, other_blocks, "value").select(
        sort_array(array("block", "other")).alias("pair")
    )
    tiles = pairs.distinct().select(
        xxhash64("pair").alias("tile"), explode(array_distinct("pair")).alias("block")
    )
    return shuffle_join(tiles, doc_blocks, "block").select(
        "tile", "doc_id", "label", lit(False).alias("leads")
    )


def _prune_candidates(
    documents: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Drop documents with too many unshared shingles to reach the similarity threshold with any other candidate.

    This avoids pairwise comparison of the many pages generated from one template. Documents in a block are similar,
    so shingle counts are pre-aggregated per block, which collapses each shared shingle to one row.
    """

    def count_docs_per_shingle(block: pa.Table) -> pa.Table:
        hashes = block["hashes"].combine_chunks()
        distinct, first_indices, counts = np.unique(
            hashes.flatten().to_numpy(), return_index=True, return_counts=True
        )
        first_doc_ids = block["doc_id"].take(
            hashes.value_parent_indices().take(first_indices)
        )
        return pa.table(
            {"hash": distinct, "doc_id": first_doc_ids, "n_holders": counts}
        )

    blocks = sets.join(documents.select("doc_id", "block"), "doc_id").groupBy("block")
    block_counts = blocks.applyInArrow(
        count_docs_per_shingle, "hash bigint, doc_id bigint, n_holders bigint"
    )
    totals = block_counts.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n_holders").alias("n_holders")
    )
    unshared = (
        totals.filter(col("n_holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("n_unshared"))
    )
    n_shared = col("n_shingles") - coalesce("n_unshared", lit(0))
    with_counts = documents.join(unshared, "doc_id", "left")
    return with_counts.filter(
        100 * n_shared >= similarity.percent * col("n_shingles")
    ).drop("n_unshared")


def _compare(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Compare documents within the tiles assigned by ``seats`` and materialize (tile, label, root) per merged label."""

    def merge_labels(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
        hashes = tile["hashes"].combine_chunks()
        labels = tile["label"].to_numpy()
        roots = Tile(
            hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy(), similarity
        ).connect(labels)
        _, first_indices = np.unique(labels, return_index=True)
        changed = first_indices[labels[first_indices] != roots[first_indices]]
        return pa.table(
            {
                "tile": tile["tile"][: len(changed)],
                "label": labels[changed],
                "root": roots[changed],
            }
        )

    tile_docs = shuffle_join(seats, sets, "doc_id")
    return materialize(
        tile_docs.groupBy("tile").applyInArrow(
            merge_labels, "tile bigint, label bigint, root bigint"
        )
    )
