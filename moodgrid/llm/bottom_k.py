"""Shingle sets and bottom-k sketches (Cohen, 1997; Broder, 1997), computed and compared within a single task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from moodgrid.llm.batches import (
    NOT_SPACE,
    Words,
    lengths_to_offsets,
    hash_words,
    concat_ranges,
    mix64,
)

_SHINGLE_FACTOR = np.uint64(1_000_000_007)


@dataclass(frozen=True)
class SimilarityOptions:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketches are only used to prune candidate pairs, with
    a false negative rate of at most ``miss_rate`` for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    @cached_property
    def min_shared(self) -> int:
        """Minimum shared hashes in the bottom-k of a pair's union, keeping the binomial tail within ``miss_rate``."""
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        threshold = next(
            n for n, probability in enumerate(cdf) if probability > self.miss_rate
        )
        if not threshold:
            raise ValueError(
                f"Sketches of {k} values are too small for a similarity of {self.percent}%"
            )
        return threshold


def shingle_sets(texts: pa.LargeStringArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles. A shorter text is one shingle."""
    words = Words.of(texts, NOT_SPACE)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_words(words.vocabulary)[
        words.ids
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = hashes * _SHINGLE_FACTOR + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes).view(np.int64)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


class Tile:
    """A bounded batch of non-empty shingle sets, with an inverted index over their sketches."""

    def __init__(
        self, hashes: np.ndarray, sizes: np.ndarray, similarity: SimilarityOptions
    ):
        self._similarity = similarity
        self._sizes = sizes.astype(np.int64)
        self._bounds = lengths_to_offsets(sizes)
        # Map hashes to dense, order-preserving ids that index into the scratch lookup array.
        unique_hashes, self._ids = np.unique(hashes, return_inverse=True)
        self._marks = np.zeros(len(unique_hashes) + 1, np.int32)
        self._kept = np.minimum(self._sizes, similarity.sketch_size)
        sketch_ids = self._ids[concat_ranges(self._bounds[:-1], self._kept)]
        self._sketches = np.full(
            (len(sizes), similarity.sketch_size), len(unique_hashes)
        )
        self._sketches[np.arange(similarity.sketch_size) < self._kept[:, None]] = (
            sketch_ids
        )
        self._list_lengths = np.bincount(sketch_ids)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._list_members = np.repeat(np.arange(len(sizes)), self._kept)[
            np.argsort(sketch_ids)
        ]

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Merge the clusters of similar sets under the first set's label. Pairs within a cluster are skipped."""
        labels = labels.copy()
        for row in range(len(labels) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            for predicate in (
                self._overlapping,
                self._estimated_similar,
                self._similar,
            ):
                if len(candidates):
                    candidates = candidates[predicate(row, candidates)]
            if len(candidates):
                in_cluster = np.isin(labels, labels[np.append(candidates, row)])
                labels[in_cluster] = labels[in_cluster.argmax()]
        return labels

    def _overlapping(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check which candidates appear in enough of the posting lists for the sketch of ``row``."""
        sketch = self._sketches[row, : self._kept[row]]
        postings = self._list_members[
            concat_ranges(self._list_starts[sketch], self._list_lengths[sketch])
        ]
        overlaps = np.bincount(postings, minlength=len(self._sizes))[candidates]
        return self._enough(overlaps, np.maximum(self._kept[candidates], len(sketch)))

    def _estimated_similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check the estimated Jaccard similarity: the shared fraction of the k smallest hashes in the union."""
        k = self._similarity.sketch_size
        sketch = self._sketches[row, : self._kept[row]]
        row_ranks = self._looked_up(
            sketch, np.arange(1, len(sketch) + 1), self._sketches[candidates]
        )
        overlap = np.cumsum(row_ranks > 0, axis=1)
        in_sample = (row_ranks > 0) & (row_ranks + np.arange(1, k + 1) - overlap <= k)
        return self._enough(
            in_sample.sum(axis=1),
            np.minimum(len(sketch) + self._kept[candidates] - overlap[:, -1], k),
        )

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check the exact Jaccard similarity of the full sets against the threshold."""
        sizes = self._sizes[candidates]
        shingle_ids = self._ids[self._bounds[row] : self._bounds[row + 1]]
        is_shared = self._looked_up(
            shingle_ids, 1, self._ids[concat_ranges(self._bounds[candidates], sizes)]
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * n_shared >= self._similarity.percent * (
            len(shingle_ids) + sizes - n_shared
        )

    def _enough(self, n_shared: np.ndarray, n_sampled: np.ndarray) -> np.ndarray:
        return (
            n_shared * self._similarity.sketch_size
            >= n_sampled * self._similarity.min_shared
        )

    def _looked_up(
        self, ids: np.ndarray, values: np.ndarray | int, query_ids: np.ndarray
    ) -> np.ndarray:
        """Look up ``query_ids`` in the mapping from ``ids`` to ``values``, returning 0 for missing ids."""
        self._marks[ids] = values
        result = self._marks[query_ids]
        self._marks[ids] = 0
        return result
