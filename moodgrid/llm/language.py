"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from moodgrid.llm.batches import (
    lengths_to_offsets,
    iter_text_slices,
    make_text_udf,
    utf8_bytes_and_offsets,
)
from moodgrid.llm.frames import with_fields
from moodgrid.llm.shipping import distribute_library
from moodgrid.session import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_WINDOW_CHARACTERS = 1 << 14
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
# 2^32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_probabilities`` has a row per language and a column per hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the posterior probability of each language for each text, computed from sparse n-gram counts."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for text_indices, buckets, counts in sparse_ngram_counts(texts):
            starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for lang_index, log_probs in enumerate(self.log_probabilities):
                scores[text_indices[starts], lang_index] += np.add.reduceat(
                    log_probs[buckets] * counts, starts
                )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def sparse_ngram_counts(
    texts: pa.LargeStringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, bucket, count) arrays for the character 1- to 4-grams of the lowercased texts.

    Each text is padded with a space on both sides. Characters are processed in windows so the working arrays fit in
    the CPU cache. Entries are sorted within each window, and the counts of a long text span several windows.
    """
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    texts = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    code_points = np.frombuffer(
        utf8_bytes_and_offsets(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    for start in range(0, len(code_points), _WINDOW_CHARACTERS):
        window = code_points[start : start + _WINDOW_CHARACTERS + _MAX_NGRAM_LENGTH - 1]
        first_text, end_text = np.searchsorted(
            offsets, [start + 1, start + len(window)]
        ) - [1, 0]
        lengths = np.diff(
            np.clip(offsets[first_text : end_text + 1] - start, 0, len(window))
        )
        text_keys = np.repeat(
            np.arange(end_text - first_text, dtype=np.uint32) << _BUCKET_BITS, lengths
        )
        hashes, keys = np.ones(len(window), np.uint32), []
        for i in range(_MAX_NGRAM_LENGTH):
            next_chars = window[i : i + _WINDOW_CHARACTERS]
            hashes = hashes[: len(next_chars)]
            hashes = (hashes ^ hashes >> 15 ^ next_chars) * _HASH_FACTOR
            in_same_text = (
                text_keys[: len(next_chars)] == text_keys[i : i + len(next_chars)]
            )
            keys.append(
                (text_keys[: len(next_chars)] | hashes >> 32 - _BUCKET_BITS)[
                    in_same_text
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        keys = keys.astype(np.int64)
        yield first_text + (keys >> _BUCKET_BITS), keys & _N_BUCKETS - 1, counts.astype(
            np.float64
        )


def fit_language_model(
    examples: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Fit the model on all examples with non-null ``text`` and ``lang``. Rows are not deduplicated.

    Each task emits one row per language and bucket. The matrix takes half a megabyte per language, so more than
    ``max_languages`` languages raises a ``ValueError``.
    """
    examples = examples.select("lang", "text").dropna()
    lang_counts = sorted(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    languages = tuple(lang for lang, _ in lang_counts)
    distribute_library()
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n double"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toArrow()
    counts = np.full((len(languages), _N_BUCKETS), smoothing)
    lang_indices = pc.index_in(
        totals["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    n_examples = np.array([n for _, n in lang_counts], np.float64)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(n_examples / n_examples.sum()), log_probabilities
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the model has no
    languages. Ties are broken by language name in ascending order. Each row is scored independently.
    """
    return with_fields(docs, _predict_language(docs, model, "text"))


def _predict_language(docs: DataFrame, model: LanguageModel, column: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.LargeStringArray) -> dict:
        posteriors = broadcast_model.value.posteriors(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(broadcast_model.value.languages).take(
            posteriors.argmax(axis=1)
        )
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        }

    return make_text_udf(predict, "lang_pred string, score double")(column)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_N_BUCKETS))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, buckets, counts in sparse_ngram_counts(texts):
                    np.add.at(totals[lang.as_py()], buckets, counts)
    for lang, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )
