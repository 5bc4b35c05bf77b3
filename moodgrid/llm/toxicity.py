"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

Toxic examples are scarce, so two independent models would differ mostly by chance on rare n-grams, and that noise
would outweigh the few informative words. The models therefore share their backoff distribution:

1. A bigram has a class-specific discounted count only if the classes differ significantly on it. These counts are
   log-scaled, so that a text with thousands of duplicates cannot dominate a context.
2. A context's remaining probability mass backs off to continuation counts. Each distinct bigram adds one count to its
   last word, split between the classes in proportion to its occurrences, so duplicate documents add nothing. Again,
   only significant words have class-specific discounted counts.
3. The residual mass of a word backs off to its stem, the first five characters, to cover unseen forms of known words.
4. The residual mass of the stems is distributed over all words by the pooled counts of both classes.

Counts are computed over all examples, and all learned weights are stored in a table with no size limit. Two-column
arrays hold the ordinary class first and the toxic class second.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.llm.batches import (
    ALPHANUMERIC,
    Words,
    hash_words,
    mix64,
    iter_text_slices,
    make_text_udf,
)
from moodgrid.llm.calibration import Calibration, fit_calibration
from moodgrid.llm.columns import digest
from moodgrid.llm.frames import (
    join_narrow,
    split_by_key_bitmap,
    temp_column_name,
    with_fields,
)
from moodgrid.llm.shipping import distribute_library
from moodgrid.operators.joins import skew_aware_join
from moodgrid.session import materialize

CLASSES = ("ordinary", "toxic")

_CLASS_COUNT_COLUMNS = tuple(f"own_{name}" for name in CLASSES)
_STEM_CHARACTERS = 5
_START_OF_TEXT = 0
# Even with few examples, classify a text that is equally likely under both models (e.g. an empty one) as non-toxic.
_MAX_LOG_ODDS_WITHOUT_EVIDENCE = -1.0
# A word key is the stem hash followed by the word hash. The word hash alone is used as the context key.
_STEM_BITS = _WORD_BITS = 24
_CONTEXT_MASK = (1 << _WORD_BITS) - 1


@dataclass(frozen=True)
class ToxicityOptions:
    """Smoothing and scoring options.

    An n-gram is significant if its G statistic reaches ``min_evidence`` (10.83 is p = 0.001) and its rate in one class
    is at least ``min_contrast`` times that in the other. Lower ratios mostly reflect the examples' topics or languages.
    ``neutral_words`` is added to each text's length, so that one unusual word cannot dominate a very short text.
    Weights are broadcast in blocks of about ``block_entries``, one per pass over the texts, without affecting results.
    """

    discount: float = 0.75
    min_evidence: float = 10.83
    min_contrast: float = 4.0
    neutral_words: int = 50
    block_entries: int = 500_000


@dataclass(frozen=True)
class Lookup:
    """Lookup table from 64-bit keys to numeric rows. Unknown keys map to the all-zero last row of ``values``."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, columns: pa.Table) -> "Lookup":
        order = np.argsort(keys)
        return cls(
            keys[order],
            np.column_stack(
                [np.append(column.to_numpy()[order], 0.0) for column in columns]
            ),
        )

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, query_keys)
        return self.values[
            np.where(
                np.append(self.keys, 0)[indices] == query_keys, indices, len(self.keys)
            )
        ]


@dataclass(frozen=True)
class WeightBlock:
    """A subset of the model's weights, indexed for lookup on the executors."""

    unseen: np.ndarray
    stems: Lookup
    words: Lookup
    contexts: Lookup
    bigrams: Lookup

    @classmethod
    def of(cls, weights: pa.Table, unseen: np.ndarray) -> "WeightBlock":
        def build_lookup(kind: str) -> Lookup:
            rows = weights.filter(pc.field("kind") == kind)
            keys = rows["key"].to_numpy()
            keys = (
                _bigram_keys(rows["context"].to_numpy(), keys)
                if kind == "bigram"
                else keys
            )
            return Lookup.of(keys, rows.select(CLASSES))

        return cls(unseen, *map(build_lookup, ("stem", "word", "context", "bigram")))

    def log_likelihoods(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and this block's contribution to its per-class log-likelihoods."""
        words, keys, prev_ids = _tokenize(texts)
        lower_order = self.unseen + self.stems[keys >> _WORD_BITS] + self.words[keys]
        backoff_log_probs = (
            self.contexts[keys & _CONTEXT_MASK][prev_ids] + lower_order[words.ids]
        )
        log_probs = (
            backoff_log_probs
            + self.bigrams[_bigram_keys(keys[prev_ids], keys[words.ids])]
        )
        return words.counts, np.column_stack(
            [np.bincount(words.owners, column, len(texts)) for column in log_probs.T]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """``log P(word | context)`` is ``unseen`` plus the weights of the stem, the word, the context and the bigram.

    Weights are rows of (kind, context, key, ordinary, toxic). ``shared`` holds those that are equal in both classes,
    covering most of the vocabulary; ``distinctive`` holds the rest. Weights are additive and can be applied in blocks.
    """

    unseen: np.ndarray
    distinctive: DataFrame
    shared: DataFrame
    options: ToxicityOptions
    calibration: Calibration = Calibration(1.0, 0.0)

    def blocks(self, with_shared: bool) -> Iterator[WeightBlock]:
        """Count the weights, then collect them one bounded block at a time. Only the first block includes ``unseen``."""
        weights = (
            self.distinctive.union(self.shared) if with_shared else self.distinctive
        )
        n_blocks = max(math.ceil(weights.count() / self.options.block_entries), 1)
        for block_id in range(n_blocks):
            block_df = weights.filter(
                pmod(xxhash64("kind", "context", "key"), lit(n_blocks)) == block_id
            )
            yield WeightBlock.of(
                block_df.toArrow(), np.zeros(len(CLASSES)) if block_id else self.unseen
            )


def fit_toxicity_model(
    examples: DataFrame, is_toxic: Column, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Train on the ``text`` of all rows where ``is_toxic`` is not null, then calibrate on their scores.

    A bigram counts once per row. With only one class, the model always predicts it; with no examples, nothing is toxic.
    """
    examples = examples.select("text", is_toxic.alias("is_toxic")).dropna(
        subset="is_toxic"
    )
    model = _fit_uncalibrated_model(examples, options)
    return _calibrate_model(model, score_toxicity(examples, model))


def fit_toxicity_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    is_toxic: Column,
    options: ToxicityOptions = ToxicityOptions(),
) -> ToxicityModel:
    """Like ``fit_toxicity_model``, but with a separate ``labels`` table. Each label of a ``doc_id`` is one example.

    Texts are joined to labels once, for counting. Calibration scores them before its join to avoid shuffling the text.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.select("doc_id", is_toxic.alias("is_toxic")).dropna(
        subset="is_toxic"
    )
    model = _fit_uncalibrated_model(join_narrow(docs, labels, "inner"), options)
    candidate_docs, _ = split_by_key_bitmap(docs, labels.select("doc_id"))
    scores = score_toxicity(candidate_docs, model).select("doc_id", "log_ratio")
    return _calibrate_model(model, join_narrow(scores, labels, "inner"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, likelihoods: bool = False
) -> DataFrame:
    """Add document-level toxicity scores, ignoring case and ASCII punctuation.

    ``log_ratio`` is the toxic minus the ordinary log-likelihood, normalized by length. ``score`` is the calibrated
    probability of being toxic, and ``predicted`` is 1 if it is at least 0.5, else 0. A null or empty text has a ratio
    of 0. Rows are scored independently. Shared weights cancel out in the ratio, so they are only read if
    ``likelihoods`` is set, which also adds ``ordinary_log_likelihood`` and ``toxic_log_likelihood``.
    """
    totals_col = temp_column_name("totals")
    totals = col(totals_col)
    length = greatest(totals["n_words"] + model.options.neutral_words, lit(1))
    ordinary, toxic = (totals[name] / length for name in CLASSES)
    score = model.calibration.probability(toxic - ordinary)
    output_columns = (
        {"ordinary_log_likelihood": ordinary, "toxic_log_likelihood": toxic}
        if likelihoods
        else {}
    )
    output_columns |= {
        "log_ratio": toxic - ordinary,
        "score": score,
        "predicted": (score >= 0.5).cast("int"),
    }
    return (
        _with_totals(docs, totals_col, model.blocks(likelihoods))
        .withColumns(output_columns)
        .drop(totals_col)
    )


def _with_totals(
    docs: DataFrame, totals_col: str, blocks: Iterator[WeightBlock]
) -> DataFrame:
    """Add the struct column ``totals_col`` with each text's ``n_words`` and per-class weight sums.

    The first block is applied without a shuffle. For each later block, partial sums are materialized by text digest
    and the broadcast is then destroyed, so that no node ever holds all blocks.
    """
    broadcasts = map(docs.sparkSession.sparkContext.broadcast, blocks)
    scored_df = docs.withColumn(
        totals_col, evaluate_once(_sum_weights(next(broadcasts)))
    )
    join_key = temp_column_name("digest")
    extra_sums_col = temp_column_name("further")
    partial_sums = []
    for block in broadcasts:
        sums = with_fields(
            docs.select(digest("text").alias(join_key), "text"), _sum_weights(block)
        )
        partial_sums.append(
            materialize(sums.select(join_key, *CLASSES).dropDuplicates([join_key]))
        )
        block.destroy()
    if not partial_sums:
        return scored_df
    sums_struct = struct(*(F.sum(name).alias(name) for name in CLASSES))
    sums = (
        reduce(DataFrame.union, partial_sums)
        .groupBy(join_key)
        .agg(sums_struct.alias(extra_sums_col))
    )
    class_totals = (
        (col(totals_col)[name] + col(extra_sums_col)[name]).alias(name)
        for name in CLASSES
    )
    joined_df = skew_aware_join(
        scored_df.withColumn(join_key, digest("text")), sums, join_key
    )
    return joined_df.withColumn(
        totals_col, struct(col(totals_col)["n_words"].alias("n_words"), *class_totals)
    ).drop(join_key, extra_sums_col)


def _sum_weights(block: Broadcast) -> Column:
    def score_batch(texts: pa.LargeStringArray) -> dict:
        n_words, totals = block.value.log_likelihoods(texts)
        return {"n_words": n_words} | dict(zip(CLASSES, totals.T.astype(np.float64)))

    return make_text_udf(score_batch, "n_words bigint, ordinary double, toxic double")(
        "text"
    )


def _fit_uncalibrated_model(
    examples: DataFrame, options: ToxicityOptions
) -> ToxicityModel:
    distribute_library()
    schema = "context bigint, word bigint, is_toxic boolean"
    occurrences = examples.select("text", "is_toxic").mapInArrow(
        _distinct_bigrams, schema
    )
    counts = count_if(~col("is_toxic")).alias("ordinary"), count_if("is_toxic").alias(
        "toxic"
    )
    bigrams, contexts, continuations = _build_count_tables(
        occurrences.groupBy("context", "word").agg(*counts)
    )
    unseen, stems, words = _lower_order_probabilities(continuations, options)

    def word_weight(name: str) -> Column:
        return log(col(f"lower_{name}") / col(f"unseen_{name}"))

    distinctive_dfs = (
        _to_weight_rows(
            stems,
            "stem",
            "stem",
            lambda name: log(col(f"unseen_{name}") / unseen[name]),
        ),
        _to_weight_rows(words.filter("is_distinctive"), "word", "word", word_weight),
        _higher_order_weights(bigrams, contexts, words, options),
    )
    shared_df = _to_weight_rows(
        words.filter(~col("is_distinctive")), "word", "word", word_weight
    )
    return ToxicityModel(
        np.log(list(unseen.values())),
        materialize(reduce(DataFrame.union, distinctive_dfs)),
        shared_df,
        options,
    )


def _calibrate_model(model: ToxicityModel, scored_df: DataFrame) -> ToxicityModel:
    calibration = fit_calibration(scored_df, col("log_ratio"), col("is_toxic"))
    if calibration.slope > 0:
        calibration = replace(
            calibration,
            intercept=min(calibration.intercept, _MAX_LOG_ODDS_WITHOUT_EVIDENCE),
        )
    return replace(model, calibration=calibration)


def _build_count_tables(
    bigram_counts: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return log-scaled counts of repeated bigrams and of all contexts, and continuation counts of all words.

    All three are built in one pass, so the many singleton bigrams, which are not significant alone, are never stored.
    """
    total_count = col("ordinary") + col("toxic")

    def make_entry(context: Column, word: Column, weight: Column | int) -> Column:
        class_counts = (
            (col(name) / total_count * weight).alias(name) for name in CLASSES
        )
        return struct(context.alias("context"), word.alias("word"), *class_counts)

    context = col("context")
    word = col("word")
    null_key = lit(None).cast("bigint")
    log_count = 1 + log(total_count)
    entries = (
        when(total_count > 1, make_entry(context, word, log_count)),
        make_entry(context, null_key, log_count),
        make_entry(null_key, word, 1),
    )
    counts = bigram_counts.select(inline(array(*entries))).groupBy("context", "word")
    counts = materialize(counts.agg(*(F.sum(name).alias(name) for name in CLASSES)))
    contexts = counts.filter(word.isNull()).drop("word")
    words = counts.filter(context.isNull()).drop("context")
    return counts.dropna(), contexts.dropna(), words.dropna()


def _higher_order_weights(
    bigrams: DataFrame, contexts: DataFrame, words: DataFrame, options: ToxicityOptions
) -> DataFrame:
    """Return the backoff weights of contexts and the log gains of significant bigrams over their backoff estimates."""
    significant_df = (
        _with_discounted_counts(bigrams, options)
        .filter("is_distinctive")
        .select("context", "word", *_CLASS_COUNT_COLUMNS)
    )
    significant_df = join_narrow(
        words.select("word", *(f"lower_{name}" for name in CLASSES)),
        significant_df,
        "inner",
        ["word"],
    )
    discounted_probs = {
        name: col(count_col) / greatest(name, lit(options.discount))
        for name, count_col in zip(CLASSES, _CLASS_COUNT_COLUMNS)
    }
    significant_df = materialize(
        join_narrow(contexts, significant_df, "inner", ["context"]).withColumns(
            discounted_probs
        )
    )
    backoff_mass = significant_df.groupBy("context").agg(
        *((1 - F.sum(name)).alias(f"left_{name}") for name in CLASSES)
    )

    def bigram_weight(name: str) -> Column:
        return log1p(col(name) / (col(f"left_{name}") * col(f"lower_{name}")))

    backoff_weights = _to_weight_rows(
        backoff_mass, "context", "context", lambda name: log(f"left_{name}")
    )
    return backoff_weights.union(
        _to_weight_rows(
            skew_aware_join(significant_df, backoff_mass, "context"),
            "bigram",
            "word",
            bigram_weight,
        )
    )


def _lower_order_probabilities(
    continuations: DataFrame, options: ToxicityOptions
) -> tuple[dict[str, float], DataFrame, DataFrame]:
    """Return per-class probabilities for out-of-vocabulary words, significant stems and all known words.

    ``unseen_<class>`` is the probability of an unknown word with the row's stem; ``lower_<class>`` is that of its word.
    """
    total_count = col("ordinary") + col("toxic")
    words = _with_discounted_counts(continuations, options).withColumn(
        "stem", shiftright("word", _WORD_BITS)
    )
    residuals = [
        col(name) - col(count_col)
        for name, count_col in zip(CLASSES, _CLASS_COUNT_COLUMNS)
    ]
    stem_counts = words.groupBy("stem").agg(
        *(F.sum(count).alias(name) for count, name in zip(residuals, CLASSES))
    )
    stems = _with_discounted_counts(materialize(stem_counts), options)

    # Add a pseudocount to each total for out-of-vocabulary words.
    totals = (_collect_sums(words, *CLASSES) + 1).tolist()
    n_pooled, *residual_totals = (
        _collect_sums(stems, total_count, *residuals) + 1
    ).tolist()
    unseen = {
        name: residual / total / n_pooled
        for name, residual, total in zip(CLASSES, residual_totals, totals)
    }
    discounted_probs = {
        name: col(count_col) / total
        for name, count_col, total in zip(CLASSES, _CLASS_COUNT_COLUMNS, totals)
    }

    stem_probs = (
        (discounted_probs[name] / total_count + unseen[name]).alias(f"unseen_{name}")
        for name in CLASSES
    )
    stems = stems.filter("is_distinctive").select("stem", *stem_probs)
    words = join_narrow(words, stems, "left", ["stem"]).fillna(
        {f"unseen_{name}": unseen[name] for name in CLASSES}
    )
    pooled_residual = residuals[0] + residuals[1]
    lower_order_probs = {
        f"lower_{name}": discounted_probs[name]
        + pooled_residual * col(f"unseen_{name}")
        for name in CLASSES
    }
    return unseen, stems, words.withColumns(lower_order_probs)


def _to_weight_rows(
    df: DataFrame, kind: str, key_col: str, weight_fn: Callable[[str], Column]
) -> DataFrame:
    context = col("context") if kind == "bigram" else lit(0).cast("bigint")
    weights = (weight_fn(name).alias(name) for name in CLASSES)
    return df.select(
        lit(kind).alias("kind"),
        context.alias("context"),
        col(key_col).alias("key"),
        *weights,
    )


def _with_discounted_counts(counts: DataFrame, options: ToxicityOptions) -> DataFrame:
    """Flag rows where the classes differ significantly and add per-class discounted counts, which are 0 elsewhere."""
    totals = _collect_sums(counts, *CLASSES)
    total_count = col("ordinary") + col("toxic")
    g_statistic = lit(0.0)
    for name, total in zip(CLASSES, totals):
        expected = total_count * float(total / max(totals.sum(), 1e-9))
        g_statistic += when(
            col(name) > 0, 2 * col(name) * log(col(name) / expected)
        ).otherwise(0.0)
    rates = [
        col(name) / float(max(total, 1e-9)) for name, total in zip(CLASSES, totals)
    ]
    meets_min_contrast = greatest(*rates) >= options.min_contrast * least(*rates)
    is_distinctive = meets_min_contrast & (g_statistic >= options.min_evidence)
    discounted_counts = (
        when(is_distinctive, greatest(col(name) - options.discount, lit(0.0)))
        for name in CLASSES
    )
    columns = {
        name: count.otherwise(0.0)
        for name, count in zip(_CLASS_COUNT_COLUMNS, discounted_counts)
    }
    return counts.withColumns(columns | {"is_distinctive": is_distinctive})


def _collect_sums(df: DataFrame, *columns: Column | str) -> np.ndarray:
    return np.array(
        [total or 0 for total in df.agg(*map(F.sum, columns)).first()], np.float64
    )


def _tokenize(texts: pa.LargeStringArray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokens, the vocabulary keys plus a start-of-text key, and the key index of each token's predecessor."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_CHARACTERS)
    keys = (
        hash_words(stems) >> 64 - _STEM_BITS << _WORD_BITS
        | hash_words(words.vocabulary) & _CONTEXT_MASK
    )
    prev_ids = np.roll(words.ids, 1)
    prev_ids[words.bounds[:-1][words.counts > 0]] = len(keys)
    return words, np.append(keys.view(np.int64), _START_OF_TEXT), prev_ids


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64((contexts & _CONTEXT_MASK).view(np.uint64)).view(np.int64) ^ words


def _distinct_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic))
            ):
                words, keys, prev_ids = _tokenize(texts)
                _, first_indices = np.unique(
                    (words.owners * len(keys) + prev_ids) * len(keys) + words.ids,
                    return_index=True,
                )
                bigrams = {
                    "context": keys[prev_ids[first_indices]] & _CONTEXT_MASK,
                    "word": keys[words.ids[first_indices]],
                }
                yield pa.record_batch(
                    bigrams | {"is_toxic": np.full(len(first_indices), is_toxic)}
                )
