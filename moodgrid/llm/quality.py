"""Quality filtering: counting rules, and a likelihood ratio between trusted text and the raw corpus.

Both kinds of text are multinomials over hashed tokens and token pairs, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). Only built-in functions are used. Counting shuffles one row per
bucket and task, and judging shuffles nothing.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from moodgrid.llm.columns import array_literal, let, split_on_whitespace, text_or_empty
from moodgrid.llm.frames import with_fields

# A run of letters and digits, or one of ASCII punctuation. Java tests listed characters faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_TOKEN = rf"[^{_SEPARATORS}]+|\p{{Punct}}+"
_SYMBOL = "[#*$%&|<>]"
_REPETITION_WINDOW = 3
# Weights are whole thousandths of a nat, so that a text's sum is exact.
_WEIGHT_UNIT = 1000


@dataclass(frozen=True)
class QualityModel:
    """For each hash bucket, the log of its trusted probability over its raw one. There are a power of two of them."""

    weights: tuple[int, ...]

    def log_ratio(self, text: Column) -> Column:
        """The mean weight of a text's n-grams in nats, and 0 if it has none."""
        weights = array_literal(self.weights, "bigint")

        def mean_weight(buckets: Column) -> Column:
            total = aggregate(
                buckets,
                lit(0).cast("bigint"),
                lambda so_far, bucket: so_far + weights[bucket],
            )
            return total / _WEIGHT_UNIT / greatest(size(buckets), lit(1))

        return let(ngram_buckets(text, len(self.weights)), mean_weight)


@dataclass(frozen=True)
class QualityRules:
    """A kept document has enough words, few of them in repeated windows, and is not much likelier as raw text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2


def ngram_buckets(text: Column, n_buckets: int) -> Column:
    """The bucket of each token and of each pair of neighbouring tokens. Case counts."""

    def of_hashes(hashes: Column) -> Column:
        singles = transform(
            hashes, lambda token: token.cast("int").bitwiseAND(n_buckets - 1)
        )
        pairs = transform(
            F.slice(hashes, 2, size(hashes)),
            lambda token, at: shiftright(hashes[at], 4)
            .bitwiseXOR(shiftright(token, 11))
            .bitwiseAND(n_buckets - 1),
        )
        return concat(singles, pairs)

    return let(
        transform(
            regexp_extract_all(text, lit(_TOKEN), 0), lambda token: F.hash(token)
        ),
        of_hashes,
    )


def fit_quality_model(
    docs: DataFrame, trusted: Column, bucket_bits: int = 14, prior: float = 2.0
) -> QualityModel:
    """Count the n-grams of all ``docs`` as the raw corpus, and of those where ``trusted`` is true as the target.

    The target is smoothed towards the raw corpus with ``prior`` counts per bucket, so a small target gives weak
    weights and no target, or an empty table, gives weights of 0. Repeated rows count again; null texts are empty.
    """
    if not 1 <= bucket_bits <= 20:
        raise ValueError("bucket_bits must be between 1 and 20")
    n_buckets = 1 << bucket_bits
    ngrams = docs.select(
        trusted.alias("trusted"),
        explode(ngram_buckets(text_or_empty(), n_buckets)).alias("bucket"),
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(count("*").alias("raw"), count_if("trusted").alias("target"))
        .collect()
    )
    n_raw = sum(row.raw for row in counts)
    n_target = sum(row.target for row in counts)

    def weight(raw: int, target: int) -> int:
        raw_probability = (raw + 1) / (n_raw + n_buckets)
        target_probability = (target + prior * n_buckets * raw_probability) / (
            n_target + prior * n_buckets
        )
        return round(_WEIGHT_UNIT * math.log(target_probability / raw_probability))

    seen = {row.bucket: weight(row.raw, row.target) for row in counts}
    return QualityModel(
        tuple(seen.get(bucket, weight(0, 0)) for bucket in range(n_buckets))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the measures of each whole text and the verdict on it. Words lie between ASCII white space.

    - ``n_words``, and ``word_chars``: the code points in them.
    - ``n_symbols``: characters out of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words inside a three-word window that the text has more than once.
    - ``base_failed``: too few words or too many repeated ones. ``log_ratio``: the model's score.
    - ``kept``: passes the counting rules, and ``log_ratio`` reaches the threshold.

    Each row is judged alone, so repeated rows get equal results. A null text is empty: its counts are 0 and it fails.
    """
    text = text_or_empty()

    def judged(words: Column, n_repeat_words: Column, log_ratio: Column) -> Column:
        n_words = size(words).cast("bigint")
        failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        return struct(
            n_words.alias("n_words"),
            length(concat_ws("", words)).cast("bigint").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    def of_words(words: Column) -> Column:
        costly = struct(
            _count_repeated_words(words).alias("repeats"),
            model.log_ratio(text).alias("ratio"),
        )
        return let(
            costly, lambda found: judged(words, found["repeats"], found["ratio"])
        )

    return with_fields(docs, let(split_on_whitespace(text), of_words))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: size(found) - size(array_distinct(found))).cast(
        "bigint"
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers made of a window's hash and position finds suspects; only those are compared as text."""
    firsts = F.slice(words, 1, greatest(size(words) - _REPETITION_WINDOW + 1, lit(0)))

    def numbered(word: Column, at: Column) -> Column:
        window_hash = F.hash(
            word, *(words[at + step] for step in range(1, _REPETITION_WINDOW))
        )
        return shiftleft(window_hash.cast("bigint"), 32).bitwiseOR(at)

    def spelled(number: Column) -> Column:
        at = number.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(
                " ", *(words[at + step] for step in range(_REPETITION_WINDOW))
            ).alias("text"),
            at.alias("at"),
        )

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(
                start - get(starts, at - 1), lit(_REPETITION_WINDOW)
            ),
        )
        return aggregate(added, lit(0).cast("bigint"), lambda so_far, n: so_far + n)

    suspects = _filter_duplicate_keys(
        transform(firsts, numbered), lambda number: shiftright(number, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(suspects, spelled), lambda window: window["text"]
    )
    return let(sort_array(repeated["at"]), covered)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key another value has too. Sorting the values must bring equal keys together."""

    def of_sorted(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: key(value).isin(
                key(get(ordered, at - 1)), key(get(ordered, at + 1))
            ),
        )

    return let(sort_array(values), of_sorted)
