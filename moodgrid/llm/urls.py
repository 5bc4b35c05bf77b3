"""Filter URLs by host and path rules, falling back to the likelihood ratio of two character language models.

The models for accepted and rejected URLs are variable-order Markov chains: each character is predicted from
the longest known context, interpolated with the shorter ones by Witten-Bell smoothing. Only built-in functions are
used. Each distinct URL is scored once. Frequent contexts are broadcast, and only n-grams with a rare context
go through a shuffle join, so the models can keep any number of n-grams without pruning.
"""

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
)

from moodgrid.llm.calibration import Calibration, fit_calibration
from moodgrid.llm.columns import array_literal, digest, text_or_empty, uniform
from moodgrid.llm.frames import approx_top_k_condition, unpack_struct
from moodgrid.operators.joins import shuffle_join, skew_aware_join
from moodgrid.session import materialize

ALLOW, BLOCK = "allow", "block"

_CLASSES = ("accepted", "rejected")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlModel:
    """``contexts`` has a row per known context, with per-class ``next`` character probabilities and ``backoff`` weights.

    A bounded number of contexts are flagged ``is_frequent``. Every suffix of a frequent context is also frequent.
    """

    contexts: DataFrame
    order: int
    calibration: Calibration = Calibration(1.0, 0.0)

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return the per-character log-likelihood ratio, rejected to accepted, for each of the distinct ``url`` values."""
        ngram_probs = self._predicted(
            urls.select("url", explode(_ngrams(col("url"), self.order)).alias("ngram"))
        )
        sums = ngram_probs.groupBy("url").agg(
            F.sum(_log_ratio(col)).alias("total"), count("*").alias("n_steps")
        )
        total = col("total")
        rare_contexts = self.contexts.filter(~col("is_frequent"))
        if not rare_contexts.isEmpty():
            sums = shuffle_join(
                sums.withColumn("key", digest("url")),
                self._corrections(urls, rare_contexts),
                "key",
                "left",
            )
            total += coalesce("correction", lit(0.0))
        return sums.select("url", (total / col("n_steps")).alias("log_ratio"))

    def _predicted(self, ngrams: DataFrame) -> DataFrame:
        """Add the per-class probability of the last character of ``ngram``, using only the frequent contexts."""
        frequent_contexts = broadcast(
            self.contexts.filter("is_frequent").drop("is_frequent")
        )
        ngrams = ngrams.withColumns(
            dict.fromkeys(_CLASSES, lit(_UNSEEN_CHARACTER_PROBABILITY))
        )
        interpolated_probs = {
            name: _interpolate_probability(name, col(name), _context_stats())
            for name in _CLASSES
        }
        for context in _contexts(self.order):
            ngrams = ngrams.withColumn("context", context).join(
                frequent_contexts, "context", "left"
            )
            ngrams = ngrams.withColumns(interpolated_probs).drop("next", "backoff")
        return ngrams

    def _corrections(self, urls: DataFrame, rare_contexts: DataFrame) -> DataFrame:
        """Return the log-ratio correction from rare contexts, keyed by URL digest. Each distinct n-gram is scored once."""
        frequent_contexts = broadcast(
            self.contexts.filter("is_frequent").select("context")
        )
        keyed_urls = urls.select(digest("url").alias("key"), "url")
        url_ngrams = keyed_urls.select(
            "key", explode(_ngrams(col("url"), self.order)).alias("ngram")
        )
        url_ngrams = url_ngrams.join(
            frequent_contexts, _contexts(self.order)[-1] == col("context"), "anti"
        )
        ngram_contexts = (
            url_ngrams.select("ngram")
            .distinct()
            .withColumn("context", explode(array(*_contexts(self.order))))
        )
        matched_df = shuffle_join(
            ngram_contexts.join(frequent_contexts, "context", "anti"),
            rare_contexts,
            "context",
        )
        stats_by_length = sort_array(
            collect_list(struct(F.length("context"), _context_stats().alias("level")))
        )
        ngram_probs = self._predicted(
            matched_df.groupBy("ngram").agg(stats_by_length["level"].alias("levels"))
        )
        exact_log_ratio = _log_ratio(
            lambda name: aggregate(
                "levels",
                name,
                lambda acc, stats: _interpolate_probability(name, acc, stats),
            )
        )
        corrections = ngram_probs.select(
            "ngram", (exact_log_ratio - _log_ratio(col)).alias("correction")
        )
        return (
            skew_aware_join(url_ngrams, corrections, "ngram")
            .groupBy("key")
            .agg(F.sum("correction").alias("correction"))
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a short list of (host, path, verdict) rules. Long lists can be read from files instead."""
    rules_df = spark.range(1).select(
        explode(array_literal(list(rules), "array<string>")).alias("rule")
    )
    return rules_df.select(
        *(
            col("rule")[i].alias(name)
            for i, name in enumerate(("host", "path", "verdict"))
        )
    )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``url`` that matches a (host, path, verdict) rule.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties broken by
    the longer host, then by block over allow. Rules containing a null are ignored, and a null URL is treated as empty.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    urls = pages.select(text_or_empty("url").alias("url")).withColumn(
        "own_host", url_host(col("url"))
    )
    host_suffixes = array_distinct(
        array(*(substring_index("own_host", ".", -n) for n in range(1, max_depth + 1)))
    )
    matched_df = urls.withColumn("host", explode(host_suffixes)).join(rules, "host")
    matched_df = matched_df.filter(url_path(col("url")).startswith(col("path")))
    rule = concat("host", "path").alias("rule")
    best_match = F.max(struct(F.length(rule), F.length("host"), "verdict", rule)).alias(
        "best"
    )
    return (
        matched_df.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def fit_url_model(
    examples: DataFrame,
    order: int = 4,
    broadcast_ngrams: int = 200_000,
    calibration_share: float = 0.2,
) -> UrlModel:
    """Train on (url, verdict) rows, holding out ``calibration_share`` of the URLs to calibrate the ratio.

    Contexts have up to ``order`` characters, and no n-grams are pruned. The broadcast contexts cover at most
    ``broadcast_ngrams`` n-grams; this limit does not affect results. Without rejected examples, the model allows
    everything.
    """
    is_rejected = col("verdict") == BLOCK
    examples = materialize(examples.select("url", "verdict").dropna().distinct())
    is_holdout = uniform("url") < calibration_share
    train_ngrams = examples.filter(~is_holdout).select(
        "verdict", explode(_ngrams(col("url"), order)).alias("ngram")
    )
    ngram_counts = train_ngrams.groupBy("ngram").agg(
        count_if(~is_rejected).alias("accepted"),
        count_if(is_rejected).alias("rejected"),
    )
    contexts = array(*_contexts(order))
    counts = materialize(
        ngram_counts.select(
            explode(contexts).alias("context"),
            substring("ngram", -1, 1).alias("character"),
            *_CLASSES,
        )
        .groupBy("context", "character")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    model = UrlModel(materialize(_smooth_counts(counts, broadcast_ngrams)), order)
    holdout_df = examples.filter(is_holdout)
    scored_df = holdout_df.join(
        model.log_ratios(holdout_df.select("url").distinct()), "url"
    )
    return replace(
        model, calibration=fit_calibration(scored_df, col("log_ratio"), is_rejected)
    )


def classify_urls(
    pages: DataFrame, rule_matches: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to each row based on its ``url``.

    ``rule_matches`` comes from ``match_rules``. An unmatched URL is blocked if the model's calibrated probability is
    above ``threshold``. A null URL is treated as empty, and duplicate rows get identical results.
    """
    keyed_pages = pages.select(
        struct("*").alias("page"), text_or_empty("url").alias("url")
    )
    scored_urls = model.log_ratios(keyed_pages.select("url").distinct()).join(
        rule_matches, "url", "left"
    )
    probability = model.calibration.probability(col("log_ratio"))
    output_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": col("rule"),
        "verdict": coalesce(
            "verdict", when(probability > threshold, BLOCK).otherwise(ALLOW)
        ),
        "block_probability": probability,
    }
    return unpack_struct(
        skew_aware_join(keyed_pages, scored_urls, "url"), "page", output_columns
    )


def _ngrams(url: Column, order: int) -> Column:
    """Return the character n-grams of length ``order + 1``, after padding the URL with start and end markers."""
    padded = concat(lit(_START * order), url, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _contexts(order: int) -> list[Column]:
    """Return the contexts of the last character of ``ngram``, from empty to longest."""
    return [
        substring("ngram", order + 1 - length, length) for length in range(order + 1)
    ]


def _context_stats() -> Column:
    """Return a context's discounted probabilities for the last character of ``ngram``, and its backoff weights."""
    return struct(
        try_element_at("next", substring("ngram", -1, 1)).alias("seen"), "backoff"
    )


def _interpolate_probability(
    class_name: str, lower_order_prob: Column, stats: Column
) -> Column:
    """Interpolate a class's probability in one context with ``lower_order_prob`` from the shorter contexts."""
    return (
        coalesce(stats["seen"][class_name], lit(0.0))
        + coalesce(stats["backoff"][class_name], lit(1.0)) * lower_order_prob
    )


def _log_ratio(probability_fn: Callable[[str], Column]) -> Column:
    return log(probability_fn("rejected") / probability_fn("accepted"))


def _smooth_counts(counts: DataFrame, broadcast_ngrams: int) -> DataFrame:
    """Apply Witten-Bell smoothing: each context reserves one count for backoff per distinct next character."""
    denominators = (
        greatest(F.sum(name) + count_if(col(name) > 0), lit(1)).alias(name)
        for name in _CLASSES
    )
    frequency = F.sum(col("accepted") + col("rejected")).alias("uses")
    counts = skew_aware_join(
        counts,
        counts.groupBy("context").agg(struct(*denominators).alias("mass"), frequency),
        "context",
    )
    is_frequent = approx_top_k_condition(counts, col("uses"), broadcast_ngrams).alias(
        "is_frequent"
    )
    discounted_probs = struct(
        *((col(name) / col("mass")[name]).alias(name) for name in _CLASSES)
    )
    backoff = struct(
        *((1 - F.sum(name) / col("mass")[name]).alias(name) for name in _CLASSES)
    )
    next_char_probs = map_from_entries(
        collect_list(struct("character", discounted_probs))
    )
    by_context = counts.groupBy("context", "mass", is_frequent)
    return by_context.agg(next_char_probs.alias("next"), backoff.alias("backoff")).drop(
        "mass"
    )
