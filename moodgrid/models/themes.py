"""Discover overlapping themes (topics) in the keywords of matches, and track their daily shares.

This is a mixture model: each post draws its keywords from one theme, and a keyword may be likely under several. It is
fitted by expectation-maximisation (EM) on a DataFrame with one row per keyword, so the vocabulary can be of any size.
Themes that converge to the same keywords are merged. Identical keyword sets are deduplicated and weighted by count.

Keyword sets are partitioned into blocks of bounded size. Each block receives only the model rows for its keywords
and emits one row per keyword, so no iteration shuffles a row per mention.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodgrid.functions.numbers import share_of_group
from moodgrid.functions.text import distinct_keywords
from moodgrid.functions.time import date_of
from moodgrid.models.store import ModelStore
from moodgrid.operators.joins import shuffle_join, skew_aware_join
from moodgrid.operators.ranking import top_n_per_group
from moodgrid.session import materialize

# Pseudo-count added to each keyword, split by the overall theme shares, to limit the influence of rare keywords.
_PRIOR_MENTIONS = 5.0
# Themes are merged when the correlation of their keyword memberships reaches this threshold.
_THEME_MERGE_THRESHOLD = 0.5
# Approximate maximum mentions per block. Blocks shrink to as little as a tenth of this if cores would be idle.
MENTIONS_PER_BLOCK = 2_000_000
# To avoid skew, sets are co-located by a keyword only if it occurs at most this many times in their block.
_RARE_KEYWORD_THRESHOLD = 100


def keyword_sets(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches per asset, date and set of ``keywords``, excluding the asset's own rule keywords."""
    rule_keywords = rules.select("asset", coalesce("keywords", array()).alias("own"))
    keywords = sort_array(array_except(distinct_keywords(), "own")).alias("keywords")
    counts = (
        matches.join(rule_keywords, "asset")
        .groupBy("asset", date_of().alias("post_date"), keywords)
        .count()
    )
    return materialize(counts.withColumnRenamed("count", "n")).filter(
        size("keywords") > 0
    )


def train_themes(
    sets: DataFrame,
    store: ModelStore,
    k: int = 12,
    tolerance: float = 0.01,
    max_iterations: int = 40,
    seed: int = 1,
) -> None:
    """Fit up to ``k`` themes and save them as a table of ``mentions`` and ``membership`` per keyword and theme.

    Each keyword is initialised to a random theme. Training stops when the relative change in membership variance is
    within ``tolerance`` and no themes can be merged, or after ``max_iterations``; the saved report records which.
    """
    if store.declines(sets):
        return
    blocks = _pack_blocks(
        _assign_blocks_by_rarest_keyword(
            materialize(sets.groupBy("keywords").agg(F.sum("n").alias("n")))
        )
    )
    initial_theme = pmod(xxhash64("keyword", lit(seed)), lit(k))
    initial = array(
        *(col("total") * (initial_theme == theme).cast("double") for theme in range(k))
    )
    mentions = _maximisation_step(
        blocks.select("block", inline("vocabulary")).withColumn("mentions", initial), k
    )
    variance, converged, n_iter = 0.0, False, 0
    while not converged and n_iter < max_iterations:
        shares, covariance = _moments(mentions, k)
        groups = _group_similar_themes(covariance, shares)
        is_stable = abs(covariance.trace() - variance) <= tolerance * variance + 1e-12
        variance = covariance.trace()
        if is_stable and len(groups) < k:
            merged = (
                sum(col("mentions")[theme] for theme in group) for group in groups
            )
            mentions, k = mentions.withColumn("mentions", array(*merged)), len(groups)
        elif is_stable:
            converged = True
        else:
            mentions = _maximisation_step(
                _expected_block_counts(blocks, mentions, shares), k
            )
            n_iter = n_iter + 1
    weights = mentions.select(
        "keyword", "total", posexplode("mentions").alias("theme_id", "mentions")
    )
    report = {
        "shares": _moments(mentions, k)[0].tolist(),
        "iterations": n_iter,
        "converged": converged,
    }
    store.save(
        weights.withColumn("membership", col("mentions") / col("total")).drop("total"),
        report,
    )


def theme_shares(sets: DataFrame, store: ModelStore) -> DataFrame:
    """Compute each saved theme's share of keyword mentions per asset and date. Shares sum to 1.

    A post's mentions are split by each theme's posterior probability given all of the post's keywords. Returns no
    rows if no model has been saved.
    """
    if not store.has_model:
        columns = (
            "int(null) AS theme_id",
            "string(null) AS theme_keywords",
            "0D AS mentions",
            "0D AS theme_share",
        )
        return sets.limit(0).selectExpr("asset", "post_date", *columns)
    weights = store.spark.read.parquet(store.location)
    ordered_mentions = sort_array(collect_list(struct("theme_id", "mentions")))[
        "mentions"
    ]
    mentions = weights.groupBy("keyword").agg(ordered_mentions.alias("mentions"))
    by_block = _daily_mentions(
        _assign_blocks_by_hash(sets, _n_blocks(sets)),
        mentions,
        np.array(store.report["shares"]),
    )
    exploded = by_block.select(
        "asset", "post_date", posexplode("mentions").alias("theme_id", "mentions")
    )
    daily = exploded.groupBy("asset", "post_date", "theme_id").agg(
        F.sum("mentions").alias("mentions")
    )
    with_shares = daily.withColumn(
        "theme_share", share_of_group("mentions", "asset", "post_date")
    )
    with_names = shuffle_join(with_shares, _theme_names(weights), "theme_id")
    return with_names.select(
        "asset", "post_date", "theme_id", "theme_keywords", "mentions", "theme_share"
    )


def _n_blocks(sets: DataFrame) -> int:
    min_blocks = (
        sets.agg(F.sum(size("keywords"))).first()[0] or 1
    ) / MENTIONS_PER_BLOCK
    return max(
        ceil(min_blocks),
        min(ceil(10 * min_blocks), sets.sparkSession.sparkContext.defaultParallelism),
    )


def _assign_blocks_by_hash(sets: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each non-empty keyword set to a ``block`` by hashing its row."""
    return sets.filter(size("keywords") > 0).withColumn(
        "block", pmod(xxhash64(*sets.columns), lit(n_blocks))
    )


def _assign_blocks_by_rarest_keyword(sets: DataFrame) -> DataFrame:
    """Assign each set to a ``block`` by its rarest keyword, so long-tail keywords are replicated to few blocks."""

    def add_rarest_keyword(block: pa.Table) -> pa.Table:
        tokens = pc.list_flatten(block["keywords"])
        sizes = pc.list_value_length(block["keywords"]).to_numpy()
        indices = pc.index_in(tokens, pc.unique(tokens)).to_numpy()
        sort_keys = np.bincount(indices)[indices] * len(indices) + np.arange(
            len(indices)
        )
        counts, rarest = np.divmod(
            np.minimum.reduceat(sort_keys, np.cumsum(sizes) - sizes), len(indices)
        )
        return block.append_column(
            "rarest",
            tokens.take(pa.array(rarest, mask=counts > _RARE_KEYWORD_THRESHOLD)),
        )

    n_blocks = _n_blocks(sets)
    schema = "keywords array<string>, n long, block long, rarest string"
    with_rarest = (
        _assign_blocks_by_hash(sets, n_blocks)
        .groupBy("block")
        .applyInArrow(add_rarest_keyword, schema)
    )
    target_block = when(
        col("rarest").isNotNull(), pmod(xxhash64("rarest"), lit(n_blocks))
    )
    return with_rarest.select(
        "keywords", "n", coalesce(target_block, "block").alias("block")
    )


def _pack_blocks(sets: DataFrame) -> DataFrame:
    """Pack each block into one row: sorted ``vocabulary``, indices into it (``places``), set sizes and ``n``."""

    def pack(block: pa.Table) -> pa.Table:
        tokens = pc.list_flatten(block["keywords"])
        sizes = pc.list_value_length(block["keywords"]).to_numpy()
        keywords = pc.unique(tokens).sort()
        n = block["n"].to_numpy()
        indices = pc.index_in(tokens, keywords).to_numpy()
        totals = np.bincount(indices, np.repeat(n, sizes)).astype(np.int64)
        vocabulary = pa.StructArray.from_arrays(
            [keywords, pa.array(totals)], ["keyword", "total"]
        )
        arrays = {
            "vocabulary": vocabulary,
            "places": pa.array(indices),
            "sizes": pa.array(sizes),
            "n": pa.array(n),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": block["block"][:1]} | list_columns)

    schema = "block long, vocabulary array<struct<keyword string, total long>>, places array<int>, sizes array<int>"
    return materialize(
        sets.groupBy("block").applyInArrow(pack, f"{schema}, n array<long>")
    )


def _maximisation_step(block_counts: DataFrame, k: int) -> DataFrame:
    """Run the M-step: aggregate each keyword's ``total``, per-theme ``mentions`` and list of ``blocks``."""
    by_theme = array(*(F.sum(col("mentions")[theme]) for theme in range(k))).alias(
        "mentions"
    )
    total = F.sum("total").alias("total")
    blocks = collect_list("block").alias("blocks")
    return materialize(block_counts.groupBy("keyword").agg(total, by_theme, blocks))


def _make_expectation_step(
    shares: np.ndarray,
) -> Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]:
    """Build the E-step function, which returns the posterior of each theme (row) for each keyword set (column).

    A closure is serialized by value, so it also runs on executors that do not have this library installed.
    """
    shares = np.maximum(shares, 1e-12)

    def e_step(model: pa.Table, indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        mentions = (
            pc.list_flatten(model["mentions"]).to_numpy().reshape(-1, len(shares))
        )
        # Log lift per theme and keyword, up to a constant shared by all themes. Unknown keywords (index -1) get 0.
        lifts = np.pad(
            np.log1p(mentions / (_PRIOR_MENTIONS * shares)), [(0, 1), (0, 0)]
        ).T.copy()
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        scores = np.array(
            [
                np.bincount(set_ids, lift[indices]) + np.log(share)
                for lift, share in zip(lifts, shares)
            ]
        )
        odds = np.exp(scores - scores.max(axis=0))
        return odds / odds.sum(axis=0)

    return e_step


def _expected_block_counts(
    blocks: DataFrame, mentions: DataFrame, shares: np.ndarray
) -> DataFrame:
    """Compute each packed block's partial ``total`` and expected per-theme ``mentions`` for its keywords."""
    e_step = _make_expectation_step(shares)

    def compute_counts(block: pa.Table, model: pa.Table) -> pa.Table:
        indices, sizes, n = (
            pc.list_flatten(block[name]).to_numpy().astype(int)
            for name in ("places", "sizes", "n")
        )
        model = model.sort_by("keyword")
        counts = np.array(
            [
                np.bincount(indices, np.repeat(n * prob, sizes))
                for prob in e_step(model, indices, sizes)
            ]
        )
        by_theme = pa.ListArray.from_arrays(
            np.arange(len(model) + 1) * len(counts), counts.T.ravel()
        )
        total = np.bincount(indices, np.repeat(n, sizes)).astype(np.int64)
        return pa.table(
            {
                "block": model["block"],
                "keyword": model["keyword"],
                "total": total,
                "mentions": by_theme,
            }
        )

    replicated = mentions.select(
        explode("blocks").alias("block"), "keyword", "mentions"
    )
    cogrouped = (
        blocks.drop("vocabulary").groupBy("block").cogroup(replicated.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        compute_counts, "block long, keyword string, total long, mentions array<double>"
    )


def _daily_mentions(
    sets: DataFrame, mentions: DataFrame, shares: np.ndarray
) -> DataFrame:
    """Compute each block's partial sums of expected per-theme ``mentions``, by asset and date."""
    e_step = _make_expectation_step(shares)
    group_keys = ["asset", "post_date"]

    def count_mentions(block: pa.Table, model: pa.Table) -> pa.Table:
        tokens = pc.list_flatten(block["keywords"])
        sizes = pc.list_value_length(block["keywords"]).to_numpy()
        indices = (
            pc.index_in(tokens, model["keyword"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        counts = e_step(model, indices, sizes) * (block["n"].to_numpy() * sizes)
        themes = list(map(str, range(len(counts))))
        set_counts = pa.table(
            [*block.select(group_keys).columns, *counts], [*group_keys, *themes]
        )
        daily = set_counts.group_by(group_keys, use_threads=False).aggregate(
            [(theme, "sum") for theme in themes]
        )
        sums = np.column_stack([daily[f"{theme}_sum"].to_numpy() for theme in themes])
        by_theme = pa.ListArray.from_arrays(
            np.arange(len(daily) + 1) * len(themes), sums.ravel()
        )
        return daily.select(group_keys).append_column("mentions", by_theme)

    block_keywords = sets.select(
        col("block").alias("wanted_in"), explode("keywords").alias("keyword")
    ).distinct()
    cogrouped = sets.groupBy("block").cogroup(
        skew_aware_join(block_keywords, mentions, "keyword").groupBy("wanted_in")
    )
    return cogrouped.applyInArrow(
        count_mentions, "asset string, post_date date, mentions array<double>"
    )


def _moments(mentions: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each theme's share of all mentions and the mention-weighted covariance of keyword memberships."""
    products = array(
        *(
            F.sum(col("own") * col("mentions")[other] / col("total"))
            for other in range(k)
        )
    )
    by_theme = mentions.select(
        "*", posexplode("mentions").alias("theme", "own")
    ).groupBy("theme")
    _, sizes, second_moments = map(
        np.array, zip(*sorted(by_theme.agg(F.sum("own"), products).collect()))
    )
    shares = sizes / sizes.sum()
    return shares, second_moments / sizes.sum() - np.outer(shares, shares)


def _group_similar_themes(
    covariance: np.ndarray, shares: np.ndarray
) -> list[list[int]]:
    """Group themes for merging, largest first.

    A theme is grouped with its most correlated larger theme if it meets the merge threshold or is empty.
    """
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 0))
    correlations = (covariance + 1e-12) / (np.outer(stddevs, stddevs) + 1e-12)
    groups = {}
    for theme in np.argsort(-shares).tolist():
        nearest = max(
            groups, key=lambda candidate: correlations[theme, candidate], default=None
        )
        is_new = nearest is None or (
            correlations[theme, nearest] < _THEME_MERGE_THRESHOLD
            and shares[theme] > 1e-9
        )
        groups.setdefault(theme if is_new else nearest, []).append(theme)
    return list(groups.values())


def _theme_names(weights: DataFrame, n_keywords: int = 5) -> DataFrame:
    """Label each theme with its top keywords, ranked by frequency and specificity to the theme."""
    relevance = col("mentions") * col("membership") ** 2
    top_keywords = top_n_per_group(
        weights, ["theme_id"], [relevance.desc(), "keyword"], n_keywords
    )
    ordered_keywords = sort_array(collect_list(struct("place", "keyword")))["keyword"]
    return top_keywords.groupBy("theme_id").agg(
        array_join(ordered_keywords, ", ").alias("theme_keywords")
    )
