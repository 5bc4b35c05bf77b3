"""Secret scanning: a generous pattern finds candidates, and a random forest removes the false positives.

Only built-in functions are used. The texts are read once and only the candidates are shuffled.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from moodgrid.functions.evaluation import evaluate_once
from moodgrid.llm.columns import let, split_on_whitespace, text_or_empty
from moodgrid.llm.forest import Forest, fit_forest
from moodgrid.llm.frames import replace_spans, with_fields

# A long run of the characters that keys are written in, or a shorter value assigned to a password or the like.
CANDIDATE = (
    r"(?<![\w+/-])(?=\S{8})(?:[\w+/-]{16,}+={0,2}"
    r"""|(?<=[=:][ "']{0,2})(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)[^\s"',;]{8,})"""
)
# Words near a candidate, or in its path, that say something about it. The forest learns how much.
SECRET_CUES = ("auth", "bearer", "credential", "key", "passw", "pwd", "secret", "token")
HARMLESS_CUES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "md5",
    "request",
    "revision",
    "sha1",
    "sha256",
    "uuid",
)
PLACEHOLDER_CUES = (
    "changeme",
    "dummy",
    "example",
    "fake",
    "placeholder",
    "sample",
    "your",
)
TEST_PATH_CUES = ("doc", "example", "fixture", "lock", "test", "vendor")
CONFIG_PATH_CUES = ("conf", "credential", "deploy", "env", "secret", "settings")

_CONTEXT_CHARACTERS = 40
_CHARACTER_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_SHARE_STEPS = 20


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    forest: Forest


def common_words(docs: DataFrame, n_words: int = 2_000) -> tuple[str, ...]:
    """A dictionary from the corpus itself: its most frequent words of three to twelve letters from a to z."""
    words = docs.select(explode(split_on_whitespace(text_or_empty())).alias("word"))
    counts = words.filter(octet_length("word").between(3, 12)).groupBy("word").count()
    plain = counts.select(
        when(col("word").rlike(r"\A[a-z]+\z"), col("count")).alias("count"), "word"
    ).dropna()
    return tuple(
        row.word
        for row in plain.orderBy(desc("count"), "word").limit(n_words).collect()
    )


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """One row per candidate: ``doc_id``, ``path``, ``start_byte``, ``end_byte``, ``value``, ``before``, ``after``.

    The last two hold the neighbouring text on the same line, up to the next candidate. ``text_hash`` tells apart
    texts that share a ``doc_id``. Null and empty texts have no candidates, a null path is empty, and repeated rows
    are reported once.
    """
    text = text_or_empty()
    found = docs.select(
        "doc_id",
        coalesce(path, lit("")).alias("path"),
        text.alias("text"),
        evaluate_once(regexp_extract_all(text, lit(CANDIDATE), 0)).alias("values"),
    ).filter(size("values") > 0)

    def with_neighbours(gaps: Column) -> Column:
        reach = lit(_CONTEXT_CHARACTERS)
        return transform(
            "values",
            lambda value, at: struct(
                at.alias("number"),
                value.alias("value"),
                substring_index(right(gaps[at], reach), "\n", -1).alias("before"),
                substring_index(left(gaps[at + 1], reach), "\n", 1).alias("after"),
                (octet_length(gaps[at]) + octet_length(value)).alias("advance"),
            ),
        )

    described = found.select(
        "doc_id",
        "path",
        xxhash64("text").alias("text_hash"),
        let(split("text", CANDIDATE), with_neighbours).alias("all"),
    )
    candidates = described.distinct().select(
        "doc_id", "path", "text_hash", inline("all")
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "text_hash").orderBy("number")
    )
    start = end - octet_length("value")
    return candidates.select(
        "doc_id",
        "path",
        start.alias("start_byte"),
        end.alias("end_byte"),
        "value",
        "before",
        "after",
        "text_hash",
    )


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """What the forest sees of a candidate's ``value``, ``path``, ``before`` and ``after``. Shares run from 0 to 20."""
    value = text_or_empty("value")
    path, before, after = (
        lower(text_or_empty(name)) for name in ("path", "before", "after")
    )
    length = F.length(value)

    def share(count: Column) -> Column:
        return floor(count / greatest(length, lit(1)) * _SHARE_STEPS)

    def covered_by(pattern: str, text: Column = value) -> Column:
        return share(F.length(text) - F.length(regexp_replace(text, pattern, "")))

    return {
        "length": floor(4 * log2(length + 1)),
        "class_transitions": share(
            greatest(regexp_count(value, lit(_CHARACTER_CLASS_RUN)) - 1, lit(0))
        ),
        "repeated_characters": share(regexp_count(value, lit(r"(.)(?=\1)"))),
        "digits": covered_by("[0-9]+"),
        "hex_digits": covered_by("[0-9a-fA-F]+"),
        "separators": covered_by("[-_/]+"),
        "dictionary_coverage": covered_by(
            _build_trie_pattern(dictionary), lower(value)
        ),
        "test_path": path.rlike(_build_trie_pattern(TEST_PATH_CUES)),
        "config_path": path.rlike(_build_trie_pattern(CONFIG_PATH_CUES)),
        "secret_cue": before.rlike(_build_trie_pattern(SECRET_CUES)),
        "harmless_cue": concat_ws(" ", before, after).rlike(
            _build_trie_pattern(HARMLESS_CUES)
        ),
        "placeholder_cue": concat_ws(" ", before, lower(value), after).rlike(
            _build_trie_pattern(PLACEHOLDER_CUES)
        ),
        "assigned": before.rlike(r"""[=:][ "']*$"""),
    }


def fit_secret_model(
    findings: DataFrame, dictionary: Sequence[str], max_findings: int = 20_000
) -> SecretModel:
    """Learn from reviewed candidates: rows with ``value``, ``path``, ``before``, ``after`` and ``is_secret``.

    At most ``max_findings`` distinct rows are used, chosen by a hash; rows without a label are not. A model without
    findings removes nothing.
    """
    columns = "value", "path", "before", "after", "is_secret"
    labelled = (
        findings.select(*columns)
        .dropna(subset="is_secret")
        .distinct()
        .withColumn("id", xxhash64(*columns))
    )
    features = candidate_features(dictionary)
    chosen = labelled.orderBy("id").limit(max_findings).repartition("id")
    examples = chosen.select(
        "id",
        evaluate_once(_as_array(features)).alias("values"),
        col("is_secret").alias("label"),
    )
    return SecretModel(tuple(dictionary), fit_forest(examples, len(features)))


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the forest's ``probability`` to each candidate, and ``is_secret`` if it reaches ``threshold``."""

    def verdict(probability: Column) -> Column:
        return struct(
            probability.alias("probability"),
            (probability >= threshold).alias("is_secret"),
        )

    features = _as_array(candidate_features(model.dictionary))
    return with_fields(
        candidates, let(let(features, model.forest.probability), verdict)
    )


def redact_secrets(
    docs: DataFrame, judged: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """All rows of ``docs``, each with the secrets of its own ``text`` replaced, even if ids are null or repeated."""
    spans = sort_array(collect_set(struct("start_byte", "end_byte"))).alias("spans")
    return replace_spans(
        docs,
        judged.filter("is_secret").groupBy("doc_id", "text_hash").agg(spans),
        replacement,
    )


def _as_array(features: dict[str, Column]) -> Column:
    return array(*(feature.cast("int") for feature in features.values()))


def _build_trie_pattern(words: Iterable[str]) -> str:
    """A pattern for the longest of ``words`` at a position. It branches letter by letter, so many words cost little."""
    branches = [
        (
            re.escape(first) + _build_trie_pattern(word[1:] for word in alike)
            if first
            else ""
        )
        for first, alike in groupby(
            sorted(set(words), reverse=True), lambda word: word[:1]
        )
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
