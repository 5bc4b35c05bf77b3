"""Predefined reports built on the corpus operators. Most are functions of ``(spark, data_dir)``."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from moodgrid.llm import (
    chat,
    decontamination,
    language,
    quality,
    secret_scan,
    sharding,
    toxicity,
    urls,
)
from moodgrid.llm.bottom_k import SimilarityOptions
from moodgrid.llm.columns import text_or_empty
from moodgrid.llm.frames import join_narrow
from moodgrid.llm.near_duplicates import find_near_duplicates
from moodgrid.llm.tables import CorpusTables
from moodgrid.session import materialize

URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8


def held_out() -> Column:
    """Flag the 20% of documents that are held out from training to evaluate the reports' models."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def stored_size() -> Column:
    """Return the size in bytes of a text in a shard, including a one-byte terminator."""
    return (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using documents labelled good as trusted text."""
    tables = CorpusTables(spark, data_dir)
    docs = tables.documents.select("doc_id", "text")
    trusted_labels = (
        tables.labels.where(col("quality") == 1).select("doc_id", "quality").distinct()
    )
    model = quality.fit_quality_model(
        join_narrow(docs, trusted_labels, "left"), col("quality").isNotNull()
    )
    return quality.score_quality(docs, model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    tables = CorpusTables(spark, data_dir)
    return decontamination.find_contamination(
        tables.documents, tables.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. The model is trained on the URLs that match a rule."""
    pages = CorpusTables(spark, data_dir).pages.select("page_id", "url")
    rule_matches = materialize(
        urls.match_rules(pages, urls.rule_table(spark, URL_RULES))
    )
    return urls.classify_urls(
        pages, rule_matches, urls.fit_url_model(rule_matches)
    ).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold and whether it is kept."""
    return find_near_duplicates(
        CorpusTables(spark, data_dir).documents, SimilarityOptions(percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language of each document."""
    docs = CorpusTables(spark, data_dir).documents
    model = language.fit_language_model(docs.where(~held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    tables = CorpusTables(spark, data_dir)
    docs = tables.documents.select("doc_id", "text")
    model = toxicity.fit_toxicity_on_labels(
        docs, tables.labels.where(~held_out()), col("toxic") == 1
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted", "log_ratio"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size. Identical texts are adjacent."""
    text = text_or_empty()
    metadata = CorpusTables(spark, data_dir).documents.select(
        "doc_id",
        stored_size(),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("key"),
    )
    sharded = sharding.assign_shards(
        materialize(metadata), N_SHARDS, col("key"), col("size"), col("doc_id")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def secret_findings(docs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Return each candidate's byte offsets and classification, omitting its value. ``source`` is used as the path."""
    model = secret_scan.fit_secret_model(reviewed, secret_scan.common_words(docs))
    classified = secret_scan.classify_candidates(
        secret_scan.find_candidates(docs, col("source")), model
    )
    return classified.select(
        "doc_id", "start_byte", "end_byte", "probability", "is_secret"
    )


def conversation_digests(turns: DataFrame, chat_format: chat.ChatFormat) -> DataFrame:
    """Format each conversation, then hash the transcript decoded from its tokens and the text under its loss mask."""
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = chat.decode_conversations(
        chat.format_conversations(turns, chat_format), chat_format
    ).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("bigint").alias("n_turns"),
        concat_ws("", transcript).cast("binary").alias("transcript"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        col("loss_text").cast("binary").alias("loss_bytes"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        size("input_ids").cast("bigint").alias("n_tokens"),
    )
    single_part_digests = parts.where("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss_bytes", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        digests = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(digests, 1_000)
        )

    sorted_parts = (
        parts.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(digest_parts, single_part_digests.schema)
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    """Sum the counts of a conversation's parts and hash them sequentially, as SHA-256 digests cannot be merged."""
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        counts = {name: total + part[name] for name, total in counts.items()}
        transcript_hash.update(part["transcript"])
        loss_hash.update(part["loss_bytes"])
    return counts | {
        "conv_id": conv_id,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
