"""From raw documents to training shards: drop toxic, repeated and contaminated texts, then mix and shard the rest.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
    substring_index,
)

from moodgrid.llm.decontamination import drop_contaminated, find_contamination
from moodgrid.llm.mixing import apply_mix
from moodgrid.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from moodgrid.llm.queries import N_SHARDS, curriculum_plan, stored_size
from moodgrid.llm.sharding import assign_shards, write_shards
from moodgrid.llm.tables import CorpusTables
from moodgrid.llm.toxicity import fit_toxicity_on_labels, score_toxicity
from moodgrid.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document predicted to be toxic."""
    model = fit_toxicity_on_labels(
        docs, CorpusTables(spark, sf_dir).labels, col("toxic") == 1
    )
    scored = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.filter(col("predicted") == 0).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, 80% similarity threshold)."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark phrase, since the text around a test item may leak its answer."""
    return drop_contaminated(
        docs, find_contamination(docs, CorpusTables(spark, sf_dir).benchmark)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order and repeat documents according to the curriculum plan. Documents with no words are excluded."""
    return apply_mix(
        docs.select(struct("*").alias("doc"), "doc_id"), curriculum_plan(docs)
    ).select("doc.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` in storage order, which matches the curriculum order."""
    storage_order = struct(
        substring_index(input_file_name(), "/", -1).alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return assign_shards(docs, N_SHARDS, storage_order, stored_size(), col("doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = CorpusTables(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
