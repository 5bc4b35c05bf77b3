"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@dataclass(frozen=True)
class CorpusTables:
    """Reader for a directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        return self._read("labels", LABELS_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        return self._read("benchmark", BENCHMARK_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", PAGES_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        return self._read("conversations", CONVERSATIONS_SCHEMA)
