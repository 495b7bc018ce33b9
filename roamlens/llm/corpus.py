"""Reader for a text corpus stored as one `<table>.parquet` per table in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def _table(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._table("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Model evaluation items, with columns `item_id` and `text`."""
        return self._table("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns, with columns `conv_id`, `turn`, `role` and `text`."""
        return self._table("conversations")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with columns `page_id`, `url` and `html`."""
        return self._table("pages")

    def labels(self, label_col: str) -> DataFrame:
        """Return manual annotations as `doc_id` and `label`, read from `quality` or `toxic`."""
        return self._table("labels").select("doc_id", col(label_col).alias("label"))
