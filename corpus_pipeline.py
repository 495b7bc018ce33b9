"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the corpus directory for its auxiliary tables.
All but the last preserve their input columns, including extra ones. Empty input produces empty
output, and nulls in columns that a stage does not read are passed through.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from roamlens.llm import mixing, pii, quality_rules
from roamlens.llm.columns import sanitize_text, word_count
from roamlens.llm.corpus import Corpus
from roamlens.llm.decontamination import drop_contaminated
from roamlens.llm.queries import SOURCE_WEIGHTS
from roamlens.llm.simhash import drop_near_duplicates
from roamlens.scratch import materialize, staging_scope
from roamlens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents.

    Null and empty texts are dropped. Duplicate rows get the same prediction.
    """
    corpus = Corpus(spark, sf_dir)
    model = quality_rules.train(corpus.documents, corpus.labels("quality"))
    input_df = docs.select("text", struct("*").alias("row"))
    return quality_rules.classify(input_df, model).filter("kept").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate texts, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words. Null texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as `[EMAIL]`. All rows are kept, and null texts stay null."""
    return pii.redact_pii(docs, pii.train(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words.

    Each output row is one `copy` of a document, with the columns added by `mixing.plan_mix`, which
    overwrite input columns of the same name. Documents without words are dropped.
    """
    sized_docs = docs.withColumn("size", word_count(sanitize_text()))
    return mixing.explode_copies(
        mixing.plan_mix(sized_docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, materializing each stage as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Build a training mix from a corpus folder."
    )
    parser.add_argument(
        "corpus", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark, staging_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
