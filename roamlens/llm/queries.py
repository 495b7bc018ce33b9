"""Queries that run each operator on its full input table in a corpus folder.

Findings are reported as counts and SHA-256 digests, so that two runs can be compared without
copying secrets or PII into a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, sort_array

from roamlens.llm import (
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
)
from roamlens.llm.columns import sanitize_text, word_count
from roamlens.llm.corpus import Corpus
from roamlens.llm.decontamination import detect_contamination
from roamlens.llm.html_text import extract_text
from roamlens.llm.pii_labellers import KINDS
from roamlens.llm.simhash import find_near_duplicate_groups
from roamlens.llm.spans import count_spans, format_spans
from roamlens.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of generic rule matches."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    findings = secret_scan.find_secrets(Corpus(spark, folder).documents)
    return _build_span_report(
        findings, kinds, F.filter("spans", lambda span: span.kind.isin(kinds))
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the validated spans."""
    docs = Corpus(spark, folder).documents
    findings = pii.find_pii(docs, pii.train(docs))
    kinds = [kind.name for kind in KINDS if kind.validator]
    return _build_span_report(
        findings, kinds, F.filter("spans", lambda span: span.validated)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words taken from each document, including repeats, for a corpus-sized mix."""
    size = word_count(sanitize_text()).alias("size")
    sizes = materialize(
        Corpus(spark, folder).documents.select("doc_id", "source", size), "sizes"
    )
    mix_plan = mixing.plan_mix(sizes, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding one of five folds out of training."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    scored = toxicity.classify(
        docs, toxicity.train(docs, corpus.labels("toxic").filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents
    scored = quality_rules.classify(
        docs, quality_rules.train(docs, corpus.labels("quality"))
    )
    return scored.select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a classifier trained on heuristics instead of corpus labels."""
    docs = Corpus(spark, folder).documents
    scored = quality_classifier.classify(docs, quality_classifier.train(docs))
    return scored.select("doc_id", "score", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (edges of up to 2 bits)."""
    groups = find_near_duplicate_groups(
        Corpus(spark, folder).documents, shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    corpus = Corpus(spark, folder)
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of every web page."""
    return extract_text(Corpus(spark, folder).pages).select(
        "page_id", "url", "title", "text"
    )


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    return findings.select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
