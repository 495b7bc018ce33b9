"""End-to-end tests of the pipeline on a synthetic corpus and every query on the sample corpus."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, lit, size, split, when

import corpus_pipeline
from roamlens import catalog
from roamlens.llm import queries
from roamlens.llm.corpus import Corpus
from roamlens.operators import skew
from roamlens.scratch import materialize
from roamlens.session import run_concurrently
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_low_quality_text,
    prose,
    make_rows_with_edge_cases,
)

pytestmark = pytest.mark.slow

BENCHMARK_TEXT = prose(900, 40)
CLEAN_TEXTS = [prose(seed, 60 + seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [make_low_quality_text(seed) for seed in range(30)]
# The email address is synthetic.
PII_TEXT = f"{prose(901)} someone@example.com"
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    CLEAN_TEXTS[3].replace(" ", "  "),
    f"{prose(902)} {BENCHMARK_TEXT}",
    PII_TEXT,
    prose(903),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    source = when(col("doc_id") % 3 > 0, concat(lit("s"), col("doc_id") % 3))
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)))
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    tables = {
        "documents": documents(spark, make_rows_with_edge_cases(TEXTS)).withColumn(
            "source", source
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, folder):
    docs_df = Corpus(spark, folder).documents
    input_dtypes, texts_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        texts_by_stage[name] = sorted(row.text for row in docs_df.collect())

    assert texts_by_stage["quality_rules"] == sorted(
        [*CLEAN_TEXTS, *TEXTS[-4:], CLEAN_TEXTS[0], TEXTS[-1]]
    )
    assert texts_by_stage["near_dedup"] == sorted([*CLEAN_TEXTS, *TEXTS[-3:]])
    assert texts_by_stage["decontamination"] == sorted([*CLEAN_TEXTS, *TEXTS[-2:]])
    assert texts_by_stage["pii"] == sorted(
        [*CLEAN_TEXTS, f"{prose(901)} [EMAIL]", TEXTS[-1]]
    )
    word_count = F.sum(size(split("text", r"\s+"))).alias("words")
    totals = (
        docs_df.groupBy("source", "target").agg(word_count).orderBy("target").collect()
    )
    assert [row.source for row in totals] == [None, "s2", "s1"]
    assert all(abs(row.words - row.target) <= 3 for row in totals)


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, is_empty):
    rows = [] if is_empty else make_rows_with_edge_cases([prose(1), prose(2, 40_000)])
    docs_df = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    actions = (
        lambda f=stage: f(spark, docs_df, folder).count()
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(spark, *actions) == (
        (0,) * 5 if is_empty else (4, 7, 11, 11, 8)
    )


def test_stages_return_same_rows_with_broadcast_disabled(spark, folder, monkeypatch):
    docs_df = Corpus(spark, folder).documents.withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    stages = (
        corpus_pipeline.deduplicate,
        corpus_pipeline.decontaminate,
        corpus_pipeline.mix,
    )
    actions = [
        lambda f=stage: sorted(map(str, f(spark, docs_df, folder).collect()))
        for stage in stages
    ]
    broadcast_results = run_concurrently(spark, *actions)

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 1)
    assert run_concurrently(spark, *actions) == broadcast_results


def test_queries_on_sample_corpus(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.01"
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    labels = {row[0]: row[1:] for row in conn.sql("FROM labels").fetchall()}
    per_document_queries = (
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.secret_findings,
        queries.personal_data_findings,
        queries.near_duplicates,
        queries.source_mix,
    )
    all_queries = (*per_document_queries, queries.page_texts, corpus_pipeline.run)

    actions = (
        lambda query=query: query(spark, sample_dir).collect() for query in all_queries
    )
    *results, page_rows, mix_rows = run_concurrently(spark, *actions)

    doc_ids = conn.sql("SELECT doc_id FROM documents").fetchall()
    for rows in results:
        assert_rows_equal([row[:1] for row in rows], doc_ids)
    contamination_rows, toxicity_rows, rule_rows, quality_rows = results[:4]
    assert_rows_equal(
        contamination_rows,
        conn.sql(catalog.get_reference_sql(queries.benchmark_contamination)).fetchall(),
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in toxicity_rows
    )
    base_passed_rows = [row for row in rule_rows if not row.base_failed]
    label_matches = (
        [
            r.predicted == labels[r.doc_id][1]
            for r in toxicity_rows
            if r.held_out and r.doc_id in labels
        ],
        [r.kept == labels[r.doc_id][0] for r in base_passed_rows if r.doc_id in labels],
        [r.kept == labels[r.doc_id][0] for r in quality_rows if r.doc_id in labels],
    )
    for matches in label_matches:
        assert sum(matches) / len(matches) > 0.93
    assert len(page_rows) == len(conn.sql("FROM pages")) and all(
        row.text for row in page_rows
    )
    rejected_ids = {r.doc_id for r in rule_rows if not r.kept}
    rejected_ids |= {r.doc_id for r in contamination_rows if r.contaminated}
    assert mix_rows and not rejected_ids & {row.doc_id for row in mix_rows}
