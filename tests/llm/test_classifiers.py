"""Tests for toxicity, quality rules and the weak-label quality classifier, on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roamlens.llm import (
    linear,
    quality_classifier,
    quality_rules,
    text_statistics,
    toxicity,
)
from roamlens.llm.boosted_trees import fit_forest
from roamlens.llm.label_model import LabelModel
from roamlens.llm.sampling import sample_labelled_texts
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_low_quality_text,
    prose,
    make_rows_with_edge_cases,
    split_words,
)

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic stand-ins for insults.
TOXIC_WORDS = ["Zorblax", "grimpth", "SNYXW"]


def counted_plainly(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        dup_lines,
        len(repeated_positions),
    )


def make_toxic_text(seed, num_words=120):
    words = prose(seed, num_words).split()
    rng = random.Random(seed)
    words[rng.randrange(num_words)] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab  \n\n\t\x0b\x1c\xa0#é😀", max_size=60), min_size=1, max_size=5)
)
def test_text_statistics_match_reference(texts):
    counts = text_statistics.counts(pa.array(["padding", *texts])[1:])
    actual = zip(*(counts[name] for name in quality_rules.REPORTED_COUNTS))
    assert list(actual) == list(map(counted_plainly, texts))


def test_boosted_trees_learn_and_stay_monotonic_despite_conflicting_labels():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = (
        features[:, 0] + (np.abs(features[:, 1] - 0.5) < 0.2) - features[:, 2] > 0.3
    ).astype(float)
    labels[features[:, 0] > 0.95] = 0
    forest = fit_forest(features[:3000], labels[:3000], directions=[1, 0, -1])
    assert ((forest.probability(features[3000:]) >= 0.5) == labels[3000:]).mean() > 0.88
    for feature_index, direction in [(0, 1), (2, -1)]:
        perturbed = features + np.eye(3)[feature_index] * rng.random((len(features), 1))
        assert (
            direction * (forest.probability(perturbed) - forest.probability(features))
            >= -1e-12
        ).all()


def test_expectation_maximisation_recovers_labelling_function_rates():
    rng = np.random.default_rng(2)
    true_model = LabelModel(
        0.3, np.array([0.9, 0.8, 0.7, 0.5]), np.array([0.05, 0.1, 0.3, 0.5])
    )
    is_positive = rng.random((50_000, 1)) < true_model.share
    rates = np.where(is_positive, true_model.on_positive, true_model.on_negative)
    votes = rng.random(rates.shape) < rates
    initial_model = LabelModel(0.5, np.full(4, 0.7), np.full(4, 0.3))
    model = initial_model.fitted(*np.unique(votes, axis=0, return_counts=True))
    assert model.share == pytest.approx(true_model.share, abs=0.03)
    assert model.accuracies == pytest.approx(true_model.accuracies, abs=0.05)


def test_labelled_sample_is_capped_per_class_and_deterministic(spark):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(500)])
    rows = [(n, int(n < 7)) for n in range(900)] + [(None, 1), (8, None), (9, 5)]
    labels_df = spark.createDataFrame(rows, LABEL_SCHEMA)
    sample = sample_labelled_texts(docs_df, labels_df, max_rows=40).collect()
    assert Counter(row.label for row in sample) == {0: 20, 1: 7}
    assert_rows_equal(
        sample_labelled_texts(docs_df.repartition(3), labels_df, max_rows=40), sample
    )


def test_quality_rules_reject_unseen_low_quality_text_and_keep_prose(spark):
    texts = [
        make_low_quality_text(n // 4) if n % 4 == 0 else prose(n, 50 + n)
        for n in range(200)
    ]
    rows = make_rows_with_edge_cases([*texts, prose(1, 49), prose(1, 90_000)])
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(100)], LABEL_SCHEMA
    )

    classified_rows = quality_rules.classify(
        docs_df, quality_rules.train(docs_df, labels_df)
    ).collect()

    assert len(classified_rows) == len(rows)
    for row in classified_rows:
        actual_counts = tuple(row[name] for name in quality_rules.REPORTED_COUNTS)
        assert actual_counts == counted_plainly(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.text not in texts[::4] and row.n_words >= 50)


def test_toxicity_detects_single_toxic_word_in_unseen_texts_of_any_length(spark):
    texts = [make_toxic_text(n) if n % 4 == 0 else prose(n) for n in range(400)]
    toxic_texts = {*texts[::4], long_toxic_text := make_toxic_text(1, 60_000)}
    rows = make_rows_with_edge_cases([*texts, long_toxic_text, prose(2, 60_000)])
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(300)], LABEL_SCHEMA
    )

    scored_rows = toxicity.classify(
        docs_df, toxicity.train(docs_df, labels_df)
    ).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [
        row.doc_id for row in scored_rows if row.predicted != (row.text in toxic_texts)
    ] == []


def test_ngram_hashes_are_independent_of_other_texts_in_batch():
    texts = ["ab", "", "Zorblax é", "x"]
    row_indices, buckets = toxicity.hash_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        _, expected_buckets = toxicity.hash_ngrams(pa.array([text]))
        assert buckets[row_indices == i].tolist() == expected_buckets.tolist()


@pytest.mark.parametrize("shard_cells", [linear.CELLS_PER_SHARD, 20_000])
def test_weakly_supervised_classifier_separates_low_quality_text_from_prose(
    spark, monkeypatch, shard_cells
):
    monkeypatch.setattr(linear, "CELLS_PER_SHARD", shard_cells)
    texts = [
        make_low_quality_text(n // 5) if n % 5 == 0 else prose(n, 20 + n)
        for n in range(400)
    ]
    texts[1::10] = [f"{prose(n, 8)} +1 (202) 555-01{n:02}" for n in range(40)]
    rows = make_rows_with_edge_cases([*texts, long_text := prose(1, 60_000)])
    docs_df = documents(spark, rows)

    classifier = quality_classifier.train(docs_df, max_rows=250)
    scored_rows = quality_classifier.classify(docs_df, classifier).collect()

    assert len(scored_rows) == len(rows)
    assert classifier.label_model.share == pytest.approx(0.8, abs=0.05)
    for row in scored_rows:
        if row.text in (*texts, long_text):
            assert row.kept == (row.text not in texts[::5])
        elif not split_words(row.text):
            assert (row.score, row.kept) == (0, False)


@pytest.mark.parametrize("rows", [[], [(1, prose(1))]])
def test_classifiers_keep_prose_when_training_data_is_insufficient(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    prediction_dfs = (
        toxicity.classify(docs_df, toxicity.train(docs_df, labels_df)).selectExpr(
            "predicted = 0"
        ),
        quality_rules.classify(docs_df, quality_rules.train(docs_df, labels_df)).select(
            "kept"
        ),
        quality_classifier.classify(docs_df, quality_classifier.train(docs_df)).select(
            "kept"
        ),
    )
    for prediction_df in prediction_dfs:
        assert_rows_equal(prediction_df, [(True,)] * len(rows))
