"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristics each pass or flag a text. Their accuracies are estimated from their agreement
over the full corpus, and the resulting soft labels train a linear scorer on hashed words and hashed
text statistics. The scorer can also detect low-quality text that no heuristic flags.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from roamlens.llm.batches import map_texts, split_words
from roamlens.llm.columns import row_key, sanitize_text
from roamlens.llm.label_model import LabelModel
from roamlens.llm.linear import LinearScorer, SparseRows, fit_scorer
from roamlens.llm.sampling import bounded_sample
from roamlens.llm.text_statistics import counts, compute_ratios

BUCKETS = 1 << 16

# Label model priors: the fraction of good texts, and how often a heuristic flags good texts and
# junk. No single heuristic detects every kind of junk.
PRIOR_GOOD_RATE = 0.8
PRIOR_GOOD_FLAG_RATE = 0.02
PRIOR_JUNK_FLAG_RATE = 0.4

# Below this word count, a single phone number or duplicate line is enough to skew some ratios.
SHORT_TEXT_WORDS = 50

_BINS_PER_RATIO = 16


@dataclass(frozen=True)
class Heuristic:
    """A labeller that flags texts of at least `min_words` words whose `ratio` is out of range."""

    ratio: str
    at_least: float = -math.inf
    at_most: float = math.inf
    min_words: int = 0

    def objects(self, values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return ((values < self.at_least) | (values > self.at_most)) & (
            n_words >= self.min_words
        )


HEURISTICS = (
    Heuristic("symbols_per_word", at_most=0.1),
    Heuristic("letter_share", at_least=0.85, min_words=SHORT_TEXT_WORDS),
    Heuristic("spelled_word_share", at_least=0.8, min_words=SHORT_TEXT_WORDS),
    Heuristic("mean_word_length", at_least=3, at_most=10),
    Heuristic("capital_share", at_most=0.4),
    Heuristic("top_word_share", at_most=0.2),
    Heuristic("vocabulary_growth", at_least=0.75),
    Heuristic("repeat_share", at_most=0.5, min_words=SHORT_TEXT_WORDS),
    Heuristic("dup_line_share", at_most=0.4),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A quality scorer and the label model that produced its training labels."""

    label_model: LabelModel
    scorer: LinearScorer


def train(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    max_rows: int = 20_000,
    l2: float = 1e-4,
) -> QualityClassifier:
    """Estimate heuristic accuracies on all of `docs` and fit the scorer on the resulting soft labels.

    The scorer trains on at most `max_rows` documents, deduplicated by text. If `docs` is empty, it
    scores every text as `PRIOR_GOOD_RATE`.
    """
    bits = np.arange(len(heuristics))

    def apply_heuristics(texts: pa.Array) -> np.ndarray:
        stats = counts(texts)
        ratios = compute_ratios(stats)
        n_words = stats["n_words"]
        return np.column_stack(
            [
                heuristic.objects(ratios[heuristic.ratio], n_words)
                for heuristic in heuristics
            ]
        )

    vote_mask = map_texts(
        sanitize_text(),
        lambda texts: pa.array(apply_heuristics(texts) @ (1 << bits)),
        "long",
    )
    histogram = docs.select(vote_mask.alias("votes")).groupBy("votes").count().collect()
    patterns, pattern_counts = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    prior_rates = (
        np.full(len(bits), rate)
        for rate in (PRIOR_GOOD_FLAG_RATE, PRIOR_JUNK_FLAG_RATE)
    )
    model = LabelModel(PRIOR_GOOD_RATE, *prior_rates).fitted(
        patterns[:, None] >> bits & 1, pattern_counts
    )
    if not histogram:
        prior_log_odds = math.log(PRIOR_GOOD_RATE / (1 - PRIOR_GOOD_RATE))
        return QualityClassifier(
            model, LinearScorer(hashed_features, np.zeros(BUCKETS), prior_log_odds)
        )

    def compute_soft_labels(texts: pa.Array) -> pa.Array:
        return pa.array(model.posterior(apply_heuristics(texts)))

    keyed_df = docs.select(row_key().alias("key"), "text")
    sampled_keys_df = bounded_sample(
        keyed_df.select("key"), col("key"), int(pattern_counts.sum()), max_rows
    )
    sample_df = keyed_df.join(broadcast(sampled_keys_df), "key", "left_semi").select(
        sanitize_text().alias("text")
    )
    training_df = sample_df.distinct().withColumn(
        "label", map_texts(col("text"), compute_soft_labels, "double")
    )
    return QualityClassifier(
        model, fit_scorer(training_df, hashed_features, BUCKETS, l2)
    )


def classify(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add `score` (the probability that a text is good) and `kept` (`score >= min_score`).

    Rows are scored independently on their full `text`, so duplicate rows and null ids are preserved.
    Text that is null or has no words scores 0. Existing `score` and `kept` columns are replaced.
    """
    has_word = sanitize_text().rlike(r"[^\x20\x09-\x0D]")
    score = when(has_word, classifier.scorer.score(sanitize_text())).otherwise(0.0)
    return docs.withColumn("score", score).withColumn("kept", col("score") >= min_score)


def hashed_features(texts: pa.Array) -> SparseRows:
    """Build hashed features from square-root term frequencies and one-hot encoded ratio bins.

    Term frequencies are normalised by word count. Short texts use a separate set of bins.
    """
    row, words = split_words(texts)
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    flat_indices = [row * BUCKETS + (hashes % BUCKETS)[words.indices.to_numpy()]]
    stats = counts(texts)
    feature_values = [1 / stats["n_words"][row]]
    is_short = stats["n_words"] < SHORT_TEXT_WORDS
    for name, values in compute_ratios(stats).items():
        bin_index = (
            2 * (np.log2(1 + values) * _BINS_PER_RATIO).astype(np.int64) + is_short
        )
        flat_indices.append(
            np.arange(len(texts)) * BUCKETS
            + (zlib.crc32(name.encode()) + bin_index) % BUCKETS
        )
        feature_values.append(np.ones(len(texts)))
    unique_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    totals = np.bincount(inverse, np.concatenate(feature_values))
    return SparseRows(*np.divmod(unique_indices, BUCKETS), np.sqrt(totals))
