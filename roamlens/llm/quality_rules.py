"""Quality filtering with two base rules and boosted trees trained on document statistics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roamlens.llm.batches import map_texts
from roamlens.llm.boosted_trees import Forest, fit_forest
from roamlens.llm.columns import sanitize_text, expand_struct
from roamlens.llm.sampling import sample_labelled_texts
from roamlens.llm.text_statistics import RATIOS, StatsTable, counts, compute_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Regardless of labels, more markup or repetition never raises a score; more words never lower it.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "top_word_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "log_words": 1,
    "letter_share": 1,
    "spelled_word_share": 1,
    "vocabulary_growth": 1,
}

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
) -> Forest:
    """Fit boosted trees on at most `max_rows` documents labelled 1 (good) or 0 in `labels`.

    Only the sample's statistics are collected to the driver. Documents that fail the base rules
    are excluded from training, since they are rejected regardless of score. If the remaining
    sample does not contain both classes, the model accepts everything.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        stats = counts(texts)
        rows = _build_feature_matrix(stats).tolist()
        return pa.array(rows, pa.list_(pa.float64()), mask=_fails_base_rules(stats))

    statistics = map_texts(col("text"), extract_features, "array<double>").alias(
        "statistics"
    )
    examples = (
        sample_labelled_texts(docs, labels, max_rows)
        .select(statistics, "label")
        .collect()
    )
    data = np.array(
        sorted([*row.statistics, row.label] for row in examples if row.statistics)
    )
    if not len(data) or data[:, -1].min() == data[:, -1].max():
        return Forest.constant(np.inf)
    return fit_forest(
        data[:, :-1], data[:, -1], [monotonic.get(name, 0) for name in RATIOS]
    )


def classify(docs: DataFrame, forest: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the `REPORTED_COUNTS` columns, `base_failed`, the model `score` and the `kept` flag.

    `base_failed` flags texts with fewer than 50 words or with over half of their words in repeated
    n-grams. Other texts are kept if they score at least `min_score`. Each row is scored
    independently on its full `text`, so duplicate rows and null ids are preserved. Null or empty
    text has zero counts and fails. Existing columns with the same names are overwritten.
    """

    def classify_batch(texts: pa.Array) -> pa.Array:
        stats = counts(texts)
        failed = _fails_base_rules(stats)
        score = forest.probability(_build_feature_matrix(stats))
        fields = {name: stats[name] for name in REPORTED_COUNTS}
        fields |= {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(fields).to_struct_array()

    count_fields = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, score double"
    return expand_struct(docs, map_texts(sanitize_text(), classify_batch, schema))


def _fails_base_rules(stats: StatsTable) -> np.ndarray:
    n_words = stats["n_words"]
    n_repeat_words = stats["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _build_feature_matrix(stats: StatsTable) -> np.ndarray:
    ratios = compute_ratios(stats)
    return np.column_stack([ratios[name] for name in RATIOS])
