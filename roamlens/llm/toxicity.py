"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is the presence of a hashed n-gram, scaled by its naive Bayes log-count ratio, as in
Wang and Manning (2012), "Baselines and bigrams". Only n-grams that are significantly more frequent
in toxic texts get a weight. Otherwise benign words in a long text would outweigh a single insult,
and a short text would score as toxic simply because it has few benign words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, log, when

from roamlens.llm.batches import iter_chunks, distinct
from roamlens.llm.columns import sanitize_text
from roamlens.llm.linear import LinearScorer, SparseRows, fit_scorer
from roamlens.llm.sampling import sample_labelled_texts
from roamlens.scratch import materialize_with_metric, staging_scope

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 22
# Critical value of the G-test at p = 0.0001.
MIN_EVIDENCE = 15.14
# In a large sample even small differences are significant, but add little signal and hurt sparsity.
MIN_LIFT = 2.5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each task emits a count for every bucket it sees, so use only a few tasks for the bounded sample.
_COUNTING_TASKS = 12


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_ngrams: int = 8192,
    l2: float = 1e-3,
) -> LinearScorer:
    """Fit the classifier on at most `max_rows` documents labelled 1 (toxic) or 0 in `labels`.

    `labels` has `doc_id` and `label`. Texts are deduplicated and null labels are ignored. If no
    features are selected, the model predicts the smoothed fraction of toxic texts for every input.
    """
    class_counts_expr = array(count_if(col("label") == 0), count_if(col("label") == 1))
    with staging_scope(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, max_rows)
        examples, (n_clean, n_toxic) = materialize_with_metric(
            sample, "examples", class_counts_expr
        )
        buckets, ratios = _log_count_ratios(examples, n_clean, n_toxic, max_ngrams)

        def featurize(texts: pa.Array) -> SparseRows:
            row_idx, bucket_ids = hash_ngrams(texts, among=buckets)
            col_idx = np.searchsorted(buckets, bucket_ids)
            return SparseRows(row_idx, col_idx, ratios[col_idx])

        if not len(buckets):
            return LinearScorer(
                featurize, np.zeros(0), math.log((n_toxic + 0.5) / (n_clean + 1))
            )
        return fit_scorer(examples, featurize, len(buckets), l2)


def classify(docs: DataFrame, model: LinearScorer) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Each row is scored independently on its full `text`, so duplicate rows and null ids are
    preserved. Null text is treated as empty. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", model.score(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def hash_ngrams(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct (row index, n-gram hash bucket) pairs as two arrays."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    row_idx = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    bucket_mask = np.full(1 << BUCKET_BITS, among is None)
    if among is not None:
        bucket_mask[among] = True
    pairs = []
    rolling_hash = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        rolling_hash = (rolling_hash[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            bucket_ids = rolling_hash >> (32 - BUCKET_BITS)
            offsets = np.flatnonzero(bucket_mask.take(bucket_ids))
            offsets = offsets[row_idx[offsets] == row_idx[offsets + size - 1]]
            pairs.append(row_idx[offsets] << BUCKET_BITS | bucket_ids[offsets])
    return np.divmod(distinct(np.concatenate(pairs)), 1 << BUCKET_BITS)


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets most associated with toxic texts and their log-count ratios."""
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = (
        examples.coalesce(_COUNTING_TASKS)
        .mapInArrow(_count_texts_by_bucket, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    g_stat = 2 * (
        _log_likelihood(col("clean"), n_clean)
        + _log_likelihood(col("toxic"), n_toxic)
        - _log_likelihood(col("clean") + col("toxic"), n_clean + n_toxic)
    )
    high_lift = counts.filter(
        col("toxic") / n_toxic >= MIN_LIFT * col("clean") / n_clean
    )
    significant = high_lift.filter(g_stat >= MIN_EVIDENCE).orderBy(
        g_stat.desc(), "bucket"
    )
    top_counts = np.array(sorted(significant.take(max_ngrams)), np.int64).reshape(-1, 3)
    buckets, clean_freq, toxic_freq = top_counts.T.copy()
    # One pseudocount, split between the classes in proportion to size, keeps the ratio finite.
    smoothing = 1 / (n_clean + n_toxic)
    return buckets, np.log(
        (toxic_freq / n_toxic + smoothing) / (clean_freq / n_clean + smoothing)
    )


def _log_likelihood(hits: Column, n_texts: int) -> Column:
    return sum(
        when(n > 0, n * log(n / n_texts)).otherwise(0) for n in (hits, n_texts - hits)
    )


def _count_texts_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for label, bucket_counts in enumerate(counts):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for chunk in filter(len, iter_chunks(texts)):
                np.add.at(bucket_counts, hash_ngrams(chunk)[1], np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen, counts[0, seen], counts[1, seen]], ["bucket", "clean", "toxic"]
    )
