"""Bounded, deterministic sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, lit, pmod, xxhash64

from roamlens.llm.columns import sanitize_text
from roamlens.scratch import materialize_with_metric

_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, key: Column, row_count: int, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of the `row_count` input rows, taking the smallest key hashes.

    A filter at the scan passes only slightly more than `max_rows` rows to the sort and limit.
    """
    if row_count <= max_rows:
        return df
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = (1.05 * max_rows + 50) / row_count
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample distinct `text` values with their `label`, at most half of `max_rows` per class.

    `labels` has `doc_id` and `label`; rows with a null id or a label other than 0 or 1 are
    ignored. Conflicting labels for an id or text resolve to the maximum. Ids are sampled first
    and broadcast, so only the sampled texts are shuffled.
    """
    valid = labels.select("doc_id", col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    doc_labels = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    class_counts_expr = array(count_if(col("label") == 0), count_if(col("label") == 1))
    matched, class_counts = materialize_with_metric(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "labels",
        class_counts_expr,
    )
    negative, positive = (
        bounded_sample(
            matched.filter(col("label") == label), col("doc_id"), size, max_rows // 2
        )
        for label, size in enumerate(class_counts)
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    return sample.groupBy(sanitize_text().alias("text")).agg(
        F.max("label").alias("label")
    )
