"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code join keys.

Fingerprints are deduplicated before comparison, so exact duplicates cost one row per task.
Large groups stay connected without enumerating all of their pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from roamlens.llm import golay
from roamlens.llm.batches import map_texts
from roamlens.llm.columns import row_key, sanitize_text
from roamlens.operators.components import connected_components
from roamlens.operators.ranking import first_per_group, top_n_per_group
from roamlens.operators.skew import HotKeys, Lookup
from roamlens.scratch import materialize, materialize_with_metric

HASH_SEED = 42
# Fingerprints in buckets larger than this are linked via midpoints instead of compared pairwise.
MAX_COMPARED = 512

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(text, hash_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    minimum id in the connected component. It is null only if all ids in the component are null.
    Null and empty texts have fingerprint 0. Duplicate rows are kept. Other columns are ignored.
    """
    hashed = docs.select(
        "doc_id", fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    groups = materialize(
        _group_fingerprints(hashed, col("doc_id"), max_distance), "classes"
    )
    component_ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    lookup = (
        HotKeys.of(groups, ["group"])
        .join(groups.drop("first"), component_ids)
        .drop("group")
    )
    doc_components = HotKeys.of(hashed, ["fingerprint"]).join(hashed, lookup)
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with all columns unchanged.

    The row with the smallest `doc_id` (nulls last) is kept. Ties are broken by a hash of the text
    and then by the other columns, so identical rows are deduplicated too. Other texts are shuffled
    only if there are too many keys to drop for a broadcast join.
    """
    key = row_key().alias("key")
    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    hashed = materialize(docs.select(key, fingerprint_col), "fingerprints")
    groups = _group_fingerprints(
        hashed, struct(isnull("key.doc_id").alias("last"), "key"), max_distance
    )
    canonical = groups.groupBy("group").agg(F.min("first")["key"].alias("key"))
    rows = docs.select(key, struct("*").alias("row"))
    is_kept = isnotnull("stays")
    key_counts = hashed.groupBy("key").count()
    flagged = key_counts.join(
        canonical.select("key", lit(True).alias("stays")), "key", "left"
    )
    dup_keys = flagged.filter(~is_kept | (col("count") > 1)).select(
        "key", is_kept.alias("stays")
    )
    dup_keys = Lookup(dup_keys, "key")
    deduped = dup_keys.join(rows, "left_anti")
    ties = Lookup(dup_keys.table.filter("stays"), "key")
    if ties.size:
        tiebreak = col("row").dropFields("text").cast("string")
        deduped = deduped.union(
            first_per_group(ties.join(rows, "left_semi"), ["key"], [tiebreak])
        )
    return deduped.select("row.*")


def links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`source`, `target`) between distinct fingerprints within `max_distance` bits.

    Every such pair is connected directly or, in an oversized bucket, through a third fingerprint.
    """
    fp = col("fingerprint")
    index = fingerprints.select(
        fp, explode(golay.index_keys(fp, max_distance)).alias("key")
    )
    probes = fingerprints.select(
        fp, explode(golay.probe_keys(fp, max_distance)).alias("key")
    )
    # Keep one member beyond the comparison limit to detect oversized buckets.
    buckets = (
        top_n_per_group(index, ["key"], [fp], MAX_COMPARED + 1, "rank")
        .groupBy("key")
        .agg(collect_list(fp).alias("members"))
    )
    is_oversized = size("members") > MAX_COMPARED
    neighbours = F.filter(
        "members",
        lambda other: (other < fp) & (_hamming_distance(fp, other) <= max_distance),
    )
    matches = (
        probes.join(buckets.hint("merge"), "key")
        .filter(is_oversized | (array_min("members") < fp))
        .select(
            fp,
            is_oversized.alias("crowded"),
            when(~is_oversized, neighbours).alias("near"),
        )
        .filter(col("crowded") | (size("near") > 0))
    )
    matches, n_oversized = materialize_with_metric(
        matches, "matches", count_if("crowded")
    )
    edges = matches.select(fp.alias("source"), explode("near").alias("target"))
    if n_oversized:
        hot_key_fingerprints = matches.filter("crowded").select(fp).distinct()
        return edges.union(_link_via_midpoints(hot_key_fingerprints, max_distance))
    return edges


def _group_fingerprints(
    hashed: DataFrame, order_by: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `order_by` (`first`) and its `group`."""
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min(order_by).alias("first")), "distinct"
    )
    components = connected_components(links(nodes.select("fingerprint"), max_distance))
    return nodes.join(components, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("component_id", "fingerprint").alias("group")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from oversized buckets using a fixed number of rows per fingerprint.

    Two fingerprints are within `max_distance` if and only if some midpoint lies within half that
    distance of both. Fingerprints that share a midpoint are linked to the smallest of them, which
    is within `max_distance` of each.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        subsets = (
            bits
            for weight in range(radius + 1)
            for bits in combinations(range(64), weight)
        )
        masks = np.array([sum(1 << bit for bit in bits) for bits in subsets], np.uint64)
        exploded = fingerprints.select(
            "fingerprint", explode(lit(masks.view(np.int64))).alias("flip")
        )
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")

    half = max_distance // 2
    targets = (
        expand_hamming_ball(half)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("target"))
    )
    edges = expand_hamming_ball(max_distance - half).join(
        targets.hint("merge"), "midpoint"
    )
    return edges.selectExpr("fingerprint AS source", "target").filter(
        "source != target"
    )


def _hamming_distance(one: Column, other: Column) -> Column:
    return bit_count(one.bitwiseXOR(other))
