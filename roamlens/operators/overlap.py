"""Overlap set similarity join that avoids generating all owner pairs for frequent items.

This follows the size-aware join of Deng, Tao and Li (2018), "Overlap Set Similarity Joins with
Theoretical Guarantees". Small sets are joined on item combinations, which yields no false
positives. The few large sets have too many combinations and are joined on single items instead.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from roamlens.operators.ranking import top_n_per_group
from roamlens.operators.skew import Lookup, block_join, spread
from roamlens.scratch import materialize

# A set is small if it has at most this many combinations of the required size.
MAX_COMBINATIONS = 1_500


def find_overlapping_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return all owner pairs `left` < `right` that share at least `min_shared` (>= 2) items.

    `memberships` contains distinct rows of `owner` and `item`, both bigint, and an optional item
    `weight`. It is scanned several times. The result also includes `shared` (the overlap size),
    `weight` (the total weight of the shared items), `left_size` and `right_size`.
    """
    if "weight" not in memberships.columns:
        memberships = memberships.withColumn("weight", lit(1.0))
    max_small_size = min_shared
    while comb(max_small_size + 1, min_shared) <= MAX_COMBINATIONS:
        max_small_size += 1
    item_counts = memberships.groupBy("owner").agg(count("*").alias("size"))
    set_sizes = Lookup(item_counts.filter(col("size") >= min_shared), "owner")
    members = set_sizes.join(memberships)
    is_small = col("size") <= max_small_size
    pairs = _find_small_set_pairs(members.filter(is_small), min_shared, max_small_size)
    if not set_sizes.table.filter(~is_small).isEmpty():
        pairs = pairs.unionByName(
            _find_large_set_pairs(members, min_shared, max_small_size)
        )
    return pairs


def _find_small_set_pairs(
    members: DataFrame, min_shared: int, max_small_size: int
) -> DataFrame:
    items = sort_array(collect_list(struct("item", "weight")))
    by_owner = spread(members, "owner").groupBy("owner", "size")
    combinations = by_owner.agg(items.alias("rest"), lit(0.0).alias("weight"))
    join_keys = [f"item_{i}" for i in range(min_shared)]
    for key in join_keys:
        combinations = (
            combinations.select("*", posexplode("rest").alias("index", "pick"))
            .withColumns(
                {
                    key: col("pick.item"),
                    "weight": col("weight") + col("pick.weight"),
                    "rest": F.slice("rest", col("index") + 2, max_small_size),
                }
            )
            .drop("index", "pick")
        )
    combinations = materialize(combinations.drop("rest"), "combinations")
    matches = block_join(
        combinations.withColumnsRenamed({"owner": "left", "size": "left_size"}),
        combinations.withColumnsRenamed({"owner": "right", "size": "right_size"}).drop(
            "weight"
        ),
        join_keys,
    )
    # Sets that share n items match on comb(n, min_shared) combinations, each item equally often.
    match_counts = lit([comb(n, min_shared) for n in range(1, max_small_size + 1)])
    num_shared = array_position(match_counts, count("*").cast("int"))
    return (
        matches.filter(col("left") < col("right"))
        .groupBy("left", "right", "left_size", "right_size")
        .agg(
            num_shared.alias("shared"),
            (avg("weight") * num_shared / min_shared).alias("weight"),
        )
    )


def _find_large_set_pairs(
    members: DataFrame, min_shared: int, max_small_size: int
) -> DataFrame:
    """Find overlapping pairs that include a large set, using prefix filtering.

    Candidate generation skips each large set's `min_shared - 1` most frequent items, since any
    match must share at least one other item. The skipped items are then checked for each pair.
    """
    item_frequencies = Lookup(
        members.groupBy("item").agg(count("*").alias("owners")), "item"
    )
    large_sets = item_frequencies.join(members.filter(col("size") > max_small_size))
    order_by = [desc("owners"), "item"]
    frequent_items = Lookup(
        top_n_per_group(large_sets, ["owner"], order_by, min_shared - 1, "rank")
        .groupBy("owner")
        .agg(collect_list("item").alias("popular")),
        "owner",
    )
    probes = frequent_items.join(large_sets).filter(
        ~array_contains("popular", col("item"))
    )
    other_sets = members.withColumnsRenamed({"owner": "other", "size": "other_size"})
    is_canonical_pair = (col("other_size") <= max_small_size) | (
        col("owner") < col("other")
    )
    candidates = (
        block_join(
            materialize(probes.drop("owners", "weight"), "large-sets"),
            other_sets,
            ["item"],
        )
        .filter(is_canonical_pair)
        .groupBy("owner", "size", "other", "other_size", "popular")
        .agg(count("*").alias("shared"), F.sum("weight").alias("weight"))
    )
    other_items = other_sets.select("other", "item", col("weight").alias("extra"))
    for index in range(min_shared - 1):
        candidates = (
            candidates.withColumn("item", get("popular", index))
            .join(other_items, ["other", "item"], "left")
            .withColumn("shared", col("shared") + col("extra").isNotNull().cast("long"))
            .withColumn("weight", col("weight") + zeroifnull("extra"))
            .drop("item", "extra")
        )
    owner_is_left = col("owner") < col("other")
    return candidates.filter(col("shared") >= min_shared).select(
        least("owner", "other").alias("left"),
        greatest("owner", "other").alias("right"),
        when(owner_is_left, col("size"))
        .otherwise(col("other_size"))
        .alias("left_size"),
        when(owner_is_left, col("other_size"))
        .otherwise(col("size"))
        .alias("right_size"),
        "shared",
        "weight",
    )


def jaccard() -> Column:
    """Return the Jaccard similarity of a pair: intersection size divided by union size."""
    return col("shared") / (col("left_size") + col("right_size") - col("shared"))
