"""Mix sources by target weight, meeting each source's token budget exactly where possible.

Each source is repeated in full as many times as its target allows. The remainder is a subset-sum
problem, solved on the histogram of document lengths: a source of n tokens has at most sqrt(2n)
distinct lengths, regardless of its document count. A seeded hash (`draw`) then samples the required
number of documents of each length.

Sampling reduces to one hash cutoff per source and length. The cutoffs are joined to the documents
as a lookup table, so the text is only shuffled if that table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roamlens.operators.skew import Lookup
from roamlens.scratch import materialize

# Tokens of each budget to allocate by dynamic programming. The rest are allocated proportionally.
KNAPSACK_TOKENS = 1 << 16
# Hash prefix lengths for counting each source and length's documents in progressively finer buckets.
BUCKET_BITS = (8, 16)

_SOURCE_LENGTH_KEY = ("origin", "size")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Map each source to its weight by name, using `default` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by name, nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[position % len(weights)]


def plan_mix(
    docs: DataFrame,
    weights: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-source `source_size` and `target`, and per-row `copies` and `taken` (tokens used).

    `docs` must have `doc_id`, `source` and `size` (token count). The budget is the fraction `share`
    of all tokens, split across sources by `weights`, an expression evaluated on one row per
    `source`. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed to the other sources by weight.

    A null source is treated as a regular source. Rows with a null or zero size are never sampled.
    Duplicate rows and rows with null ids count as separate documents. Hash ties are broken on the
    full row, so results are deterministic. Existing columns with the added names are replaced.
    """
    keyed_df = docs.select(
        _source_join_key(),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        struct("*").alias("row"),
    )
    hashes_df = materialize(keyed_df.drop("row"), "draws")
    quotas_df = _compute_quotas(
        hashes_df, _compute_source_targets(hashes_df, weights, share, max_repeats), seed
    )
    # Rows that need the positional tie-breaker are identical, so any choice gives the same result.
    tie_breakers = (col("row").cast("string"), monotonically_increasing_id())
    marked_df = _mark_sampled_rows(
        keyed_df,
        hashes_df,
        quotas_df,
        [xxhash64(lit(seed), key) for key in tie_breakers],
    )

    copies = when(
        col("size") > 0, col("passes") + col("is_drawn").cast("int")
    ).otherwise(0)
    plan_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": copies,
        "taken": copies * col("size"),
    }
    input_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in plan_columns
    ]
    return marked_df.select(
        *input_columns, *(column.alias(name) for name, column in plan_columns.items())
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a plan `copies` times, adding a 1-based `copy` index."""
    copy_index = explode(sequence(lit(1), "copies"))
    return plan_df.filter("copies > 0").withColumn("copy", copy_index)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select for a token total closest to `budget`.

    All but the last `KNAPSACK_TOKENS` are allocated proportionally to preserve the length
    distribution. The rounding remainder at each length carries over to the next shorter one.
    """
    selected = np.zeros(len(lengths), np.int64)
    total_tokens = int(lengths @ counts)
    proportional_budget = max(0, budget - KNAPSACK_TOKENS)
    cumulative_tokens = allocated = 0
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    for index in longest_first:
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        selected[index] = min(
            count,
            (cumulative_tokens * proportional_budget // total_tokens - allocated)
            // length,
        )
        allocated += length * int(selected[index])
    order = np.random.default_rng(abs(seed)).permutation(longest_first)
    selected[order] += _solve_knapsack(
        lengths[order], (counts - selected)[order], budget - allocated
    )
    return selected


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Solve bounded subset sum, returning the counts whose token total is closest to `budget`.

    Ties go to the lower total. Binary splitting groups documents of each length into chunks of
    1, 2, 4 and so on, which can sum to any count.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros((len(reachable), 2), np.int64)
    for index, (length, remaining) in enumerate(zip(lengths.tolist(), counts.tolist())):
        chunk_size = min(1, remaining)
        while 0 < chunk_size * length < len(reachable) and not reachable[budget]:
            tokens = chunk_size * length
            new_totals = tokens + np.flatnonzero(
                reachable[:-tokens] & ~reachable[tokens:]
            )
            reachable[new_totals], backpointers[new_totals] = True, (index, chunk_size)
            remaining -= chunk_size
            chunk_size = min(2 * chunk_size, remaining)
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, chunk_size = backpointers[total]
        selected[index] += chunk_size
        total -= chunk_size * lengths[index]
    return selected


def _source_join_key() -> Column:
    """Wrap `source` in a struct for a null-safe join key, since structs of null compare equal."""
    return struct("source").alias("origin")


def _compute_source_targets(
    hashes_df: DataFrame, weights: Column, share: float, max_repeats: int
) -> DataFrame:
    """Return `source`, `source_size` and `target`, redistributing excess until no new source is capped."""
    weight = greatest(weights.cast("double"), lit(0.0))
    sizes_df = hashes_df.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(sizes_df.withColumn("weight", weight), "sources")
    cap = max_repeats * col("source_size")
    tokens_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = tokens_per_weight * col("weight") > cap
        n_capped, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(tokens_per_weight * col("weight"), cap.cast("double"))
            return sources_df.select("source", "source_size", target.alias("target"))
        tokens_per_weight = max(tokens_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _compute_quotas(
    hashes_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute full `passes` and the `quota` of rows that get an extra copy, per source and length."""

    def allocate_source_budget(histogram: pa.Table) -> pa.Table:
        target, source_size = (
            histogram[name][0].as_py() for name in ("target", "source_size")
        )
        sizes, counts = (histogram[name].to_numpy() for name in ("size", "count"))
        passes, remainder = divmod(round(target), max(source_size, 1))
        is_full_pass, quota = np.divmod(
            fit_budget(sizes, counts, remainder, seed), counts
        )
        plan = histogram.append_column(
            "passes", pa.array(passes + is_full_pass, pa.int32())
        )
        return plan.append_column("quota", pa.array(quota))

    keyed_targets_df = targets_df.select(_source_join_key(), "source_size", "target")
    histogram_df = (
        hashes_df.groupBy(*_SOURCE_LENGTH_KEY).count().join(keyed_targets_df, "origin")
    )
    schema = f"{histogram_df.schema.toNullable().toDDL()}, passes int, quota long"
    return (
        histogram_df.groupBy("origin")
        .applyInArrow(allocate_source_budget, schema)
        .drop("count")
    )


def _add_cutoffs(hashes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Add each quota's hash `cutoff` and reduce `quota` to the rows still needed at that hash.

    Bucket counts narrow the search in stages, so no task sorts all hashes of one source and length.
    """
    buckets = {f"lot_{bits}": shiftright("draw", 64 - bits) for bits in BUCKET_BITS}
    hashes_df = hashes_df.withColumns(buckets)
    join_keys = list(_SOURCE_LENGTH_KEY)
    for sort_key in (*buckets, "draw"):
        preceding_count = F.sum("count").over(
            Window.partitionBy(join_keys).orderBy(sort_key)
        ) - col("count")
        quotas_df = (
            hashes_df.groupBy(*join_keys, sort_key)
            .count()
            .join(quotas_df.hint("merge"), join_keys)
            .withColumn("quota", col("quota") - preceding_count)
            .filter("0 <= quota AND quota < count")
            .drop("count")
        )
        join_keys = [*join_keys, sort_key]
    return quotas_df.drop(*buckets).withColumnRenamed("draw", "cutoff")


def _mark_sampled_rows(
    df: DataFrame,
    hashes_df: DataFrame,
    quotas_df: DataFrame,
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Add the cutoffs and `is_drawn`, recursively rehashing rows tied at a cutoff."""
    cutoffs = Lookup(_add_cutoffs(hashes_df, quotas_df), *_SOURCE_LENGTH_KEY)
    joined_df = cutoffs.join(df)
    is_tied = (col("draw") == col("cutoff")) & (col("quota") > 0)
    marked_df = joined_df.filter(~is_tied).withColumn(
        "is_drawn", col("draw") < col("cutoff")
    )
    remaining_quotas_df = cutoffs.table.filter("quota > 0").drop("cutoff")
    if remaining_quotas_df.isEmpty():
        return marked_df
    tied_df = materialize(
        joined_df.filter(is_tied)
        .select(*df.columns)
        .withColumn("draw", tie_breakers[0]),
        "tied",
    )
    return marked_df.unionByName(
        _mark_sampled_rows(tied_df, tied_df, remaining_quotas_df, tie_breakers[1:])
    )
