"""Benchmark decontamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A text
that contains t of a set's n shingles must contain one of its first n - t + 1 (Chaudhuri, Ganti and
Kaushik, 2006). Windows must match in full, so that prefix is just the rarest shingle, which is the
only join key. Candidates are then pruned by length and position filters and verified word by word.

The corpus is scanned twice: once for shingle frequencies and once for the join. Full texts are not
shuffled: a fixed-size Bloom filter selects candidate prefixes, and only their context is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roamlens.llm.columns import ascii_lower, row_key, sanitize_text
from roamlens.operators.skew import Lookup, spread
from roamlens.scratch import materialize_with_metric

# Words consist of alphanumeric and non-ASCII characters. Delimiters are enumerated because Java's
# regex engine tests listed characters in a single lookup, but checks ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
SHINGLE_WORDS = 3
# Maximum number of 64-bit blocks in the broadcast Bloom filter, regardless of benchmark size.
FILTER_CELLS = 1 << 21


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each row of `docs`.

    `benchmark` has columns `item_id` and `text`. A window is `window_size` consecutive words of an
    item, or the whole item if it is shorter. Matching is ASCII case-insensitive. `n_hit` counts the
    words covered by any window match, and a document is contaminated if they make up at least
    `min_percent` of its words. `item_ids` holds the sorted, distinct IDs of the matched items.

    Null and empty texts have no words and never match, on either side. Duplicate rows and rows with
    null IDs are each scored on their own text. An item with a null ID counts toward `n_hit` but is
    omitted from `item_ids`. Other columns are not read.
    """
    n_words = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    matches = _find_window_matches(docs, benchmark, window_size).drop("n_words")
    return (
        word_counts.join(matches.hint("merge"), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, leaving all columns unchanged."""
    flagged = _find_window_matches(docs, benchmark, window_size).filter(
        _is_contaminated(min_percent)
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        Lookup(flagged.select("key"), "key")
        .join(keyed_docs, "left_anti")
        .select("row.*")
    )


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(sanitize_text()), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _hash_shingle(words: Column, position: Column, size: Column) -> Column:
    """Hash `size` words starting at `position`. Collisions are safe, as matches are verified."""
    tokens = (when(size > i, get(words, position + i)) for i in range(SHINGLE_WORDS))
    return xxhash64(size, *tokens)


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit` and `item_ids` for documents that contain a window."""
    windows, shingle_sizes = materialize_with_metric(
        _build_benchmark_windows(benchmark, window_size),
        "windows",
        collect_set("shingle_words"),
    )
    tokenized_docs = docs.select(row_key().alias("key"), _tokenize())
    shingles = _explode_shingles(
        tokenized_docs, sorted(shingle_sizes) or [SHINGLE_WORDS]
    )
    prefixes = Lookup(_select_rarest_shingles(windows, shingles), "shingle")

    context_start = greatest(col("position") - (window_size - 1), lit(0))
    candidates = _apply_bloom_filter(shingles, prefixes.table).select(
        "key",
        "shingle",
        "position",
        context_start.alias("first"),
        F.slice("words", context_start + 1, 2 * window_size - 1).alias("around"),
        F.size("words").cast("long").alias("n_words"),
    )
    start = col("position") - col("offset")
    length = F.size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    is_match = F.slice("around", start - col("first") + 1, length) == col("window")
    span = struct(start.alias("start"), (start + length).alias("end"))
    return (
        prefixes.join(candidates)
        .filter(when(in_bounds, is_match))
        .groupBy("key", "n_words")
        .agg(
            _count_covered_positions(sort_array(collect_set(span))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct `window` per `item_id`, with its shingle size in `shingle_words`."""
    items = spread(benchmark.select("item_id", "text").distinct(), "item_id", "text")
    starts = sequence(lit(1), greatest(F.size("words") - window_size + 1, lit(1)))
    return (
        items.select("item_id", _tokenize())
        .select("*", explode(starts).alias("start"))
        .select("item_id", F.slice("words", col("start"), window_size).alias("window"))
        .filter(F.size("window") > 0)
        .distinct()
        .withColumn("shingle_words", least(F.size("window"), lit(SHINGLE_WORDS)))
    )


def _explode_shingles(tokenized_docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one hashed `shingle` per `position` and shingle size."""
    # A non-outer explode would make Spark add an empty-array filter and tokenize each text twice.
    exploded = tokenized_docs.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    hashes = [_hash_shingle(col("words"), col("position"), lit(size)) for size in sizes]
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    return exploded.select("key", "words", "position", shingle.alias("shingle"))


def _select_rarest_shingles(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each window with its least frequent `shingle` and that shingle's `offset`.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    offsets = explode(sequence(lit(0), F.size("window") - col("shingle_words")))
    shingle = _hash_shingle(col("window"), col("offset"), col("shingle_words"))
    window_shingles = windows.withColumn("offset", offsets).withColumn(
        "shingle", shingle
    )
    counts = Lookup(
        _apply_bloom_filter(corpus, window_shingles).groupBy("shingle").count(),
        "shingle",
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    return (
        counts.join(window_shingles, "left")
        .groupBy("item_id", "window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "item_id", "window")
    )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep rows whose `shingle` is in `build_df`, using a blocked Bloom filter.

    The result may include a few false positives.
    """
    block_id = pmod(shiftright("shingle", 18), lit(FILTER_CELLS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    blocks = build_df.groupBy(block_id.alias("cell")).agg(bit_or(mask).alias("bits"))
    might_contain = (block_id == col("cell")) & (col("bits").bitwiseAND(mask) == mask)
    return probe_df.join(broadcast(blocks), might_contain, "left_semi")


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of sorted (`start`, `end`) spans."""

    def make_state(count: Column, end: Column) -> Column:
        return struct(count.alias("words"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return make_state(acc.words + end - greatest(acc.end, span.start), end)

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span).words.cast("long")
