"""Column expressions shared by the text operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return size(array_remove(split(text, r"\s+"), "")).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `translate` is slow, so it is applied only to the uppercase letters."""

    def lower_first_char(segment: Column) -> Column:
        first_char = translate(
            substring(segment, 1, 1), ascii_uppercase, ascii_lowercase
        )
        return concat(first_char, substr(segment, lit(2)))

    return array_join(transform(split(text, "(?=[A-Z])"), lower_first_char), "")


def row_key() -> Column:
    """Return a join key that distinguishes documents even if `doc_id` is null or duplicated."""
    return F.struct(col("doc_id"), xxhash64("text").alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it on each use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. cumulative sum or max) in O(log n) passes.

    Appending to an accumulator would copy it for every element, which is too slow for long arrays.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, scan_step))
