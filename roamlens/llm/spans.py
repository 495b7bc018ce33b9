"""Helpers for text spans: arrays of (`kind`, `start`, `end`) in code points, end-exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    format_string,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from roamlens.llm.columns import let, prefix_scan

_BLOCK_CHARS = 1024


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum `end` of the first i start-ordered spans."""
    return prefix_scan(
        array_prepend(transform(spans, lambda span: span.end), 0), greatest
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Text with no spans, including
    null text, is returned unchanged.
    """

    def replace_spans(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span.kind))
            segment = concat(
                _substring_from_blocks(blocks, max_ends[i], span.start), placeholder
            )
            return when(span.start >= max_ends[i], segment)

        tail = _substring_from_blocks(
            blocks, element_at(max_ends, -1), size(blocks) * _BLOCK_CHARS
        )
        return concat(array_join(transform(sorted_spans, render_segment), ""), tail)

    def redact_if_needed(sorted_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        context = struct(
            running_max_end(sorted_spans).alias("covered"), blocks.alias("blocks")
        )
        replaced = let(
            context, lambda ctx: replace_spans(sorted_spans, ctx.covered, ctx.blocks)
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(sortable_spans), redact_if_needed)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text blocks. Plain `substring` would scan from the text's start."""
    first, last = ((position / _BLOCK_CHARS).cast("int") for position in (start, end))
    block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return substring(block_text, start % _BLOCK_CHARS + 1, end - start)
