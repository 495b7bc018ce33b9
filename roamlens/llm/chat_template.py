"""A chat template that escapes turn content to prevent special-token injection."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from roamlens.llm.columns import let, prefix_scan

# Special tokens used by common chat models and their tokenizers.
SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start` + role + `role_end` + text + `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and `reserved` token. Only the template can emit these tokens, and
    the escaping is lossless.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = SPECIAL_TOKENS
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError("a control string needs two characters, and no backslash")
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker may not recur inside a marker"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        first_chars = re.escape(
            "".join(sorted({"\\", *(s[0] for s in self.control_strings)}))
        )
        return regexp_replace(
            text, rf"(?=[{first_chars}])(?:\\|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of (`role`, `text`) turns into a struct of `text` and `loss_mask`.

        The mask lists the trained role's text spans as `start` and `end` offsets in code points.
        """

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn.role), lit(self.role_end)
            )
            body = self.escape(turn.text)
            is_trained = turn.role == self.trained_role
            return struct(
                header.alias("head"), body.alias("body"), is_trained.alias("trained")
            )

        def format_turn(turn: Column) -> Column:
            return concat(turn["head"], turn.body, lit(self.turn_end))

        def build_text_and_mask(escaped_turns: Column) -> Column:
            def get_span(turn: Column, end_offset: Column) -> Column:
                end = end_offset - len(self.turn_end)
                start = end - length(turn.body)
                return when(
                    turn.trained, struct(start.alias("start"), end.alias("end"))
                )

            lengths = transform(escaped_turns, lambda turn: length(format_turn(turn)))
            spans = zip_with(
                escaped_turns, prefix_scan(lengths, lambda acc, x: acc + x), get_span
            )
            text = array_join(transform(escaped_turns, format_turn), "")
            return struct(text.alias("text"), array_compact(spans).alias("loss_mask"))

        return let(transform(turns, escape_turn), build_text_and_mask)

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            role = substr(
                substring_index(segment, self.role_end, 1), lit(prefix_length + 1)
            )
            text = substring_index(segment, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        prefix_length = len(self.turn_start)
        segments = split(rendered, re.escape(self.turn_end))
        return transform(array_remove(segments, ""), parse_turn)

    def under_mask(self, rendered: Column, loss_mask: Column) -> Column:
        """Return the text covered by a loss mask, unescaped and joined without a separator."""

        # Use Python slicing because Spark's substring rescans from the start on every call.
        @arrow_udf("string")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            extracted = (
                "".join(text[span["start"] : span["end"]] for span in mask)
                for text, mask in zip(
                    (text.as_py() for text in texts), masks.to_pylist()
                )
            )
            return pa.array(extracted, texts.type)

        return self.unescape(extract_spans(rendered, loss_mask))
