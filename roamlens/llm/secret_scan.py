"""Secret scanning with a trigram inverted index.

The index is partitioned by document, as in a search engine. Each row is a segment of up to 64
documents and their postings: a 64-bit bitmap per trigram of the documents that contain it. Spark
combines postings with bitwise AND and OR, and each rule's regex runs only on the resulting
candidates. There is no shuffle, so a trigram shared by all documents does not cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_get,
    coalesce,
    col,
    lit,
    posexplode,
)

from roamlens.llm.batches import iter_chunks
from roamlens.llm.columns import sanitize_text
from roamlens.llm.trigram_query import (
    CASE_FOLD_TABLE,
    BooleanQuery,
    Query,
    regex_to_query,
    trigrams_in,
)

SEGMENT_DOCUMENTS = 64

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as leftmost, non-overlapping ASCII regex matches.

    A match is dropped if its capture `group` is shorter than `min_chars`. Spans cover full matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Any assignment to a name that suggests a secret, cloud access key ids, and long hex strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f][0-9a-f]{23,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: bearer [\w.~+/-]{16,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` in its full `text`.

    Spans are ordered by start offset, then by rule. Null or empty text yields an empty list.
    Duplicate rows and rows with null ids are scanned normally. Other columns are ignored.
    """
    trigrams = set().union(
        *(trigrams_in(regex_to_query(rule.pattern)) for rule in rules)
    )
    return search(build_index(docs, trigrams), rules)


def build_index(docs: DataFrame, trigrams: set[bytes] | None = None) -> DataFrame:
    """Build a trigram index with one row of `documents` and `postings` per segment.

    A full index can be stored and searched later with any rules. An index restricted to
    `trigrams` is much smaller, but is only valid for rules that require no other trigrams.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    codes = (
        None
        if trigrams is None
        else [_encode_trigram(*trigram) for trigram in trigrams]
    )

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 21, codes is None)
        is_indexed[codes or []] = True
        for batch in batches:
            start = 0
            for chunk in iter_chunks(batch["text"]):
                chunk_docs = batch.slice(start, len(chunk))
                start = start + len(chunk)
                for offset in range(0, len(chunk_docs), SEGMENT_DOCUMENTS):
                    yield _build_segment(
                        chunk_docs.slice(offset, SEGMENT_DOCUMENTS), is_indexed
                    )

    return texts_df.mapInArrow(
        iter_segments,
        f"documents array<{texts_df.schema.simpleString()}>, postings map<int, bigint>",
    )


def search(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the `find_secrets` result from an index. Rules without trigrams scan every text."""
    bitmaps = array(
        *(candidates(regex_to_query(rule.pattern), col("postings")) for rule in rules)
    )
    docs = index.select(bitmaps.alias("sets"), "documents").select(
        "sets", posexplode("documents").alias("member", "document")
    )
    rule_flags = array(*(bit_get(col("sets")[i], "member") for i in range(len(rules))))
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(text: str, flags: list[int]) -> list[tuple]:
        matches = sorted(
            (match.start(), rule_idx, match.end())
            for rule_idx, (rule, pattern, flag) in enumerate(
                zip(rules, patterns, flags)
            )
            if flag
            for match in pattern.finditer(text)
            if match.end(rule.group) - match.start(rule.group) >= rule.min_chars
        )
        return [(rules[rule_idx].kind, start, end) for start, rule_idx, end in matches]

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def verify(texts: pa.Array, flags: pa.Array) -> pa.Array:
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            list(map(find_spans, py_texts, flags.to_pylist())), pa.list_(_SPAN_TYPE)
        )

    return docs.select(
        "document.doc_id", verify("document.text", rule_flags).alias("spans")
    )


def candidates(query: Query, postings: Column) -> Column:
    """Return a bitmap of the documents in a segment that match a trigram query."""
    if query is None:
        return lit(-1).cast("long")
    if isinstance(query, BooleanQuery):
        bitmaps = (candidates(subquery, postings) for subquery in query.parts)
        if query.needs_all:
            return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
        return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)
    return coalesce(postings[_encode_trigram(*query)], lit(0))


def _encode_trigram(first, second, third):
    return first << 14 | second << 7 | third


def _build_segment(docs: pa.RecordBatch, is_indexed: np.ndarray) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    doc_ends = np.cumsum([len(text) for text in texts])
    casefolded = np.frombuffer(
        b"".join(texts).translate(CASE_FOLD_TABLE), np.uint8
    ).astype(np.int32)
    codes = _encode_trigram(casefolded[:-2], casefolded[1:-1], casefolded[2:])
    offsets = np.flatnonzero(is_indexed.take(codes))
    doc_idx = np.searchsorted(doc_ends, offsets, side="right")
    within_doc = offsets + 3 <= doc_ends[doc_idx]
    trigrams, trigram_idx = np.unique(codes[offsets[within_doc]], return_inverse=True)
    bitmaps = np.zeros(len(trigrams), np.int64)
    np.bitwise_or.at(bitmaps, trigram_idx, 1 << doc_idx[within_doc])
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays(
                [0, len(docs)], docs.to_struct_array()
            ),
            "postings": pa.MapArray.from_arrays([0, len(trigrams)], trigrams, bitmaps),
        }
    )
