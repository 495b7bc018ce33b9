"""Language-independent text statistics: counts and ratios.

Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
Words and lines are compared exactly. Every non-ASCII character is treated as a letter.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roamlens.llm.batches import distinct, split_words

# Characters typical of markup, tables and spam.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

RATIOS = (
    "log_words",
    "mean_word_length",
    "symbols_per_word",
    "letter_share",
    "capital_share",
    "digit_share",
    "spelled_word_share",
    "top_word_share",
    "vocabulary_growth",
    "repeat_share",
    "dup_line_share",
)

_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTER_BYTES = string.ascii_letters.encode() + _UTF8_LEAD_BYTES
_BYTE_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": SYMBOLS.encode(),
    "n_letters": _LETTER_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}

StatsTable = dict[str, np.ndarray]


def counts(texts: pa.Array) -> StatsTable:
    """Compute exact character, word and line counts for each text.

    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words in any
    word trigram that occurs at least twice, including its first occurrence.
    """
    return _count_characters(texts) | _count_words(texts) | _count_lines(texts)


def compute_ratios(stats: StatsTable) -> StatsTable:
    """Compute the `RATIOS` for each text. All are 0 for a text with no words."""
    n_words, n_chars, n_lines = (
        np.maximum(stats[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    return {
        "log_words": np.log(n_words),
        "mean_word_length": stats["word_chars"] / n_words,
        "symbols_per_word": stats["n_symbols"] / n_words,
        "letter_share": stats["n_letters"] / n_chars,
        "capital_share": stats["n_capitals"] / n_chars,
        "digit_share": stats["n_digits"] / n_chars,
        "spelled_word_share": stats["n_spelled_words"] / n_words,
        "top_word_share": np.maximum(stats["n_top_word"] - 1, 0) / n_words,
        # Herdan's exponent. Unlike the type-token ratio, it barely decreases with text length.
        "vocabulary_growth": np.log1p(stats["n_distinct_words"]) / np.log1p(n_words),
        "repeat_share": stats["n_repeat_words"] / n_words,
        "dup_line_share": stats["n_dup_lines"] / n_lines,
    }


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and the last end."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _count_characters(texts: pa.Array) -> StatsTable:
    data, bounds = _get_utf8_buffers(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(bounds)) + data
    histogram = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: histogram[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }


def _count_words(texts: pa.Array) -> StatsTable:
    n_texts, (row_idx, words) = len(texts), split_words(texts)
    word_ids = words.indices.to_numpy()
    vocab_size = len(words.dictionary)

    # Extend n-grams one word at a time, so equal ids mean the same n-gram in the same text.
    # Only a repeated n-gram can be the prefix of a longer repeated n-gram.
    ngram_ids, word_freq = _factorize(row_idx * vocab_size + word_ids)
    starts = np.arange(len(row_idx))
    ngram_freq = word_freq
    padded_row_idx = np.append(row_idx, np.full(REPEAT_WINDOW_WORDS, -1))
    for step in range(1, REPEAT_WINDOW_WORDS):
        can_extend = (ngram_freq > 1) & (
            padded_row_idx[starts + step] == row_idx[starts]
        )
        starts = starts[can_extend]
        ngram_ids, ngram_freq = _factorize(
            ngram_ids[can_extend] * vocab_size + word_ids[starts + step]
        )
    is_repeated = np.zeros(len(row_idx), bool)
    is_repeated[starts[ngram_freq > 1, None] + np.arange(REPEAT_WINDOW_WORDS)] = True

    max_word_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_freq, row_idx, word_freq)
    data, bounds = _get_utf8_buffers(words.dictionary)
    starts_with_letter = np.isin(data[bounds[:-1]], list(_LETTER_BYTES))
    return {
        "n_words": np.bincount(row_idx, minlength=n_texts),
        "n_distinct_words": np.rint(
            np.bincount(row_idx, 1 / word_freq, n_texts)
        ).astype(np.int64),
        "n_spelled_words": np.bincount(
            row_idx[starts_with_letter[word_ids]], minlength=n_texts
        ),
        "n_top_word": max_word_freq,
        "n_repeat_words": np.bincount(row_idx[is_repeated], minlength=n_texts),
    }


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys` and return each element's integer code and frequency."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.bincount(codes)[codes]


def _count_lines(texts: pa.Array) -> StatsTable:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(row_idx, minlength=len(texts))
    n_distinct = np.bincount(
        distinct(row_idx << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
