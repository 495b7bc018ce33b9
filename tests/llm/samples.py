"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba co di en fu ga hi jo ka lu mé no pi qua ra so ti ul ve wö".split()

# Edge cases: null, no words, unusual whitespace and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "a\xa0b c\x1fd\x00e",
    "😀 İ ſ Σ",
]

# Column names that operators use themselves, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "key row score kept spans size target taken lot draw rank count group words node".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words with little repetition."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    separators = (".\n" if i % 12 == 11 else " " for i in range(words))
    return "".join(
        token + separator for token, separator in zip(tokens, separators)
    ).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate symbol-heavy text, a navigation bar or repeated lines, depending on the seed."""
    words = prose(seed).split()
    variants = (
        "*** ".join(words),
        " | ".join(words),
        "\n".join([" ".join(words[:8])] * 15),
    )
    return variants[seed % len(variants)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame, adding `CONFLICTING_COLUMN_NAMES` as string columns."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
    return spark.createDataFrame(
        padded_rows, f"doc_id long, text string, {extra_ddl}"
    ).coalesce(2)


def make_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Number the texts from 0, then append edge cases, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[-1])]
