import random
import re

import pytest

from roamlens.llm import decontamination
from roamlens.llm.decontamination import detect_contamination, drop_contaminated
from roamlens.operators import skew
from tests.compare import assert_rows_equal
from tests.llm.samples import ascii_lower, documents, prose, make_rows_with_edge_cases

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_expected_contamination(text, items):
    doc_words = words(text)
    matched_positions = set()
    ngram_index = {}
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    matched_ids = set()
    for n in set(map(len, ngram_index)):
        for start in range(len(doc_words) - n + 1):
            if (ngram := tuple(doc_words[start : start + n])) in ngram_index:
                matched_positions.update(range(start, start + n))
                matched_ids |= ngram_index[ngram]
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)

    def make_yes_no_text(num_words):
        return " ".join(rng.choices(["yes", "no"], k=num_words))

    long_item = prose(100, 30)
    items = [
        long_item,
        long_item,
        "zq1 zq2 zq3 zq4",
        "Zq5",
        "zq6-ZQ7",
        "École x",
        None,
        "",
        "?!",
    ]
    items = [
        *enumerate(items + [make_yes_no_text(18) for _ in range(12)]),
        (None, "zq8 zq9"),
        (3, "Zq5"),
    ]
    item_words = long_item.split()
    texts = [
        long_item,
        " ".join(item_words[:12]),
        "; ".join(item_words[17:]).encode().upper().decode(),
        " ".join(item_words[:13]) + " filler" * 247,
        " ".join(item_words[:13]) + " filler" * 248,
        "zq1 zq2 zq3",
        "zq2 zq3 zq4 zq6",
        "école x zq5_zq6 zq7 zq8 zq9 ÉCOLE X",
        prose(5, 50_000) + " zq1 zq2 zq3 zq4",
        *(make_yes_no_text(200) for _ in range(10)),
    ]
    return make_rows_with_edge_cases(texts), items


@pytest.mark.parametrize("is_large", [False, True])
def test_contamination_matches_sliding_window_reference(
    spark, monkeypatch, corpus, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
        monkeypatch.setattr(decontamination, "FILTER_CELLS", 2)
    rows, items = corpus
    result_df = detect_contamination(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *get_expected_contamination(text, items)) for doc_id, text in rows],
    )


def test_only_contaminated_rows_are_dropped(spark, corpus):
    rows, items = corpus
    docs_df = documents(
        spark, [*rows, (0, "a clean text under the id of a contaminated one")]
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        clean_df,
        [
            row
            for row in docs_df.collect()
            if not get_expected_contamination(row.text, items)[-1]
        ],
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    result_df = detect_contamination(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result_df, [(1, 2, 0, [], False)] * len(rows))
