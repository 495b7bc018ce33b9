"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, length

from roamlens.llm import pii
from roamlens.llm.spans import redacted
from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, prose, make_rows_with_edge_cases


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    products = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(p, 10)) for p in products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def get_expected_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


REDACTION_CASES = {
    "Mail a.b@example.com, 😀 or ring +1 (202) 555-0143.": "Mail [EMAIL], 😀 or ring [PHONE].",
    "From 192.0.2.7 with 4111 1111 1111 1111": "From [IP] with [CARD]",
    "Ask Maria Garcia, or call (202) 555-0143": "Ask [NAME], or call [LOCAL_PHONE]",
    "Dear John Quillfeather, SSN: 123-45-6789": "Dear [NAME], SSN: [NATIONAL_ID]",
    "jo [at] example [dot] com is in 12 Elm Street": "[SPELLED_EMAIL] is in [ADDRESS]",
}
FALSE_POSITIVE_CASES = [
    "Under the General Public License, version 300.1.2.3 of Peter Principle",
    "order 123-456-7890, then 4111111111111112 and +1 23 on 2021-04-05 at 3 Red Apples",
]


@pytest.fixture(scope="module")
def classifiers(spark):
    texts = [*REDACTION_CASES, *FALSE_POSITIVE_CASES * 10, *map(prose, range(20))] * 5
    return pii.train(documents(spark, make_rows_with_edge_cases(texts)))


def test_validated_spans_match_reference_rules(spark, classifiers):
    rng = random.Random(1)
    fragments = [*"0123456789 .-+@()aé😀\n", "255", "256.", "1.2.3", "a@b.c", "+4930"]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    rows = make_rows_with_edge_cases(
        [*texts, "1 " * 20_000, "a@b" + ".c" * 20_000, "x@y.z " * 3000]
    )
    result_df = pii.find_pii(documents(spark, rows), classifiers)
    validated_spans = [
        (r.doc_id, [s[:3] for s in r.spans if s.validated]) for r in result_df.collect()
    ]
    assert_rows_equal(
        validated_spans,
        [(doc_id, get_expected_pii_spans(text)) for doc_id, text in rows],
    )
    assert {
        span[0] for _, spans in validated_spans for span in spans
    } == REFERENCE_RULES.keys()
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(result_df).replace("PythonRDD", "")
    )


def test_redacts_pii_without_false_positives(spark, classifiers):
    repetitive_texts = [
        "7" * 300_000,
        "@ " + "a" * 300_000,
        ") " + "a." * 150_000,
        "Ab " * 100_000,
    ]
    docs_df = documents(
        spark,
        make_rows_with_edge_cases(
            [*REDACTION_CASES, *FALSE_POSITIVE_CASES, *repetitive_texts, prose(1)]
        ),
    )
    docs_df = docs_df.withColumn("n_chars", length("text"))
    expected = [
        (
            (row.doc_id, redacted_text, *row[2:-1], len(redacted_text))
            if (redacted_text := REDACTION_CASES.get(row.text))
            else row
        )
        for row in docs_df.collect()
    ]
    assert_rows_equal(pii.redact_pii(docs_df, classifiers), expected)


def test_labelling_function_with_false_positives_is_downweighted(classifiers):
    name_model = next(
        classifier for classifier in classifiers if classifier.kind.name == "name"
    ).label_model
    given_name_accuracy, surname_accuracy = name_model.accuracies[:2]
    assert given_name_accuracy < surname_accuracy - 0.1


def test_redaction_merges_overlapping_spans_in_long_text(spark):
    text = "é😀" * 2000
    spans = [("b", 1020, 1030), ("a", 0, 3), ("c", 1025, 2048), ("d", 1026, 1027)]
    spans.append(("e", 3990, 4000))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = spark.createDataFrame([(text, spans)], schema)
    redacted_text = df.select(redacted(col("text"), col("spans"))).first()[0]
    assert redacted_text == f"[A]{text[3:1020]}[B]{text[2048:3990]}[E]"


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert pii.find_pii(docs_df, pii.train(docs_df)).collect() == []
