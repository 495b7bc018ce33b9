"""Tests for the trigram index and secret detection rules. All credentials are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from roamlens.llm import secret_scan
from roamlens.llm.secret_scan import RULES, Rule, build_index, find_secrets, search
from roamlens.llm.trigram_query import CASE_FOLD_TABLE, BooleanQuery, regex_to_query
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, prose, make_rows_with_edge_cases

TEXTS = [
    "😀 é PassWord = 'hunter22' and API_KEY:abc and apikey\":\"made/up+value==",
    "secret=token: abcdefgh, ſecret=abcdefgh, token=" + "ab12" * 10,
    "AKIA" + "X" * 15 + " AKIA" + "Y" * 16 + " " + "f" * 23 + " " + "e" * 24,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "Z" * 36 + " xoxb-" + "1" * 12,
    "sk_live_" + "Z" * 16 + " AIza" + "Z" * 35 + " db://someone:made-up@host",
    "Authorization: Bearer " + ".".join(["eyJ" + "Z" * 9] * 3),
    prose(1, 60_000) + " passwd:at-the-very-end",
    *(prose(seed, 5) + " pass" for seed in range(70)),
    "word=not-after-pass",
]


def get_expected_secret_spans(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def passes(query, text):
    if isinstance(query, BooleanQuery):
        return (all if query.needs_all else any)(
            passes(part, text) for part in query.parts
        )
    return query is None or query in text.encode().translate(CASE_FOLD_TABLE)


def collect_spans(df):
    return [(row.doc_id, list(map(tuple, row.spans))) for row in df.collect()]


def test_indexed_search_matches_full_scan(spark):
    rows = make_rows_with_edge_cases(TEXTS)
    actual = collect_spans(find_secrets(documents(spark, rows)))
    assert_rows_equal(
        actual, [(doc_id, get_expected_secret_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }
    assert dict(actual)[2] == [("access", 20, 40), ("hex", 65, 89)]


def test_persisted_full_trigram_index_supports_new_rules(spark, tmp_path):
    rows = make_rows_with_edge_cases(TEXTS)
    rules = [Rule("word", "(?:mé|wö)qua[a-e]+"), Rule("pair", "é.")]
    build_index(documents(spark, rows)).write.parquet(path := str(tmp_path / "index"))
    actual = collect_spans(search(spark.read.parquet(path), rules))
    assert_rows_equal(
        actual,
        [(doc_id, get_expected_secret_spans(text, rules)) for doc_id, text in rows],
    )


def test_only_documents_with_required_trigrams_are_candidates(spark):
    index_df = build_index(documents(spark, list(enumerate(TEXTS))))
    candidate_mask = secret_scan.candidates(
        regex_to_query("AKIA[A-Z0-9]+"), col("postings")
    )
    assert index_df.agg(F.sum(bit_count(candidate_mask))).first()[0] == 1


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_regex_to_query_converts_simple_patterns():
    assert regex_to_query("AKIA[A-Z0-9]+") == BooleanQuery(True, (b"aki", b"kia"))
    assert regex_to_query("abc|xyz") == BooleanQuery(False, (b"abc", b"xyz"))
    assert (
        regex_to_query("[0-9a-f]+")
        is regex_to_query("abc|x")
        is regex_to_query("(abc)?")
        is None
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "bc", "abc", "Cab", "é", "[ab]", "[^a]", "[a-c]", ".", r"\d", "(?=a)a"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "(?:{})?{}", "({})+{}", "(?i:{}){}", "({}){{2}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, database=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(
        st.from_regex(re.compile(pattern, re.ASCII), alphabet="abcABCé1 \n")
    )
    assert passes(regex_to_query(pattern), text)
