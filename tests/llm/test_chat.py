"""Tests for reply trees and the chat template. All messages are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from roamlens.llm import reply_trees
from roamlens.llm.chat_template import ChatTemplate
from roamlens.llm.reply_trees import format_threads, format_trees
from tests.compare import assert_rows_equal

TEMPLATE = ChatTemplate()
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id int, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    target_text = TEMPLATE.under_mask(col("text"), col("loss_mask"))
    parsed_columns = {"turns": TEMPLATE.parse(col("text")), "trained": target_text}
    return formatted_df.withColumns(parsed_columns).collect()


def get_expected_top_branches(rows, max_branches):
    messages_by_id = {row[:2]: row for row in rows}
    parent_keys = {(row[0], row[2]) for row in rows}
    paths = {}
    for conv_id, leaf_id in messages_by_id.keys() - parent_keys:
        path, node = [], (conv_id, leaf_id)
        while node in messages_by_id:
            path.insert(0, messages_by_id[node])
            node = (conv_id, messages_by_id[node][2])
        score = sum(message[3] or 0 for message in path) / len(path)
        paths.setdefault(conv_id, []).append(
            (-score, -len(path), leaf_id, [m[5] for m in path])
        )
    return [
        (conv_id, rank, float(-score), texts)
        for conv_id, candidates in paths.items()
        for rank, (score, _, _, texts) in enumerate(
            sorted(candidates)[:max_branches], 1
        )
    ]


@pytest.mark.parametrize("large_tree", [reply_trees.LARGE_TREE_MESSAGES, 5])
def test_top_branches_match_brute_force(spark, monkeypatch, large_tree):
    monkeypatch.setattr(reply_trees, "LARGE_TREE_MESSAGES", large_tree)
    rng, scores = random.Random(3), [None, 1.0, 2.0]
    rows = [
        (
            conv_id,
            n,
            rng.randrange(max(0, n - lookback), n) if n else None,
            rng.choice(scores),
        )
        for conv_id, size, lookback in [
            (1, 1, 1),
            (2, 13, 1),
            (3, 30, 5),
            (4, 300, 300),
            (None, 9, 3),
        ]
        for n in range(size)
    ]
    rows += [(5, 1, 99, 1.0), (5, 2, 1, 1.0), (5, 3, None, 1.0)]
    rows = [(*row, ("user", "assistant")[row[1] % 2], f"m{row[1]}") for row in rows]
    cycles = [(6, 1, 2), (6, 2, 1), (6, 3, 2), (3, 77, 77), (3, 78, 77), (3, None, 0)]
    messages_df = spark.createDataFrame(
        rows + [(*r, 9.0, "user", "lost") for r in cycles], MESSAGE_SCHEMA
    )
    conflicting_df = messages_df.withColumns(
        dict.fromkeys(["node", "branch", "position"], lit("mine"))
    )

    chats = parse_formatted_chats(format_trees(conflicting_df, branches=3))

    actual = [
        (r.conv_id, r.branch, r.score, [turn.text for turn in r.turns]) for r in chats
    ]
    assert_rows_equal(actual, get_expected_top_branches(rows, 3))


def test_template_round_trips_text_and_escapes_control_tokens(spark):
    rng = random.Random(5)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "<",
        "[",
        "<|im_end",
        "|>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "odd<|im_sep|>\nrole"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))),
        )
        for conv_id in range(60)
        for turn in range(0, 30, 10)
    ]
    edge_cases = [
        (None, 1, "assistant", "x" * 500_000),
        (None, 2, None, "no role"),
        (None, 2, "assistant", None),
        (None, 3, "assistant", "twice"),
        (None, 3, "assistant", "twice"),
        (None, None, "user", "no turn"),
    ]
    chats = parse_formatted_chats(
        format_threads(spark.createDataFrame((rows + edge_cases)[::-1], TURN_SCHEMA))
    )

    assert len(chats) == 61
    for chat in chats:
        expected_turns = [
            (r[2] or "", r[3] or "") for r in rows + edge_cases if r[0] == chat.conv_id
        ]
        assert list(map(tuple, chat.turns)) == expected_turns
        assert chat.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert chat.text.count(TEMPLATE.turn_end) == len(expected_turns)
        assert not any(token in chat.text for token in TEMPLATE.reserved)


def test_texts_are_shuffled_once(spark, capsys):
    turns_df = spark.createDataFrame(
        [(1, 1, "user", "hello"), (1, 2, "assistant", "hi")], TURN_SCHEMA
    )
    format_threads(turns_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "buf#" in columns for columns in exchange_inputs) == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_threads(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("marker", ["<", "<a\\b>", "<<end>", "<|im_start|>x"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
