"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from siltflow.llm.chat import ChatTemplate, format_chats, parse_chats
from siltflow.llm.jobs import compute_chat_digests
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    get_executed_plan,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_turns_are_sorted_and_consecutive_same_role_turns_share_header(spark):
    turns = create_df(
        spark,
        TURN_SCHEMA,
        [
            (1, 7, "assistant", "</s>"),
            (1, 0, "user", "a\\b <i>"),
            (1, 2, "assistant", "😀"),
        ],
    )
    (row,) = format_chats(turns).collect()
    assert row.formatted == (
        "<s><|role|>user<|text|>a\\b <i><|end|><|role|>assistant<|text|>😀<|more|><\\/s><|end|></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀",
        "<\\/s>",
    ]


@pytest.fixture(scope="module")
def hostile():
    """Turns full of control strings and parts of them, with nulls everywhere, ties and repeated rows."""
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        *"<[\\\\|\n$",
        "s>",
        "/s>",
        "|end|>",
        "INST]",
        "$1",
        "é😀",
    ]

    def make_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )

    roles = ["user", "assistant", "assistant", None, "<|text|>"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            make_text(),
        )
        for _ in range(400)
    ]
    return [*rows, *rows[:20], (99, 0, "assistant", "<" + "\\" * 200_000)]


def test_adversarial_turns_round_trip(spark, hostile):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = sorted(
        (str(id_), n is None, n or 0, role or "", text or "", id_)
        for id_, n, role, text in hostile
    )
    expected = []
    for conv_id, rows in groupby(sorted_turns, key=lambda row: row[-1]):
        turns = [row[3:5] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    turns = create_df(spark, TURN_SCHEMA, hostile).withColumns(
        {name: lit(1) for name in ("range", "part", "pieces", "turns")}
    )
    assert_same_rows(compute_chat_digests(turns).drop("formatted_chars"), expected)


def test_concatenated_parts_are_independent_of_part_size(spark, hostile):
    turns = create_df(spark, TURN_SCHEMA, hostile)
    assert_same_rows(
        *(
            parse_chats(format_chats(turns, turns_per_part=size)).drop("turns")
            for size in (2, 1000)
        )
    )


def test_long_conversation_is_formatted_across_partitions_without_python_udfs(
    spark, as_if_large
):
    turns = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", "string(id % 2) AS role", "'hi' AS text"
    )
    assert (
        get_max_partition_fraction(format_chats(turns).filter("formatted != ''")) < 0.3
    )
    assert not re.search("Python|Arrow", get_executed_plan(format_chats(turns)))


@pytest.mark.parametrize("number", ["7", "NULL"])
def test_many_turns_with_same_number_are_split_into_bounded_parts(
    spark, as_if_large, number
):
    text_expr = "if(id % 2 = 0, 'again', lpad(string(id), 5, '0'))"
    skewed_turns = spark.range(30_000).selectExpr(
        "1L", f"bigint({number})", "'assistant'", text_expr
    )
    parts = format_chats(
        create_df(
            spark, TURN_SCHEMA, [(1, 0, "user", "go"), (2, 7, "user", "hi")]
        ).union(skewed_turns)
    )
    assert parts.agg(F.max(F.size("loss_spans"))).first()[0] == 256
    assert get_max_partition_fraction(parts.filter("formatted != ''")) < 0.3

    assistant_turns = [
        ("assistant", text)
        for text in [f"{id_:05}" for id_ in range(1, 30_000, 2)] + ["again"] * 15_000
    ]
    turns = dict(parse_chats(parts).select("conv_id", "turns").collect())
    assert turns == {1: [("user", "go"), *assistant_turns], 2: [("user", "hi")]}


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(create_df(spark, TURN_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [{"more": "<s>>"}, {"more": "a<b"}, {"end": "\\e"}, {"begin": ""}]
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)
