"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskweir.llm.chat import (
    TURN_END,
    TURN_START,
    format_chats,
    parse_turns,
    target_texts,
)
from riskweir.llm.queries import conversation_digest
from riskweir.llm.sql import load_sql
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, run_sql


def make_conversations_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit("extra") for name in ("tokens", "place", "span", "system")}
    )


def collect_parsed_windows(windows_df):
    text_col = F.col("text")
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns(text_col),
            "targets": target_texts(text_col, F.col("loss_spans")),
        }
    )
    return parsed_df.orderBy("conv_id", "first_turn").collect()


def assert_round_trip(turns_df, **format_options):
    expected = run_sql(load_sql("conversation_digest"), conversations=turns_df)
    assert_same_rows(
        conversation_digest(format_chats(turns_df, **format_options)).select(
            expected.column_names
        ),
        expected,
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    assert_round_trip(
        read_table(spark, sample_dir, "conversations"), budget=300, history_tokens=100
    )


@pytest.mark.usefixtures("either_join")
def test_special_tokens_nulls_ties_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        TURN_END,
        TURN_START,
        "<",
        "|",
        "\\",
        "<\\|",
        "n",
        "\n",
        " ",
        "😀",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            1,
            turn,
            rng.choice(["user", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for turn in range(1, 600)
    ]
    edge_cases = [
        (2, 0, None, None),
        (2, None, "assistant", "last"),
        (2, 1, "assistant", "x"),
        (2, 1, "assistant", "x"),
    ]
    edge_cases += [
        (2, 1, "user", ""),
        (None, 0, "user", "a"),
        (None, 1, "assistant", generate_text(1, 50_000)),
        (1, 0, "system", "s"),
    ]
    assert_round_trip(
        make_conversations_df(spark, rows + edge_cases), budget=60, history_tokens=20
    )


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    messages = [
        ("system", "s"),
        *((role, f"{role[0]}{n}") for n in (1, 2, 3) for role in ("user", "assistant")),
    ]
    turns_df = make_conversations_df(
        spark, [(1, 10 * turn, *message) for turn, message in enumerate(messages)]
    )
    first, second = collect_parsed_windows(
        format_chats(turns_df, budget=30, history_tokens=12)
    )
    assert first.text.startswith(
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu1<|im_end|>\n"
    )
    assert ([turn.text for turn in first.turns], first.targets) == (
        ["s", "u1", "a1", "u2", "a2"],
        ["a1", "a2"],
    )
    assert ([turn.text for turn in second.turns], second.targets) == (
        ["s", "u2", "a2", "u3", "a3"],
        ["a3"],
    )
    assert (second.first_turn, second.n_repeated, second.n_tokens) == (5, 3, 30)
    _, short_window = collect_parsed_windows(
        format_chats(
            turns_df, budget=30, history_tokens=12, history_turns=1, learn_turn_end=True
        )
    )
    assert ([turn.text for turn in short_window.turns], short_window.targets) == (
        ["s", "a2", "u3", "a3"],
        ["a3" + TURN_END],
    )


def test_only_oversized_turns_exceed_token_budget(spark):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            turn,
            "system" if turn == 0 and conv_id % 2 else "assistant",
            generate_text(turn, int(150 ** rng.random())),
        )
        for conv_id in range(20)
        for turn in range(25)
    ]
    windows = collect_parsed_windows(
        format_chats(make_conversations_df(spark, rows), budget=100, history_tokens=30)
    )
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        next_turn = 0
        for window in conv_windows:
            assert window.first_turn == next_turn and (
                window.turns[0].role == "system"
            ) == bool(conv_id % 2)
            assert window.n_tokens <= 100 or len(window.turns) <= 1 + conv_id % 2
            next_turn += len(window.turns) - window.n_repeated
        assert next_turn == 25


def test_empty_input_returns_no_windows(spark):
    assert format_chats(make_conversations_df(spark, [])).isEmpty()
