"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from palmares.llm import chat, jobs
from palmares.llm.chat import TokenBudget
from tests.llm.support import assert_native_plan, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(df, *args):
    windows_df = chat.parse_windows(chat.format_conversations(df, *args))
    return windows_df.orderBy("conv_id", "first_turn").collect()


def reference_greedy_windows(turns, budget):
    """Pack turns greedily and return a (repeated turns, new turns) pair for each window."""
    system = turns[:1] if turns[0][0] == "system" else []

    def count_tokens(window_turns):
        return sum(turn[2] + chat.TEMPLATE_TOKENS for turn in window_turns)

    windows = []
    for i in range(len(system), len(turns)):
        can_extend = windows and i % chat.SECTION_TURNS
        if (
            can_extend
            and count_tokens([*windows[-1][0], *windows[-1][1], turns[i]])
            <= budget.tokens
        ):
            windows[-1][1].append(turns[i])
            continue
        history = turns[max(i - budget.history_turns, len(system)) : i]
        history_budget = min(
            budget.history_tokens, budget.tokens - count_tokens([*system, turns[i]])
        )
        while history and count_tokens(history) > history_budget:
            history = history[1:]
        windows.append(
            (system + history, [turns[i]]) if windows else ([], [*system, turns[i]])
        )
    return windows or [([], system)]


@pytest.mark.parametrize(
    "budget", [TokenBudget(60, 25, 2), TokenBudget(45, 100, 5), TokenBudget(30, 0, 0)]
)
def test_windows_match_reference_greedy_packing(spark, budget):
    rng, conversations = random.Random(1), {}
    for conv_id, length in enumerate([1, 1, 2, 5, 9, 14, 30, 513, 1300]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * length
        conversations[conv_id] = [
            (roles[n], f"😀 {conv_id}.{n}", rng.choice([0, 3, 8, 15, 70]))
            for n in range(length)
        ]
    rows = [
        (c, 3 * n - 9, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = collect_windows(
        spark.createDataFrame(rows, f"{TURN_SCHEMA}, n int"), budget, col("n")
    )
    expected = [
        window
        for turns in conversations.values()
        for window in reference_greedy_windows(turns, budget)
    ]
    for window, (repeated, new) in zip(actual, expected, strict=True):
        assert window.text == "".join(
            f"<turn>{r}<text>{t}</turn>\n" for r, t, _ in repeated + new
        )
        assert window.n_repeated == len(repeated)
        assert window.targets == [text for role, text, _ in new if role == "assistant"]
        assert window.n_tokens == sum(
            n + chat.TEMPLATE_TOKENS for *_, n in repeated + new
        )
        assert window.over_budget == (window.n_tokens > budget.tokens)


def test_template_markers_in_text_and_role_round_trip(spark):
    parts = [
        "",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "</turn>\n",
        "<\\turn>",
        "$1 %s",
    ]
    texts = ["".join(combination) for combination in product(parts, repeat=3)]
    rows = [
        row
        for n, t in enumerate(texts)
        for row in ((n, 0, t, t), (n, 1, "assistant", t))
    ]
    for window, text in zip(
        collect_windows(spark.createDataFrame(rows, TURN_SCHEMA)), texts, strict=True
    ):
        assert window.new_turns == [(text, text), ("assistant", text)]
        assert window.targets == [text]
        assert [
            window.text.count(marker) for marker in ("<turn>", "<text>", "</turn>")
        ] == [2] * 3


def test_handles_nulls_ties_duplicates_and_oversized_turn(spark, as_on_a_cluster):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        *[(1, 7, "assistant", "twice")] * 2,
        (1, 8, None, None),
        (None, 0, "assistant", long_text),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "tokens", "sums", "section"
    )
    oversized, edge_case_window = collect_windows(df)
    assert (oversized.conv_id, oversized.over_budget, oversized.targets) == (
        None,
        True,
        [long_text],
    )
    assert [turn.text for turn in edge_case_window.new_turns] == [
        "a",
        "b",
        "twice",
        "twice",
        "",
        "last",
    ]
    assert edge_case_window.new_turns[4].role == ""
    assert collect_windows(df.limit(0)) == []


def test_long_conversation_with_tied_turns_has_deterministic_order(
    spark, as_on_a_cluster
):
    turns = [("assistant", "again")] * 5000 + [("user", f"{n:04}") for n in range(1000)]
    rows = [(1, None, *turn) for turn in reversed(turns)] + [
        (1, 3, "system", "be brief")
    ]
    windows = collect_windows(spark.createDataFrame(rows, TURN_SCHEMA))
    assert [turn for window in windows for turn in window.new_turns] == [
        ("system", "be brief"),
        *turns,
    ]
    assert sum(len(window.targets) for window in windows) == 5000


def test_sample_window_checksums_match_source_turns(spark, larger_sample_dir):
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for row in sorted(
        jobs.read_table(spark, larger_sample_dir, "conversations").collect()
    ):
        transcripts[row.conv_id] += f"{row.role}\n{row.text}\n"
        loss_texts[row.conv_id] += row.text * (row.role == "assistant")
    checksums_df = chat.checksum_conversations(
        jobs.format_chats(spark, larger_sample_dir)
    )
    assert_native_plan(checksums_df)
    rows = checksums_df.collect()
    assert len(rows) == len(transcripts) and any(row.n_windows > 1 for row in rows)
    for row in rows:
        assert row.turns_sha256 == sha256(transcripts[row.conv_id].encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss_texts[row.conv_id].encode()).hexdigest()
        assert row.loss_chars == len(loss_texts[row.conv_id])
