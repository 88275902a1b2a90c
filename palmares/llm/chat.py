"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. Prefix sums of the
token counts determine window boundaries. Every window starts with the conversation's system turn,
repeats some recent history, and is then filled with as many new turns as fit. The loss mask covers
only new assistant turns, so each is a training target exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from palmares.llm.columns import let, null_to_empty
from palmares.llm.prefix_sums import BlockOrder, small_group_totals, tied_running_totals
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join
from palmares.sources.scratch import stage

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn token overhead: the three markers and the role.
TEMPLATE_TOKENS = 4
# Long conversations are split into sections of this many turns, each windowed in its own task.
SECTION_TURNS = 512

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_APPROX_TOKEN_PATTERN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total tokens and on the history it may repeat."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self) -> None:
        if self.tokens < 1 or min(self.history_tokens, self.history_turns) < 0:
            raise ValueError(
                "A window needs a positive budget, and history can't be negative"
            )


def escape(text: Column) -> Column:
    r"""Escape template markers: ``</turn>`` becomes ``<\/turn>``, which becomes ``<\\/turn>``."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Returns ``conv_id``, ``first_turn`` (0-based index of the window's first new turn),
    ``n_repeated`` (leading turns repeated from an earlier window), ``n_tokens``, ``over_budget``,
    ``text`` and ``loss_spans`` (0-based ``start`` and ``length``, in code points). Other columns
    are ignored. ``text_tokens`` gives the token count of a turn's text, e.g. from a column
    populated by a tokenizer; if it is omitted or null, the count is estimated.

    The first turn is the system turn if it has that role. Turns are never truncated: one that
    doesn't fit alongside the system turn gets its own window, marked ``over_budget``. A null role
    or text is treated as empty. Unnumbered turns sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.

    A single-section conversation is shuffled once. Longer ones, detected by counting rows per id,
    use blockwise prefix sums so that no task holds a whole conversation, even if all its turns tie.
    """
    rows = _with_token_counts(turns, text_tokens).withColumn("owner", struct("conv_id"))
    long_conversations = stage(
        rows.groupBy("owner").count().filter(col("count") > SECTION_TURNS).drop("count")
    )
    rows_by_totals_fn = {small_group_totals: rows}
    if not long_conversations.isEmpty():
        rows_by_totals_fn[small_group_totals] = lookup_join(
            rows, long_conversations, "owner", "left_anti"
        )
        rows_by_totals_fn[tied_running_totals] = lookup_join(
            rows, long_conversations, "owner", "left_semi"
        )
    sections = union_all(
        _group_into_sections(
            _with_turn_offsets(subset, totals_fn), budget.history_turns
        )
        for totals_fn, subset in rows_by_totals_fn.items()
    )
    windows = _build_windows(col("system"), col("turns"), col("section"), budget)
    return sections.select("conv_id", inline_outer(windows))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows back into turns using only their text and loss mask.

    Adds ``new_turns`` (``role`` and ``text``) and ``targets``, the texts covered by the loss mask.
    """

    def parse_turn(rendered: Column) -> Column:
        role = substr(
            substring_index(rendered, TEXT_START, 1), lit(len(TURN_START) + 1)
        )
        text = substring_index(rendered, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    def slice_new_turns(rendered: Column) -> Column:
        return F.slice(
            rendered, col("n_repeated") + 1, size(rendered) - 1 - col("n_repeated")
        )

    return windows.withColumns(
        {
            "new_turns": transform(
                let(split("text", TURN_END), slice_new_turns), parse_turn
            ),
            "targets": transform("loss_spans", extract_target),
        }
    )


def checksum_conversations(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the windows for comparison with the source turns.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline, and
    ``loss_sha256`` covers the text under the loss mask. Partial SHA-256 digests can't be merged,
    so unlike formatting, this audit requires each conversation to fit in one row.
    """
    lines = transform(
        "new_turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
    )
    part = struct(
        "first_turn",
        array_join(lines, "").alias("said"),
        array_join("targets", "").alias("learnt"),
    )
    target_text = array_join("parts.learnt", "")
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(size("new_turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            F.max("n_tokens").alias("max_window_tokens"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.said", ""), 256).alias("turns_sha256"),
            F.length(target_text).cast("long").alias("loss_chars"),
            sha2(target_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
            "max_window_tokens",
        )
    )


def _with_token_counts(turns: DataFrame, text_tokens: Column | None) -> DataFrame:
    token_count = regexp_count(null_to_empty("text"), lit(_APPROX_TOKEN_PATTERN))
    if text_tokens is not None:
        token_count = coalesce(text_tokens, token_count)
    return turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (token_count.cast("long") + TEMPLATE_TOKENS).alias("tokens"),
    )


def _with_turn_offsets(
    rows: DataFrame, totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Render each turn and compute its index, token offset and character offset."""
    header = concat(lit(TURN_START), escape(col("role")), lit(TEXT_START))
    rendered = concat(header, escape(col("text")), lit(TURN_END))
    order = BlockOrder(
        struct(isnull("turn"), floor(col("turn") / SECTION_TURNS)),
        ["turn", "role", "text", "tokens"],
    )
    amounts = {"turns": lit(1), "tokens": col("tokens"), "chars": F.length(rendered)}
    return totals_fn(rows, "sums", "conv_id", order, amounts).select(
        "conv_id",
        col("sums.total.turns").alias("n_turns"),
        struct(
            col("sums.before.turns").alias("place"),
            ((col("sums.before.turns") == 0) & (col("role") == SYSTEM)).alias(
                "is_system"
            ),
            (col("role") == ASSISTANT).alias("is_target"),
            col("sums.before.tokens").alias("start"),
            (col("sums.before.tokens") + col("tokens")).alias("end"),
            col("sums.before.chars").alias("offset"),
            F.length(header).alias("head_chars"),
            rendered.alias("written"),
        ).alias("turn"),
    )


def _group_into_sections(indexed_turns: DataFrame, history_turns: int) -> DataFrame:
    """Return one row per section, with its turns and the earlier turns it may repeat."""
    turn_index = col("turn.place")
    last_index = col("n_turns") - 1
    needed_until = when(col("turn.is_system"), last_index).otherwise(
        turn_index + history_turns
    )
    sections = sequence(
        floor(turn_index / SECTION_TURNS),
        floor(least(needed_until, last_index) / SECTION_TURNS),
    )
    is_system = col("turn.is_system")
    return (
        indexed_turns.select("conv_id", "turn", explode(sections).alias("section"))
        .groupBy("conv_id", "section")
        .agg(
            collect_list(when(is_system, col("turn"))).alias("system"),
            sort_array(collect_list(when(~is_system, col("turn")))).alias("turns"),
        )
    )


def _build_windows(
    system: Column, turns: Column, section: Column, budget: TokenBudget
) -> Column:
    """Build the windows for one section. ``system`` is an array of at most one turn."""
    system_tokens = coalesce(get(system, 0)["end"], lit(0))
    system_text = null_to_empty(get(system, 0)["written"])

    def render_window(
        window_turns: Column, n_history: Column, is_first: Column
    ) -> Column:
        earliest = get(window_turns, 0)
        latest = get(window_turns, size(window_turns) - 1)
        token_count = system_tokens + coalesce(
            latest["end"] - earliest["start"], lit(0)
        )
        targets = F.filter(
            window_turns, lambda turn, i: turn["is_target"] & (i >= n_history)
        )

        def build_loss_span(turn: Column) -> Column:
            start = (
                F.length(system_text)
                + turn["offset"]
                - earliest["offset"]
                + turn["head_chars"]
            )
            length = F.length(turn["written"]) - turn["head_chars"] - len(TURN_END)
            return struct(start.cast("int").alias("start"), length.alias("length"))

        return struct(
            when(is_first, 0)
            .otherwise(get(window_turns, n_history)["place"])
            .alias("first_turn"),
            when(is_first, 0).otherwise(size(system) + n_history).alias("n_repeated"),
            token_count.alias("n_tokens"),
            (token_count > budget.tokens).alias("over_budget"),
            concat(system_text, array_join(window_turns["written"], "")).alias("text"),
            transform(targets, build_loss_span).alias("loss_spans"),
        )

    def split_into_windows(window_starts: Column) -> Column:
        def build_window_at(index: Column) -> Column:
            # A conversation with only a system turn has no window start but still yields a window.
            n_history = coalesce(get(window_starts, index)["history"], lit(0))
            start = coalesce(get(window_starts, index)["at"], lit(0)) - n_history
            stop = coalesce(get(window_starts, index + 1)["at"], size(turns))
            is_first = (section == 0) & (index == 0)
            window_turns = F.slice(turns, start + 1, stop - start)
            return let(
                window_turns, lambda bound: render_window(bound, n_history, is_first)
            )

        return transform(
            sequence(lit(0), greatest(size(window_starts) - 1, lit(0))), build_window_at
        )

    return let(
        _find_window_starts(turns, section, budget.tokens - system_tokens, budget),
        split_into_windows,
    )


def _find_window_starts(
    turns: Column, section: Column, available_tokens: Column, budget: TokenBudget
) -> Column:
    """Find each window's first new turn (index ``at``) and repeated turn count (``history``)."""

    def build_candidate(turn: Column, index: Column) -> Column:
        lookback = least(index, lit(budget.history_turns))
        earliest_start = greatest(
            turn["start"] - budget.history_tokens, turn["end"] - available_tokens
        )
        recent_turns = F.slice(turns, index - lookback + 1, lookback)
        n_history = size(
            F.filter(recent_turns, lambda prior: prior["start"] >= earliest_start)
        )
        return struct(
            index.alias("at"),
            n_history.alias("history"),
            get(turns, index - n_history)["start"].alias("start"),
            turn["end"].alias("end"),
            (turn["place"] >= section * SECTION_TURNS).alias("is_new"),
        )

    def accumulate_starts(acc: Column, candidate: Column) -> Column:
        fits = candidate["end"] - get(acc, size(acc) - 1)["start"] <= available_tokens
        return when(fits | ~candidate["is_new"], acc).otherwise(
            array_append(acc, candidate)
        )

    return let(
        transform(turns, build_candidate),
        lambda candidates: aggregate(
            candidates, F.slice(candidates, 1, 0), accumulate_starts
        ),
    )
