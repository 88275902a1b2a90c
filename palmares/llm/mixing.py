"""Curriculum-based data mixing, where source weights change over the course of training.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation. The area under the schedule determines the source's token count.
Its documents are shuffled deterministically and repeated as needed, and each is assigned the
position at which the source's cumulative token demand reaches the document's midpoint. Sorting by
that position interleaves the sources in their scheduled proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
)

from palmares.llm.bounds import broadcast_if_small
from palmares.llm.columns import (
    inclusive_range,
    let,
    row_key,
    unique_column_name,
    extract_words,
)
from palmares.llm.prefix_sums import BlockOrder, running_totals
from palmares.operators.joins import lookup_join
from palmares.sources.scratch import stage, stage_result

Schedule = Sequence[float]
# Maps a source and its rank (0-based, ordered by code point, nulls last) to its schedule.
Schedules = Callable[[Column, Column], Column]


def by_name(schedules: Mapping[str | None, Schedule]) -> Schedules:
    """Assign schedules by source name. Unlisted sources are excluded from the mix."""
    schedule_table = [*map(_validate_schedule, schedules.values()), [0.0, 0.0]]

    def lookup_schedule(source: Column, _: Column) -> Column:
        matches = array(*(source.eqNullSafe(name) for name in schedules), lit(True))
        return get(lit(schedule_table), (array_position(matches, True) - 1).cast("int"))

    return lookup_schedule


def round_robin(*schedules: Schedule) -> Schedules:
    """Assign schedules to sources round-robin, in rank order."""
    schedule_table = list(map(_validate_schedule, schedules))
    return lambda _, rank: get(lit(schedule_table), rank % len(schedule_table))


@dataclass(frozen=True)
class Curriculum:
    """Settings for a mix of ``budget`` times the corpus's token count.

    Each source is capped at ``max_epochs``. Any shortfall is redistributed to the others by weight.
    """

    schedules: Schedules
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget can't be negative, and a source needs at least one epoch"
            )


@dataclass(frozen=True)
class CorpusColumns:
    """Corpus column names. If ``tokens`` is unset, a document's size is its word count."""

    id: str = "doc_id"
    text: str = "text"
    source: str = "source"
    tokens: str | None = None

    def key(self) -> Column:
        key = row_key(self.id, self.text).withField("source", col(self.source))
        return key.withField("tokens", col(self.tokens)) if self.tokens else key

    def size(self) -> Column:
        size = (
            greatest(self.tokens, lit(0))
            if self.tokens
            else F.size(extract_words(self.text))
        )
        return size.cast("long")


def plan_mix(
    documents: DataFrame,
    curriculum: Curriculum,
    corpus: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Return the sampling plan, with one row per row of ``documents``. No text is shuffled.

    The output has the id, the source, ``size``, ``source_size``, the source's ``target`` and
    ascending ``positions`` between 0 and 1, one for each time the document is sampled. Documents
    are never split, so a source misses its target by at most half a document.

    Documents with no tokens are never sampled. Null is a valid source and a valid id. Duplicate
    rows each count towards their source and are sampled together.
    """
    duplicate_index = explode(sequence(lit(1), "n_rows"))
    return (
        _build_distinct_plan(documents, curriculum, corpus)
        .withColumn("repeat", duplicate_index)
        .select(
            col("key.id").alias(corpus.id),
            col("key.source").alias(corpus.source),
            "size",
            "source_size",
            "target",
            "positions",
        )
    )


def mix(
    documents: DataFrame,
    curriculum: Curriculum,
    corpus: CorpusColumns = CorpusColumns(),
    position: str | None = "position",
) -> DataFrame:
    """Build the training stream: documents sampled according to ``plan_mix``, sorted by position.

    The result is range-partitioned, so output files are globally ordered. Ties on position are
    broken by id. With ``position=None`` the output has exactly the input columns.
    """
    key_col = unique_column_name(documents, "key")
    position_col = unique_column_name(documents, "at")

    def build_positions() -> DataFrame:
        plan_df = _build_distinct_plan(documents, curriculum, corpus)
        return plan_df.select(
            col("key").alias(key_col), explode("positions").alias(position_col)
        )

    positions_df = broadcast_if_small(
        stage_result(documents.sparkSession, build_positions)
    )
    mixed_df = (
        documents.withColumn(key_col, corpus.key())
        .join(positions_df, key_col)
        .orderBy(position_col, key_col)
    )
    return (
        mixed_df.withColumn(position, col(position_col)) if position else mixed_df
    ).drop(key_col, position_col)


def _validate_schedule(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < inf for weight in schedule):
        raise ValueError("A schedule needs weights that are finite and not negative")
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def _build_distinct_plan(
    documents: DataFrame, curriculum: Curriculum, corpus: CorpusColumns
) -> DataFrame:
    """Build the plan over deduplicated rows, with each row's occurrence count in ``n_rows``."""
    doc_sizes_df = stage(
        documents.groupBy(corpus.key().alias("key")).agg(
            F.max(corpus.size()).alias("size"), count("*").alias("n_rows")
        )
        # Wrap the source in a struct to make the join key null-safe.
        .withColumn("origin", struct("key.source"))
    )
    tokens = col("size") * col("n_rows")
    sources_df = doc_sizes_df.groupBy("origin").agg(F.sum(tokens).alias("source_size"))
    with_targets_df = lookup_join(
        doc_sizes_df,
        stage(_with_source_targets(sources_df, curriculum)),
        "origin",
        "inner",
    )
    order = BlockOrder.shuffled(documents.sparkSession, "key", seed=curriculum.seed)
    cumulative_df = running_totals(
        with_targets_df, "sums", "origin", order, {"tokens": tokens}
    )

    midpoints = transform(
        lit(list(range(curriculum.max_epochs))),
        lambda epoch: epoch * col("source_size")
        + col("sums.before.tokens")
        + tokens / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (tokens > 0)
    )
    positions = transform(
        sampled_midpoints, lambda midpoint: _moment(midpoint / col("target"))
    )
    return cumulative_df.select(
        "key", "n_rows", "size", "source_size", "target", positions.alias("positions")
    )


def _with_source_targets(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``weights``, the cumulative ``areas`` under them, and its token ``target``.

    Targets are allocated by water-filling: a common level times the source's mean weight, up to its
    cap. Each candidate level assumes the first k sources to saturate are capped and splits the
    remaining budget by weight. No candidate exceeds the true level, and the right k matches it.
    The unpartitioned windows only process one row per source.
    """
    source = col("origin.source")
    weights = col("weights")
    rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        area = (get(weights, step - 1) + get(weights, step)) / 2
        return array_append(areas, get(areas, step - 1) + area)

    n_steps = F.size(weights) - 1
    mean_weight = element_at("areas", -1) / n_steps
    cap = col("source_size") * curriculum.max_epochs
    saturation_window = Window.orderBy(
        try_divide(cap, mean_weight).asc_nulls_last(), "origin"
    )
    capped_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    uncapped_window = Window.orderBy(
        try_divide(cap, mean_weight).desc_nulls_first(), desc("origin")
    )
    token_budget = F.sum("source_size").over(global_window) * float(curriculum.budget)
    remaining_budget = token_budget - coalesce(F.sum(cap).over(capped_window), lit(0))
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources_df.withColumn("rank", rank)
        .withColumn("weights", curriculum.schedules(source, col("rank")))
        .withColumn(
            "areas", aggregate(inclusive_range(1, n_steps), lit([0.0]), accumulate_area)
        )
        .withColumn(
            "level",
            try_divide(remaining_budget, F.sum(mean_weight).over(uncapped_window)),
        )
        .withColumn("target", least(cap.cast("double"), level * mean_weight))
        .drop("rank", "level")
    )


def _moment(fraction: Column) -> Column:
    """Return the position where the schedule reaches ``fraction`` (> 0) of its total area."""
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)

    def solve_position(step: Column) -> Column:
        remainder = target_area - get(areas, step)
        start_weight = get(weights, step)
        slope = get(weights, step + 1) - start_weight
        # Solve start_weight * x + slope * x^2 / 2 = remainder, in a form that allows a zero slope.
        end_weight = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remainder, lit(0.0))
        )
        return (step + 2 * remainder / (start_weight + end_weight)) / (
            F.size(weights) - 1
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_position
    )
