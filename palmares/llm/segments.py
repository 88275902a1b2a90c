"""Linear-time algorithms for finding high-scoring contiguous segments in a sequence of scores."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The half-open index range ``[start, stop)`` and its total score."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower ``total_before``, or -1 if none.
    lower: int


def best_segment(scores: Iterable[float]) -> Segment:
    """Return the first maximum-sum segment, or an empty segment if no score is positive."""
    best, start, total = Segment(0, 0, 0.0), 0, 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best.score:
            best = Segment(start, index + 1, total)
    return best


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal segments in one pass: the best, the best on each side of it, and so on.

    Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start = index
        total_before = total
        total = total + score
        if score <= 0:
            continue
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.total_before < total_before:
                if previous.total_after >= total:
                    break
                start = previous.start
                total_before = previous.total_before
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(
            _Candidate(start, index + 1, total_before, total, previous_index)
        )
    return [
        Segment(c.start, c.stop, c.total_after - c.total_before) for c in candidates
    ]
