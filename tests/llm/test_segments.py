from hypothesis import given
from hypothesis import strategies as st

from palmares.llm.segments import best_segment, maximal_segments

SCORES = st.lists(st.integers(-4, 4), max_size=25)


def reference_maximal_segments(scores, start, stop):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    candidates = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        candidates,
        key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b, sum(scores[a:b])),
        *reference_maximal_segments(scores, b, stop),
    ]


@given(SCORES)
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(scores) == reference_maximal_segments(
        scores, 0, len(scores)
    )


@given(SCORES)
def test_best_segment_has_maximum_sum(scores):
    start, stop, score = best_segment(scores)
    assert score == sum(scores[start:stop])
    assert score == max(
        (total for *_, total in reference_maximal_segments(scores, 0, len(scores))),
        default=0,
    )


def test_maximal_segments_runs_in_linear_time_on_downward_trending_prefix_sums():
    assert len(maximal_segments([1, -2] * 200_000)) == 200_000
