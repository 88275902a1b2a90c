"""Made-up texts, and checks of plans."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_words(
    count: int, seed: int, syllables: str = "ka lo mi nu pe ra so ti vu"
) -> list[str]:
    draw = random.Random(seed)
    parts = syllables.split()
    return ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, **options: str) -> str:
    return " ".join(generate_words(count, seed, **options))


def get_executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(frame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(frame)
    )


def assert_no_shuffle(frame) -> None:
    assert "Exchange" not in get_executed_plan(frame)


def with_conflicting_columns(frame, *names: str):
    """Add a map column, which can't be hashed or compared, and text columns of the given names."""
    extras = (f"'mine' AS `{name}`" for name in ("odd.name", *names))
    return frame.selectExpr("*", "map('a', 1) AS notes", *extras)
