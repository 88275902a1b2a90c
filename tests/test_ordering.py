from random import Random

import pytest

from palmares.jobs.extracts import insert_with_two_unique_keys
from palmares.jobs.extracts_sql import UNPIVOT_PODIUMS
from palmares.operators import ordering
from palmares.operators.frames import small_frame
from palmares.operators.ordering import (
    first_per_key,
    number_rows,
    number_rows_excluding,
    positions_except,
)
from palmares.operators.unique_keys import insert_in_order
from tests.support import collect_row_counts, run_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

POSITION_SCHEMA = "src string, row_no bigint"
ROW_NUMBERS = [-(2**63), -65, -64, -1, *range(200), 2**40, 2**63 - 1]


def test_rows_are_numbered_in_code_point_order_across_partitions(spark):
    rows = [("huge", n) for n in ROW_NUMBERS] + [
        (src, 2) for src in ["", "Z", "é", "～", "𝔃"]
    ]
    Random(1).shuffle(rows)
    numbered = number_rows(
        small_frame(spark, rows, POSITION_SCHEMA), ["src", "row_no"], "n", start=10
    )
    assert set(collect_row_counts(numbered)) == {
        (*row, n) for n, row in enumerate(sorted(rows), start=10)
    }


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("b", 1, 1, "late"),
        ("a", 9, 1, None),
        ("a", 3, None, "x"),
        ("a", 4, None, "y"),
    ]
    deduplicated = first_per_key(
        small_frame(spark, rows, f"{POSITION_SCHEMA}, k bigint, v string"), ["k"]
    )
    assert set(collect_row_counts(deduplicated)) == {
        ("a", 9, 1, None),
        ("a", 3, None, "x"),
    }


def test_positions_except_is_a_set_difference(spark):
    rows = [(src, n) for src in "ab" for n in ROW_NUMBERS]
    excluded = [*Random(2).sample(rows, 200), ("c", 1)]
    remaining = positions_except(
        *(
            small_frame(spark, positions, POSITION_SCHEMA)
            for positions in (rows, excluded)
        )
    )
    assert sorted(collect_row_counts(remaining).elements()) == sorted(
        set(rows) - set(excluded)
    )


def simulate_sequential_inserts(
    rows: list[dict], keys: dict[str, list[str]]
) -> list[str]:
    inserted_keys, outcomes = set(), []
    for row in rows:
        values = [
            (name, *(row[column] for column in columns))
            for name, columns in keys.items()
        ]
        conflicts = [value[0] for value in values if value in inserted_keys]
        outcomes.append(conflicts[0] if conflicts else "inserted")
        if not conflicts:
            inserted_keys.update(values)
    return outcomes


def generate_random_rows(seed: int, *cardinalities: int) -> list[tuple]:
    rng = Random(seed)
    return [
        tuple(rng.randrange(cardinality) for cardinality in cardinalities)
        for _ in range(300)
    ]


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([(1, 1), (2, 1), (2, 2)], id="an ignored row blocks nothing"),
        pytest.param(
            [((n + 1) // 2, n // 2) for n in range(2001)], id="one long chain"
        ),
        pytest.param(generate_random_rows(3, 80, 80, 150), id="three keys"),
        pytest.param(
            [(0, n) for n in range(100)] + generate_random_rows(4, 60, 60),
            id="a hot key",
        ),
    ],
)
def test_insert_with_multiple_unique_keys_matches_sequential_inserts(spark, values):
    columns = list("abc"[: len(values[0])])
    keys = {f"{column}_taken": [column] for column in columns}
    schema = ", ".join(f"{column} bigint" for column in ["n", *columns])
    df = small_frame(spark, [(n, *row) for n, row in enumerate(values)], schema)
    result = insert_in_order(df, keys, ["n"], range_rows=max(len(values) // 4, 1))
    outcomes = [row.outcome for row in sorted(result.collect())]
    assert outcomes == simulate_sequential_inserts(
        [dict(zip(columns, row)) for row in values], keys
    )


def test_insert_without_long_conflict_chains_skips_python_fallback(spark, monkeypatch):
    monkeypatch.delattr("palmares.operators.unique_keys._walk_range")
    df = spark.range(1_000).selectExpr("id", "id DIV 3 AS a", "id % 700 AS b")
    result = insert_in_order(df, {"a_taken": ["a"], "b_taken": ["b"]}, ["id"])
    expected = simulate_sequential_inserts(
        df.collect(), {"a_taken": ["a"], "b_taken": ["b"]}
    )
    assert [row.outcome for row in sorted(result.collect())] == expected


def test_row_numbering_skips_excluded_numbers(spark):
    excluded = [-4, 10, 11, 11, 12, 20, *range(30, 60), 500, None]
    excluded_df = small_frame(
        spark, [(number,) for number in excluded], "number bigint"
    )
    numbered = number_rows_excluding(
        spark.range(100), ["id"], "number", 10, excluded_df
    )
    available = [number for number in range(10, 200) if number not in excluded]
    assert sorted(numbered.collect()) == list(zip(range(100), available))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_medal_claims_with_two_unique_keys_match_sequential_inserts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    claims = run_sql(
        data_dir, f"{UNPIVOT_PODIUMS} ORDER BY src, row_no, medal"
    ).to_pylist()
    keys = {
        "event_taken": ["medal", "numep"],
        "participant_taken": ["medal", "participant"],
    }
    outcomes = [
        row.outcome
        for row in sorted(insert_with_two_unique_keys(spark, data_dir).collect())
    ]
    assert outcomes == simulate_sequential_inserts(claims, keys)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("most_blocks", [0, 100])
def test_position_encoder_preserves_source_order_and_round_trips(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(ordering, "_MOST_BLOCKS_TO_BROADCAST", most_blocks)
    row_numbers = [None, -(2**63), -1, 0, 2**22 - 1, 2**22, 2**63 - 1]
    positions = [
        (src, row_no) for src in (None, "", "a", "é") for row_no in row_numbers
    ]
    df = small_frame(spark, positions[::-1], POSITION_SCHEMA)
    encoder = ordering.PositionEncoder(df)
    encoded = encoder.encode(df, "code")
    assert encoded.distinct().count() == len(positions)
    assert (
        encoder.decode(encoded, encoded["code"]).orderBy("code").drop("code").collect()
        == positions
    )
