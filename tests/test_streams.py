"""Streaming jobs produce the same result regardless of arrival order or interruptions."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from palmares.jobs import streams, streams_sql
from palmares.jobs.databases import compact_tables
from palmares.jobs.extracts_sql import NUMBER_REGISTRATIONS
from palmares.jobs.loads_sql import LOAD_SHEETS, REGISTRATION_GATE
from palmares.model import SHEETS, SINGLE_MEET_IDS
from palmares.operators.frames import union_all
from palmares.plans.eligibility import VALIDATION_OUTPUT_FILTERS
from palmares.session import map_concurrently
from palmares.sources.layout import list_rows
from palmares.sources.snapshots import Snapshot
from palmares.streaming import landing
from palmares.streaming.runner import LiveTable, Pace, read_input_stream, run_stream
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_row_counts,
    write_rows,
    write_tables,
)
from tests.xlsx_files import build_text_row, workbook

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_DELIVERIES = 3


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_input_file(
    inbox: Path, table: str, file_index: int, rows: list[tuple] | None = None
) -> None:
    """Write rows to a table's input directory, defaulting to a random split of the edge-case data."""
    if rows is None:
        all_rows = odd_data.tables()[table]
        rows = Random(8).sample(all_rows, len(all_rows))[file_index::NUM_DELIVERIES]
    write_rows(inbox / f"{table}.parquet" / f"{file_index}.parquet", table, rows)


@pytest.fixture
def run_with_stops(spark, inbox, location, monkeypatch):
    """Run a job on three deliveries, injecting one failure before and one after a snapshot publish."""
    original_publish = Snapshot.publish

    def fail_before_publish(*args, **kwargs):
        raise InterruptedError

    def fail_after_publish(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    def run(job, *streaming_tables: str):
        static_tables = {
            name: rows
            for name, rows in odd_data.tables().items()
            if name not in streaming_tables
        }
        write_tables(inbox, static_tables)
        for delivery_index, failing_publish in enumerate(
            [None, fail_after_publish, fail_before_publish]
        ):
            for table in streaming_tables:
                write_input_file(inbox, table, delivery_index)
            if failing_publish:
                with monkeypatch.context() as patch:
                    patch.setattr(Snapshot, "publish", failing_publish)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        job(spark, str(inbox), location, pace=ONE_FILE_PER_BATCH)
            result = job(spark, str(inbox), location, pace=ONE_FILE_PER_BATCH)
        assert Snapshot.latest(spark, location).version == NUM_DELIVERIES
        return result

    return run


def test_medal_ranking(run_with_stops, odd_dir):
    result = run_with_stops(streams.stream_medal_ranking, "sheet_results")
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_MEDAL_RANKING)


def test_team_rosters(run_with_stops, odd_dir):
    result = run_with_stops(streams.stream_team_rosters, "sheet_athletes")
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_TEAM_ROSTERS)


def test_unregistered_medallists(run_with_stops, odd_dir):
    job = streams.stream_unregistered_medallists
    result = run_with_stops(job, "sheet_results", "sheet_registrations")
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_UNREGISTERED_MEDALLISTS)


def test_registration_validation(spark, run_with_stops, odd_dir, location):
    result = run_with_stops(streams.stream_registration_gate, "sheet_registrations")
    assert_matches_sql(result, odd_dir, streams_sql.STREAM_REGISTRATION_GATE)
    snapshot = Snapshot.latest(spark, location)
    output_df = union_all(snapshot[name] for name in VALIDATION_OUTPUT_FILTERS).drop(
        "saved_at", "kind", "message"
    )
    assert_matches_sql(output_df, odd_dir, REGISTRATION_GATE)


def test_registration_ids_are_stable_and_contiguous(
    spark, run_with_stops, odd_dir, location
):
    result = run_with_stops(streams.stream_registration_ids, "sheet_registrations")
    expected_sql = f"SELECT participant, numep, kind FROM ({NUMBER_REGISTRATIONS})"
    assert_matches_sql(result.drop("numin"), odd_dir, expected_sql)
    previous_rows = Counter()
    for version in range(1, NUM_DELIVERIES + 1):
        current_rows = collect_row_counts(
            Snapshot.at(spark, location, version)["registered"]
        )
        assert sorted(row[-1] for row in current_rows) == list(
            range(1, current_rows.total() + 1)
        )
        assert previous_rows < current_rows
        previous_rows = current_rows


def test_workbook_landing(spark, run_with_stops, inbox, location):
    run_with_stops(streams.stream_workbook_landing, "workbooks")
    write_input_file(
        inbox,
        "workbooks",
        NUM_DELIVERIES,
        [("broken.xlsx", None, b"made up for the test")],
    )
    result = streams.stream_workbook_landing(spark, str(inbox), location)

    def truncate_to_month(saved_at):
        return saved_at and saved_at.date().replace(day=1)

    tables = odd_data.tables()
    snapshot = Snapshot.latest(spark, location)
    non_empty_rows = {
        sheet.name: [row for row in tables[sheet.name] if any(row[3:])]
        for sheet in SHEETS
    }
    file_counts = Counter(
        truncate_to_month(saved_at) for _, saved_at, _ in tables["workbooks"]
    )
    row_counts = Counter(
        truncate_to_month(row[2]) for rows in non_empty_rows.values() for row in rows
    )
    expected = [
        (None, "corrupt", 1, 0),
        *((month, "ok", n, row_counts[month]) for month, n in file_counts.items()),
    ]
    assert collect_row_counts(result) == Counter(expected)
    for name, rows in non_empty_rows.items():
        assert collect_row_counts(snapshot[name].select("src", "row_no")) == Counter(
            row[:2] for row in rows
        )
    assert snapshot["unusable_workbooks"].collect() == [
        ("broken.xlsx", None, "corrupt")
    ]


def test_workbooks_are_loaded_and_duplicates_only_add_rejected_rows(
    spark, odd_dir, inbox, location
):
    files = odd_data.tables()["workbooks"]
    for file_index, prefix in enumerate(["", "again "]):
        write_input_file(
            inbox,
            "workbooks",
            file_index,
            [(prefix + src, *rest) for src, *rest in files],
        )
        result = streams.stream_workbook_loading(spark, str(inbox), location)
        assert_matches_sql(result, odd_dir, LOAD_SHEETS)
    rejected_df = Snapshot.latest(spark, location)["rejected_rows"]
    flags_df = rejected_df.selectExpr(
        "startswith(src, 'again')", "reason = 'already_stored'"
    )
    assert set(collect_row_counts(flags_df)) == {
        (False, False),
        (True, False),
        (True, True),
    }


def write_input_workbook(path: Path, mtime: int, **lines_by_sheet: list[str]) -> None:
    tabs = {}
    for sheet in SHEETS:
        rows = [
            sheet.headers,
            *(line.split(",") for line in lines_by_sheet.get(sheet.name, [])),
        ]
        tabs[sheet.tab] = "".join(
            build_text_row(row_no, row) for row_no, row in enumerate(rows, start=1)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(workbook(tabs))
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    ("pace", "stops"),
    [(Pace(), True), (ONE_FILE_PER_BATCH, False), (Pace(bytes_per_batch=1), False)],
)
def test_loaded_database_is_independent_of_batch_size(
    spark, inbox, location, monkeypatch, pace, stops
):
    pair_members = [
        f"{numsp},Roux,Lea,Eloria,feminin,2000-01-01,1" for numsp in (1000, 1001)
    ]
    write_input_workbook(
        inbox / "the meet/entry.xlsx", 10, sheet_registrations=["1,4", "2,4"]
    )
    write_input_workbook(
        inbox / "the meet/event.xlsx",
        20,
        sheet_events=["4,Danse,par couple,Glace,mixte"],
    )
    write_input_workbook(
        inbox / "the meet/members.xlsx", 30, sheet_athletes=pair_members
    )
    write_input_workbook(inbox / "late.xlsx", 40, sheet_registrations=["1000,4", "1,5"])

    def run():
        streams.stream_workbook_loading(
            spark, str(inbox), location, SINGLE_MEET_IDS, pace
        )

    def fail_on_second_publish(
        snapshot, *args, original_publish=Snapshot.publish, **kwargs
    ):
        if snapshot.version:
            raise InterruptedError
        return original_publish(snapshot, *args, **kwargs)

    if stops:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "publish", fail_on_second_publish)
            run()
    run()
    latest_snapshot = Snapshot.latest(spark, location)
    assert latest_snapshot.version == 2 and list_rows(latest_snapshot).count() == 11
    assert collect_sorted_rows(latest_snapshot["InscriptionEquipe"]) == [
        (1, 4, 1),
        (3, 5, 1),
    ]
    rejected_rows = collect_sorted_rows(
        latest_snapshot["refused_registrations"], "run_no", "rule"
    )
    assert rejected_rows == [(1, "pair_size"), (2, "individual_format")]


def write_random_workbook(inbox: Path, delivery_index: int) -> None:
    """Write a synthetic workbook whose small ID ranges cause duplicates and conflicts across files."""
    choice = Random(delivery_index).choice
    athlete_ids = range(1000, 1008)
    team_ids = range(1, 5)
    event_ids = range(1, 7)
    participants = [*athlete_ids[:4], *team_ids, "guest", 5000]
    categories = ["feminin", "masculin"]
    event_formats = ["individuelle", "par couple", "par equipe"]
    write_input_workbook(
        inbox / f"{delivery_index}/meet.xlsx",
        10 + delivery_index,
        sheet_athletes=[
            f"{choice(athlete_ids)},Roux,Lea,{choice(['Eloria', 'Norra', 'NA'])},{choice(categories)},"
            f"2000-01-01,{choice(team_ids)}"
            for _ in range(4)
        ],
        sheet_events=[
            f"{choice(event_ids)},Danse,{choice(event_formats)},{choice('ABC')},{choice(categories)},3"
            for _ in range(3)
        ],
        sheet_registrations=[
            f"{choice(participants)},{choice(event_ids)}" for _ in range(40)
        ],
        sheet_results=[
            f"{choice(event_ids)},{choice(participants)},{choice(participants)},{choice(participants)}"
            for _ in range(5)
        ],
    )


def test_pending_deliveries_are_parsed_in_one_pass_and_match_sequential_merges(
    spark, tmp_path, monkeypatch
):
    def load_and_collect_versions(name: str, batches: list[list[int]]) -> list[dict]:
        inbox = tmp_path / name
        location = str(tmp_path / f"{name} output")
        for batch in batches:
            for delivery_index in batch:
                write_random_workbook(inbox, delivery_index)
            streams.stream_workbook_loading(
                spark, str(inbox), location, SINGLE_MEET_IDS
            )
        assert Snapshot.latest(spark, location).version == 4
        snapshots = (Snapshot.at(spark, location, version) for version in (2, 4))
        return list(map(collect_snapshot, snapshots))

    def collect_snapshot(snapshot: Snapshot) -> dict:
        return map_concurrently(
            spark,
            lambda table: (snapshot[table].dtypes, collect_row_counts(snapshot[table])),
            snapshot,
        )

    sequential_versions = load_and_collect_versions("in turn", [[0], [1], [2], [3]])
    unpack_calls = []
    original_unpack = landing.workbooks.unpack
    monkeypatch.setattr(
        landing.workbooks,
        "unpack",
        lambda *args: unpack_calls.append(args) or original_unpack(*args),
    )
    assert (
        load_and_collect_versions("together", [[0], [1, 2, 3]]) == sequential_versions
    )
    assert len(unpack_calls) == 2


def test_workbook_landing_handles_empty_inbox_and_raw_xlsx_files(
    spark, inbox, location
):
    inbox.mkdir()
    assert streams.stream_workbook_landing(spark, str(inbox), location).isEmpty()
    (inbox / "club.xlsx").write_bytes(odd_data.tables()["workbooks"][0][2])
    summary_df = streams.stream_workbook_landing(spark, str(inbox), location)
    assert summary_df.select("status", "n_workbooks").collect() == [("ok", 1)]


def test_out_of_order_rows_remove_and_restore_a_team(spark, inbox, location):
    rosters = []
    for file_index, (src, country) in enumerate(
        [("c", "Eloria"), ("b", "NA"), ("a", "Norra")]
    ):
        row = (src, 2, None, "1", None, None, country, None, None, "5")
        write_input_file(inbox, "sheet_athletes", file_index, [row])
        rosters.append(
            streams.stream_team_rosters(spark, str(inbox), location).collect()
        )
    assert rosters == [[(5, "Eloria", 1)], [], [(5, "Norra", 1)]]


def test_live_table_is_compacted_when_piece_limit_is_exceeded(spark, inbox, location):
    total_table = LiveTable(
        "total", "n bigint", lambda df: df.agg(F.sum("n").alias("n")), 3
    )
    for file_index in range(5):
        write_input_file(
            inbox,
            "sheet_registrations",
            file_index,
            [("a", 10**file_index, None, None, None)],
        )
    stream_df = read_input_stream(
        spark, str(inbox), "sheet_registrations", ONE_FILE_PER_BATCH
    )
    snapshot = run_stream(
        stream_df.selectExpr("row_no AS n"),
        location,
        lambda batch_df, _: {total_table: batch_df},
        ONE_FILE_PER_BATCH,
    )
    assert (
        total_table.read(snapshot).collect(),
        total_table.piece_count(snapshot),
    ) == ([(11111,)], 2)
    compact_tables(spark, location, max_pieces=1)
    assert total_table.read(Snapshot.latest(spark, location)).collect() == [(11111,)]
