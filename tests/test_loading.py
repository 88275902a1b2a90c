import csv

import pytest
from pyspark.sql.functions import spark_partition_id
from palmares.model import FEDERATION_IDS, LAYOUT, SHEETS, SINGLE_MEET_IDS
from palmares.plans import normalise
from palmares.plans.loading import Load, load_into
from palmares.session import temporary_settings
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import CSV_LINE_BREAKS_SETTING, open_tables
from tests import odd_data, small_meet
from tests.support import collect_sorted_rows, collect_row_counts


def test_each_rule_rejects_invalid_entries_without_reassigning_medals(spark):
    sheets = small_meet.build_sheet_dataframes(
        spark,
        sheet_registrations=["1005,3", "1001,1", "2,1", "1,4", "50,4", "2,3"],
        sheet_results=["3,,2,", "3,,1,", "1,,,1005"],
    )
    load = Load(sheets, None, SINGLE_MEET_IDS)
    assert collect_sorted_rows(load.refused, "numin", "rule") == [
        (10, "individual_format"),
        (11, "individual_category"),
        (12, "team_format"),
        (13, "pair_size"),
        (14, "pair_size"),
        (15, "team_size"),
    ]
    # The later bronze claim is dropped as a conflict, but its athlete is still registered.
    assert collect_sorted_rows(load.added["registrations"].filter("numin > 9")) == [
        (16, 1, 1005, None)
    ]
    assert load.added["medals"].filter("numep = 3 AND medal = 'argent'").isEmpty()
    dropped_claims = load.lost_medals.filter("numep = 3")
    assert collect_sorted_rows(dropped_claims, "participant", "reason") == [
        ("1", "conflict"),
        ("2", "team_size"),
    ]


def test_strict_sizes_require_size_to_match_event_format(spark):
    sheets = small_meet.build_sheet_dataframes(
        spark, sheet_events=["6,Saut,individuelle,Luge,mixte,5,"]
    )
    assert normalise.sport_events(sheets).winners.count() == 5
    strict_events = normalise.sport_events(sheets, strict_sizes=True).winners
    assert collect_sorted_rows(strict_events, "numep") == [(1,), (2,), (3,)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merge_scans_each_raw_sheet_once(spark, odd_dir, location):
    tables = open_tables(spark, odd_dir)
    rows_read = {}

    def add_row_counter(name: str):
        counter = rows_read[name] = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return tables[name].mapInArrow(count_rows, tables[name].schema)

    sheets = {sheet.name: add_row_counter(sheet.name) for sheet in SHEETS}
    load_into(Snapshot.latest(spark, location), sheets, FEDERATION_IDS, seed=tables)
    for name, counter in rows_read.items():
        assert counter.value == len(odd_data.tables()[name])


def test_loads_csv_sheets_when_optional_sheets_are_missing(spark, tmp_path):
    multiline_row = '1006,"Le\nGall",Anne,France,feminin,2000-01-01,'
    for sheet in SHEETS[:2]:
        with open(tmp_path / f"{sheet.name}.csv", "w", newline="") as file:
            rows = small_meet.build_sheet_rows(sheet_athletes=[multiline_row])[
                sheet.name
            ]
            csv.writer(file).writerows(
                [("src", "row_no", "saved_at", *sheet.headers), *rows]
            )
    tables = open_tables(spark, str(tmp_path))
    added = Load(tables, None, SINGLE_MEET_IDS).added
    assert collect_sorted_rows(added["athletes"].filter("numsp > 1004"), "nomsp") == [
        ('"Le\nGall"',),
        ("Rossi",),
    ]
    assert added["registrations"].isEmpty() and added["medals"].isEmpty()
    with pytest.raises(FileNotFoundError, match="no table teams"):
        tables["teams"]


def test_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    lines = [
        "src,row_no,saved_at,numin,numep",
        *(f"meet.xlsx,{n},,{n},1" for n in range(500)),
    ]
    (tmp_path / "sheet_registrations.csv").write_text("\n".join(lines))
    settings = {
        CSV_LINE_BREAKS_SETTING: "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with temporary_settings(spark, settings):
        sheet = open_tables(spark, str(tmp_path))["sheet_registrations"]
        partition_sizes = collect_row_counts(sheet.select(spark_partition_id()))
    assert partition_sizes.total() == 500 and len(partition_sizes) > 3
