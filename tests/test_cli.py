import pytest

from palmares.cli import JOBS, build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_passes_options_to_job(meet_dir, capsys):
    assert main(["load_teams", meet_dir, "--ranges", "1", "--show", "5"]) == 0
    assert "Norvege" in capsys.readouterr().out


def test_save_option_writes_result_to_parquet(spark, odd_dir, location):
    assert (
        main(["athlete_ages", odd_dir, "--as-of", "2031-07-01", "--save", location])
        == 0
    )
    ages_df = spark.read.parquet(location).filter("datenaissp = '2001-01-01'")
    assert ages_df.first().agesp == 30


def test_missing_table_prints_one_line_error_and_exits_nonzero(meet_dir, capsys):
    assert main(["team_sizes", meet_dir]) == 1
    assert (
        capsys.readouterr().err
        == f"FileNotFoundError: There is no table teams in {meet_dir}\n"
    )
