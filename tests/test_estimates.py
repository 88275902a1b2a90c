from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from palmares.jobs import estimates
from palmares.jobs.cells_sql import integer
from palmares.jobs.estimates import LEARNING_CUTOFF
from palmares.jobs.reports_sql import ENTERED_ATHLETES
from palmares.plans.field_size import SizeModel, with_actual_sizes
from palmares.plans.medal_chance import MedalModel
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_tables
from tests.support import run_sql


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_tuples(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_participation_is_close_to_exact_counts(spark, folder):
    sql = f"""
        SELECT nomdi, year(dateep) AS event_year, count(DISTINCT numsp)
        FROM ({ENTERED_ATHLETES}) JOIN sport_events USING (numep)
        WHERE dateep IS NOT NULL GROUP BY CUBE (nomdi, event_year)
    """
    exact_counts = {row[:2]: row[2] for row in query_tuples(folder, sql)}
    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_participation(spark, folder).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_age_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT nomdi, categorieep, list_sort(list(dateep - datenaissp))
        FROM registrations JOIN athletes USING (numsp) JOIN sport_events USING (numep)
        WHERE dateep - datenaissp IS NOT NULL GROUP BY ALL
    """
    ages_by_group = {row[:2]: row[2] for row in query_tuples(folder, sql)}
    rows = estimates.approx_entrant_age_quantiles(spark, folder).collect()
    assert {row[:2]: row.n_entries for row in rows} == {
        key: len(v) for key, v in ages_by_group.items()
    }
    for row in rows:
        ages = ages_by_group[row[:2]]
        for quantile, age in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            assert age in ages
            assert bisect_left(ages, age) <= (quantile + 0.01) * len(ages)
            assert bisect_right(ages, age) >= (quantile - 0.01) * len(ages)


def test_approx_busiest_events_finds_all_heavy_hitters(spark, folder):
    sql = f"SELECT {integer('numep')} AS id, count(*) FROM sheet_registrations GROUP BY id"
    exact_counts = {
        numep: n for numep, n in query_tuples(folder, sql) if numep is not None
    }
    total = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_busiest_events(spark, folder).collect())
    assert {numep for numep, n in exact_counts.items() if n >= total / 2000} <= set(
        approx_counts
    )
    for numep, n_rows in approx_counts.items():
        assert exact_counts[numep] >= total / 4000 >= abs(n_rows - exact_counts[numep])


def test_medal_model_beats_uniform_baseline_on_held_out_events(
    spark, larger_sample_dir, location
):
    predictions_df = estimates.medal_chance_model(spark, larger_sample_dir, location)
    probabilities = dict(predictions_df.select("numin", "chance").collect())
    sql = """
        SELECT numin, CAST(count(medal) > 0 AS INT) AS won,
            least(1, 3 / count(*) OVER (PARTITION BY numep)), max(won) OVER (PARTITION BY numep)
        FROM registrations JOIN sport_events USING (numep) LEFT JOIN medals USING (numin, numep)
        WHERE dateep >= DATE '2018-01-01' GROUP BY numin, numep
    """
    held_out = query_tuples(larger_sample_dir, sql)
    assert set(probabilities) == {numin for numin, *_ in held_out}
    eval_rows = [
        (probabilities[numin], uniform_prob, won)
        for numin, won, uniform_prob, has_winner in held_out
        if has_winner
    ]
    model_mse = sum((prob - won) ** 2 for prob, _, won in eval_rows) / len(eval_rows)
    baseline_mse = sum(
        (uniform_prob - won) ** 2 for _, uniform_prob, won in eval_rows
    ) / len(eval_rows)
    assert model_mse < baseline_mse
    metrics = Snapshot.latest(spark, location)["evaluation"].first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_mse, baseline_mse)
    )

    rescored_df = estimates.score_medal_chances(spark, larger_sample_dir, location)
    assert dict(rescored_df.select("numin", "chance").collect()) == pytest.approx(
        probabilities
    )


def test_post_cutoff_medals_do_not_leak_into_medal_model(spark, sample_dir):
    db = open_tables(spark, sample_dir)
    training_events_df = db["sport_events"].filter(col("dateep") < LEARNING_CUTOFF)
    masked_db = {
        **db,
        "medals": db["medals"].join(training_events_df, "numep", "left_semi"),
    }
    full_scores, masked_scores = (
        MedalModel.fit(tables, LEARNING_CUTOFF).score(tables, LEARNING_CUTOFF).collect()
        for tables in (db, masked_db)
    )
    expected = pytest.approx({row.numin: row.chance for row in masked_scores})
    assert {row.numin: row.chance for row in full_scores} == expected


def test_size_forecast_beats_median_baseline_on_held_out_events(
    spark, larger_sample_dir, location
):
    rows = estimates.field_size_forecast(spark, larger_sample_dir, location).collect()
    sql = """
        SELECT numep, year(dateep), count(numin) AS size,
            median(size) FILTER (year(dateep) < 2018) OVER ()
        FROM sport_events LEFT JOIN registrations USING (numep)
        GROUP BY numep, dateep QUALIFY year(dateep) >= 2018
    """
    held_out = {numep: rest for numep, *rest in query_tuples(larger_sample_dir, sql)}
    assert {row.numep: row.actual_size for row in rows} == {
        k: v[1] for k, v in held_out.items()
    }
    eval_rows = [row for row in rows if held_out[row.numep][0] < 2020]
    model_mae = sum(abs(row.forecast - row.actual_size) for row in eval_rows) / len(
        eval_rows
    )
    baseline_mae = sum(
        abs(held_out[row.numep][2] - row.actual_size) for row in eval_rows
    ) / len(eval_rows)
    assert model_mae < 0.8 * baseline_mae
    snapshot = Snapshot.latest(spark, location)
    metrics = snapshot["evaluation"].first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_mae, baseline_mae)
    )

    unlabeled_df = with_actual_sizes(open_tables(spark, larger_sample_dir)).drop(
        "actual_size"
    )
    reloaded_forecasts = dict(
        SizeModel.load(snapshot)
        .forecast(unlabeled_df)
        .select("numep", "forecast")
        .collect()
    )
    assert all(reloaded_forecasts[row.numep] == row.forecast for row in rows)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_predictions_are_in_valid_range_on_dirty_or_empty_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    medal_predictions = estimates.medal_chance_model(spark, data_dir).collect()
    assert all(0 <= row.chance <= 1 for row in medal_predictions)
    forecasts = estimates.field_size_forecast(spark, data_dir).collect()
    assert all(0 <= row.forecast < float("inf") for row in forecasts)
