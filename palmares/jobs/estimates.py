"""Sketch-based approximate aggregations and model forecasts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from palmares.plans import field_size, medal_chance, participation
from palmares.plans.field_size import SizeModel
from palmares.plans.medal_chance import MedalModel
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import open_output, open_tables

_log = logging.getLogger(__name__)

EVALUATION = "evaluation"
# Models are trained on events before this date and evaluated on events on or after it.
LEARNING_CUTOFF = date(2018, 1, 1)


def approx_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the athlete count per discipline and year, with subtotals and a grand total."""
    return participation.estimate_participation(open_tables(spark, data_dir))


def approx_entrant_age_quantiles(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate age percentiles, in days, of individual entrants per discipline and category."""
    return participation.estimate_age_quantiles(open_tables(spark, data_dir), percents)


def approx_busiest_events(
    spark: SparkSession, data_dir: str, one_in: int = 2000
) -> DataFrame:
    """Find the most frequent events in the registration sheet, with approximate row counts."""
    return participation.estimate_busiest_events(open_tables(spark, data_dir), one_in)


def medal_chance_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Train on the podiums before ``cutoff`` and predict each later entry's medal probability.

    The model is saved at ``location``, with the model and baseline holdout errors in
    ``evaluation``.
    """
    db = open_tables(spark, data_dir)
    model = MedalModel.fit(db, cutoff)
    scores_df = stage(model.score(db, cutoff))
    evaluation_df = medal_chance.evaluate(scores_df, db)
    _log_evaluation(
        model.save(open_output(spark, location), {EVALUATION: evaluation_df})
    )
    return scores_df.select("numin", "numep", "chance")


def score_medal_chances(
    spark: SparkSession,
    data_dir: str,
    model_location: str,
    since: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Predict each entry's medal probability with a saved model, for events from ``since`` on."""
    model = MedalModel.load(Snapshot.latest(spark, model_location))
    return model.score(open_tables(spark, data_dir), since).select(
        "numin", "numep", "chance"
    )


def field_size_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LEARNING_CUTOFF,
    closed_before: date = date(2020, 1, 1),
) -> DataFrame:
    """Train on the events before ``cutoff`` and forecast each later event's registration count.

    The model is saved at ``location``, with the model and baseline holdout errors in
    ``evaluation``. Events on or after ``closed_before`` may still be open for registration and are
    excluded from evaluation.
    """
    events_df = stage(field_size.with_actual_sizes(open_tables(spark, data_dir)))
    event_date = col("dateep")
    model = SizeModel.fit(events_df.filter(event_date < cutoff))
    holdout_df = events_df.filter(event_date >= cutoff)
    evaluation_df = model.evaluate(holdout_df.filter(event_date < closed_before))
    _log_evaluation(
        model.save(open_output(spark, location), {EVALUATION: evaluation_df})
    )
    return model.forecast(holdout_df).select("numep", "actual_size", "forecast")


def _log_evaluation(snapshot: Snapshot) -> None:
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "Model saved at %s: %s",
            snapshot.location,
            snapshot[EVALUATION].first().asDict(),
        )
