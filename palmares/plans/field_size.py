"""Forecast an event's registration count from its categorical features.

The forecast is a baseline size times one factor each for the event's form, discipline, category
and name. The factors are medians, fitted sequentially on the residuals of the previous ones. Medians
minimise absolute error and are robust to outliers such as mass races or events that never opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, median

from palmares.functions.text import lower_ascii, normalize_spaces
from palmares.model import Tables
from palmares.operators.joins import lookup_join
from palmares.plans.audits import count_registrations
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot

# Features in fitting order, each with its smoothing constant: the number of events a value needs
# for its effect to get a weight of 0.5.
_CATEGORICAL_FEATURES = {"formeep": 1, "nomdi": 10, "categorieep": 200, "nomep": 200}


def with_actual_sizes(db: Tables) -> DataFrame:
    """Return events that have a date, with their registration count as ``actual_size``."""
    return (
        db["sport_events"]
        .filter("dateep IS NOT NULL")
        .join(count_registrations(db), "numep", "left")
        .selectExpr(
            "numep", "dateep", *_CATEGORICAL_FEATURES, "n_registrations AS actual_size"
        )
        .fillna(0, ["actual_size"])
    )


@dataclass(frozen=True, eq=False)
class SizeModel:
    """A median baseline size, plus one table per feature of each value's effect on log size."""

    median_size: float
    effects: Tables

    @classmethod
    def fit(cls, events_df: DataFrame) -> SizeModel:
        model = cls(events_df.agg(median("actual_size")).first()[0] or 0.0, {})
        for feature, smoothing in _CATEGORICAL_FEATURES.items():
            residual = log1p("actual_size") - log1p("forecast")
            shrinkage_weight = count("*") / (count("*") + smoothing)
            effects_df = (
                model.forecast(events_df)
                .groupBy(lower_ascii(normalize_spaces(feature)).alias("value"))
                .agg((median(F.round(residual, 3)) * shrinkage_weight).alias("effect"))
            )
            model = cls(
                model.median_size, {**model.effects, feature: stage(effects_df)}
            )
        return model

    def forecast(self, events_df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column. Feature values not seen in training have no effect."""
        scored_df = events_df.withColumn("_log_size", log1p(lit(self.median_size)))
        for feature, effects_df in self.effects.items():
            value = lower_ascii(normalize_spaces(feature)).alias("value")
            scored_df = lookup_join(
                scored_df.select("*", value),
                effects_df,
                "value",
                keys_like=events_df.select(value),
            )
            scored_df = scored_df.selectExpr(
                *events_df.columns, "_log_size + coalesce(effect, 0) AS _log_size"
            )
        return scored_df.selectExpr(
            *events_df.columns, "greatest(expm1(_log_size), 0D) AS forecast"
        )

    def evaluate(self, events_df: DataFrame) -> DataFrame:
        """Return one row with the mean absolute error of the model and of the median baseline."""
        return self.forecast(events_df).agg(
            count("*").alias("n_events"),
            avg(F.abs(col("actual_size") - col("forecast"))).alias("model_error"),
            avg(F.abs(col("actual_size") - self.median_size)).alias("baseline_error"),
        )

    def save(self, target: Snapshot, reports: Tables | None = None) -> Snapshot:
        tables = {
            f"{feature}_effects": effects_df
            for feature, effects_df in self.effects.items()
        }
        return target.publish(
            {**tables, **(reports or {})}, notes={"median": self.median_size}
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> SizeModel:
        effects = {
            feature: snapshot[f"{feature}_effects"] for feature in _CATEGORICAL_FEATURES
        }
        return cls(snapshot.notes["median"], effects)
