"""Predict each entry's medal probability from historical results.

With n entries and three medals, the baseline probability is 3 / n. A logistic regression adjusts it
by comparing the entrant with the rest of the event on age and on their own, their country's and
their members' records. A record is the ratio of medals won to medals expected under the baseline.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    least,
    lit,
    log,
    when,
)

from palmares.functions.dates import DAYS_PER_YEAR
from palmares.model import MEDALS, Tables
from palmares.operators.frames import cached
from palmares.operators.joins import (
    lookup_join,
    selective_lookup_join,
    sparse_lookup_join,
    apply_bloom_filter,
)
from palmares.plans.audits import count_registrations
from palmares.session import map_concurrently
from palmares.sources.scratch import stage
from palmares.sources.snapshots import Snapshot

# Key column for each entity type that has a medal record.
_RECORD_KEYS = {"athlete": "numsp", "team": "numeq", "country": "pays"}
# Pseudo-counts added to won and expected medals to shrink short records toward the average.
_PRIOR_MEDALS = {"athlete": 1.0, "team": 2.0, "country": 5.0, "members": 2.0}
# Strength of the regularization toward the baseline, as an equivalent number of examples.
_PRIOR_EXAMPLES = 10
# Ages are centered on a typical age and scaled to decades. Out-of-range ages are treated as errors.
_TYPICAL_AGE, _PLAUSIBLE_AGES = 25, (8, 70)
# Events with up to this many entries are shuffled into a single task to compute their means.
_MAX_SHUFFLED_FIELD_SIZE = 1_000

_ENTRANT_FEATURES = (
    *(f"{entity}_form" for entity in _PRIOR_MEDALS),
    "age",
    "age_squared",
    "age_unknown",
)
_FEATURES = ("even_odds", *_ENTRANT_FEATURES)


@dataclass(frozen=True, eq=False)
class MedalModel:
    """Regression weights and the athlete, team and country medal records used for features."""

    weights: Mapping[str, float]
    records: Tables

    @classmethod
    def fit(cls, db: Tables, until: date) -> MedalModel:
        """Train on events with results dated before ``until``. Later medals are not used."""
        before_cutoff = col("dateep") < until
        entries = stage(_get_entries(db, before_cutoff, _winners(db)))

        def aggregate_records(entity: str) -> DataFrame:
            key = _RECORD_KEYS[entity]
            sums = F.sum("won").alias("won"), F.sum("even_chance").alias("expected")
            return stage(entries.dropna(subset=[key]).groupBy(key).agg(*sums))

        records = map_concurrently(
            entries.sparkSession, aggregate_records, _RECORD_KEYS
        )
        weights = {"intercept": 0.0, "even_odds": 1.0}
        label_counts = dict(entries.groupBy("won").count().collect())
        if len(label_counts) < 2:
            return cls(weights, records)
        train_df = _add_features(
            entries, records, db, leave_own_result_out=True
        ).select(
            "won", "even_odds", array_to_vector(array(*_FEATURES)).alias("features")
        )
        # Fit corrections to the baseline log-odds, regularized more strongly on small samples.
        # Iteratively reweighted least squares needs far fewer passes than gradient descent.
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="won",
            offsetCol="even_odds",
            regParam=_PRIOR_EXAMPLES / sum(label_counts.values()),
        )
        with cached(train_df):
            fitted = regression.fit(train_df)
        for name, coefficient in [
            ("intercept", fitted.intercept),
            *zip(_FEATURES, fitted.coefficients),
        ]:
            weights[name] = weights.get(name, 0.0) + float(coefficient)
        return cls(weights, records)

    def score(self, db: Tables, since: date) -> DataFrame:
        """Return predicted ``chance`` and baseline ``even_chance`` for entries from ``since`` on."""
        entries = stage(_get_entries(db, col("dateep") >= since))
        features = _add_features(entries, self.records, db).withColumn(
            "intercept", lit(1.0)
        )
        log_odds = sum(col(name) * weight for name, weight in self.weights.items())
        probability = 1 / (1 + exp(-log_odds))
        return features.select(
            "numin", "numep", probability.alias("chance"), "even_chance"
        )

    def save(self, target: Snapshot, reports: Tables | None = None) -> Snapshot:
        tables = {f"{entity}_records": df for entity, df in self.records.items()}
        return target.publish(
            {**tables, **(reports or {})}, notes={"weights": dict(self.weights)}
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> MedalModel:
        records = {entity: snapshot[f"{entity}_records"] for entity in _RECORD_KEYS}
        return cls(snapshot.notes["weights"], records)


def evaluate(scores: DataFrame, db: Tables) -> DataFrame:
    """Return one row with the model and baseline MSE over scored events that have results."""
    return _label_decided_entries(scores, db).selectExpr(
        "count(*) AS n_entries",
        "count_if(won = 1) AS n_winners",
        "avg(pow(chance - won, 2)) AS model_error",
        "avg(pow(even_chance - won, 2)) AS baseline_error",
    )


def _get_entries(
    db: Tables, date_filter: Column, winners: DataFrame | None = None
) -> DataFrame:
    """Return registrations for events matching ``date_filter``, with their pre-event attributes.

    If ``winners`` is given, keep only events that have a winner and add the binary label ``won``.
    """
    registrations = db["registrations"]
    events = (
        db["sport_events"].filter(date_filter).join(count_registrations(db), "numep")
    )
    if winners is not None:
        events = events.join(winners, "numep", "left_semi")
        registrations = _with_outcome(registrations, winners)
    baseline_expr = f"least(1D, {len(MEDALS)} / n_registrations) AS even_chance"
    events = stage(events.selectExpr("numep", "dateep", baseline_expr))
    athletes = db["athletes"].select("numsp", "pays", "datenaissp")
    teams = db["teams"].selectExpr("numeq", "pays AS team_country")
    entries = sparse_lookup_join(
        selective_lookup_join(registrations, events, "numep", "inner"),
        [(athletes, "numsp"), (teams, "numeq")],
        "numeq",
        keys_like=db["registrations"],
    )
    return entries.selectExpr(
        *registrations.columns,
        "even_chance",
        "coalesce(team_country, pays) AS pays",
        "datediff(dateep, datenaissp) AS days_old",
    )


def _winners(db: Tables) -> DataFrame:
    """Return the registrations that won a medal."""
    medals = db["medals"].select("numin", "numep")
    registrations = apply_bloom_filter(db["registrations"], medals.select("numin"))
    return stage(medals.distinct().join(registrations, medals.columns, "left_semi"))


def _with_outcome(entries: DataFrame, winners: DataFrame) -> DataFrame:
    labeled = selective_lookup_join(
        entries, winners.withColumn("won", lit(1.0)), winners.columns
    )
    return labeled.fillna(0.0, ["won"])


def _label_decided_entries(entries: DataFrame, db: Tables) -> DataFrame:
    """Keep entries for events that have a winner and add the binary label ``won``."""
    winners = _winners(db)
    entries = _with_outcome(entries, winners)
    decided_events = winners.select("numep").distinct()
    return selective_lookup_join(entries, decided_events, "numep", "left_semi")


def _add_features(
    entries: DataFrame, records: Tables, db: Tables, leave_own_result_out: bool = False
) -> DataFrame:
    """Add the model features, centering each entrant feature on its event mean.

    For training, each entry's own result is excluded from the records to prevent target leakage.
    """
    members = lookup_join(
        db["memberships"], records["athlete"], "numsp", "inner"
    ).groupBy("numeq")
    members = members.agg(
        F.sum("won").alias("won"), F.sum("expected").alias("expected")
    )
    sources = {entity: (key, records[entity]) for entity, key in _RECORD_KEYS.items()}
    sources["members"] = ("numeq", stage(members))

    lookups, features = [], {}
    for entity, (key, record_df) in sources.items():
        record_df = record_df.selectExpr(
            key, f"won AS {entity}_won", f"expected AS {entity}_expected"
        )
        lookups.append((record_df, key))
        excluded = (
            ("won", "even_chance")
            if leave_own_result_out and entity != "members"
            else (0, 0)
        )
        prior = _PRIOR_MEDALS[entity]
        ratio = f"({entity}_won - {excluded[0]} + {prior}) / ({entity}_expected - {excluded[1]} + {prior})"
        features[f"{entity}_form"] = expr(f"coalesce(ln({ratio}), 0D)")
    age_years = expr(f"days_old / {DAYS_PER_YEAR}D")
    scaled_age = when(
        age_years.between(*_PLAUSIBLE_AGES), (age_years - _TYPICAL_AGE) / 10
    )
    features["age"] = coalesce(scaled_age, lit(0.0))
    features["age_squared"] = coalesce(scaled_age * scaled_age, lit(0.0))
    features["age_unknown"] = scaled_age.isNull().cast("double")

    df = sparse_lookup_join(entries, lookups, "numeq").withColumns(features)
    passthrough_cols = entries.drop(*_RECORD_KEYS.values(), "days_old").columns
    # With three entries or fewer the baseline is 1, so cap it to keep the log-odds finite.
    baseline = least("even_chance", lit(0.97))
    return _with_field_means(
        stage(df.select(*passthrough_cols, *_ENTRANT_FEATURES))
    ).withColumns(
        {
            "even_odds": log(baseline / (1 - baseline)),
            **{name: expr(f"{name} - mean_{name}") for name in _ENTRANT_FEATURES},
        }
    )


def _with_field_means(df: DataFrame) -> DataFrame:
    """Add per-event feature means. Large events use a lookup join, not a window, to avoid skew."""
    means = {f"mean_{name}": avg(name) for name in _ENTRANT_FEATURES}
    is_large = col("even_chance") < len(MEDALS) / _MAX_SHUFFLED_FIELD_SIZE
    large_df = df.filter(is_large)
    event_window = Window.partitionBy("numep")
    event_means = stage(
        large_df.groupBy("numep").agg(
            *(mean.alias(name) for name, mean in means.items())
        )
    )
    return (
        df.filter(~is_large)
        .withColumns({name: mean.over(event_window) for name, mean in means.items()})
        .unionByName(lookup_join(large_df, event_means, "numep", "inner"))
    )
