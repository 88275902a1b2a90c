"""Acceptance checks for a newly loaded database."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from palmares import model
from palmares.model import Tables
from palmares.operators.frames import small_frame
from palmares.plans import views
from palmares.plans.eligibility import EligibilityContext
from palmares.plans.sheet_quality import reconcile
from palmares.session import map_concurrently
from palmares.sources import sql_names
from palmares.sources.snapshots import Snapshot
from palmares.sources.tables import get_snapshot_tables

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = "check_name string, expected bigint, actual bigint, ok boolean"
CheckResult = tuple[int | None, int | None, bool]


def build_acceptance_report(snapshot: Snapshot, sheets: Tables) -> DataFrame:
    """Check that event counts reconcile, medals exist, views are readable and rules are enforced.

    A check that raises is logged and reported as failed, without stopping the other checks.
    """
    spark = snapshot.spark
    db = get_snapshot_tables(snapshot)

    def check_event_count() -> CheckResult:
        counts = reconcile(
            sheets[model.EVENT_SHEET.name], "numep", db["sport_events"]
        ).first()
        return counts.expected, counts.loaded, counts.ok

    def check_not_empty(table: str) -> CheckResult:
        count = snapshot[table].count()
        return None, count, count > 0

    def check_view_readable(view: str) -> CheckResult:
        sql_names.bind(
            snapshot,
            lambda current: {
                view: views.build_views(get_snapshot_tables(current))[view]
            },
        )
        return None, spark.table(view).count(), True

    checks = {
        "event_count": check_event_count,
        **{
            table: partial(check_not_empty, table)
            for table in model.MEDAL_TABLES.values()
        },
        **{view: partial(check_view_readable, view) for view in views.VIEWS},
        "probe_individual": partial(_check_rule_enforcement, db, model.ATHLETE),
        "probe_team": partial(_check_rule_enforcement, db, model.TEAM),
    }

    def run_check(name: str) -> CheckResult:
        try:
            return checks[name]()
        except Exception:
            _log.exception("The check %s could not be carried out", name)
            return None, None, False

    results = map_concurrently(spark, run_check, checks)
    return small_frame(
        spark, [(name, *result) for name, result in results.items()], _REPORT_SCHEMA
    )


def _check_rule_enforcement(db: Tables, kind: str) -> CheckResult:
    """Check that a stored participant of ``kind`` is rejected from an event of the wrong format."""
    table, rule = {
        model.ATHLETE: ("athletes", "individual_format"),
        model.TEAM: ("teams", "team_format"),
    }[kind]
    is_wrong_format = (col("formeep") == model.INDIVIDUAL_FORM) == lit(
        kind == model.TEAM
    )
    event_id = db["sport_events"].filter(is_wrong_format).agg(F.min("numep")).first()[0]
    participant_id = db[table].agg(F.min(*model.TABLES[table].key)).first()[0]
    if event_id is None or participant_id is None:
        return None, 0, False
    invalid_entry_df = small_frame(
        db[table].sparkSession,
        [(kind, participant_id, event_id)],
        "kind string, participant_id bigint, numep bigint",
    )
    num_rejected = (
        EligibilityContext.of(db)
        .judge(invalid_entry_df)
        .filter(col("rule") == rule)
        .count()
    )
    return None, num_rejected, num_rejected == 1
