"""Data quality audits. Rules are only enforced on insert, so stored rows may have drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lit

from palmares import model
from palmares.model import FOREIGN_KEYS, LAYOUT, TABLES, ForeignKey, IdRanges, Tables
from palmares.operators.constraints import (
    Check,
    domain_check,
    parse_rows,
    find_violations,
)
from palmares.operators.foreign_keys import orphans
from palmares.operators.frames import union_all
from palmares.operators.joins import lookup_join, lookup_join_all
from palmares.plans import normalise
from palmares.plans.eligibility import (
    REQUIRED_SIZE,
    RULES,
    get_event_requirements,
    count_team_members,
)
from palmares.sources.layout import MAIN_TABLES, list_rows, to_layout


def count_registrations(db: Tables) -> DataFrame:
    """Return ``n_registrations`` for each event id with at least one registration."""
    return db["registrations"].groupBy("numep").agg(count("*").alias("n_registrations"))


def find_ineligible_athletes(db: Tables) -> DataFrame:
    """Return one row per stored individual registration and rule it violates."""
    lookups = [
        (db["athletes"].select("numsp", "categoriesp"), "numsp"),
        (get_event_requirements(db), "numep"),
    ]
    enriched_df = lookup_join_all(_select_entries(db, "numsp"), lookups)
    return _find_rule_violations(enriched_df, model.ATHLETE).select(
        "numin", "rule", "numep", "numsp"
    )


def find_ineligible_teams(db: Tables) -> DataFrame:
    """Return stored team registrations that violate a rule, based on current membership."""
    lookups = [
        (count_team_members(db["memberships"]), "numeq"),
        (get_event_requirements(db), "numep"),
    ]
    enriched_df = lookup_join_all(_select_entries(db, "numeq"), lookups).fillna(
        0, ["n_members"]
    )
    return _find_rule_violations(enriched_df, model.TEAM).selectExpr(
        "numin", "numep", "numeq", "rule", "n_members", f"{REQUIRED_SIZE} AS n_required"
    )


def find_constraint_violations(db: Tables, ranges: IdRanges) -> DataFrame:
    """Return stored values that fail a load-time check, and ids duplicated within a medal type.

    Stored values are cast back to strings so they go through the same checks as sheet rows.
    """
    checks = {
        "sport_events": normalise.event_checks(),
        "teams": normalise.team_checks(ranges),
        "athletes": normalise.athlete_checks(ranges),
        "medals": [
            domain_check("medal", model.MEDALS),
            Check("numin", "unique", "count > 1"),
        ],
    }
    duplicates_df = db["medals"].groupBy("medal", "numin").count().filter("count > 1")
    table_overrides = {
        "medals": lookup_join(db["medals"], duplicates_df, ["medal", "numin"])
    }

    def validate_table(name: str) -> DataFrame:
        table = TABLES[name]
        cells_df = (
            table_overrides[name] if name in table_overrides else db[name]
        ).withColumns(
            {
                "table_name": lit(name),
                "row_key": concat_ws(" ", *table.key),
                **{column: col(column).cast("string") for column in table.columns},
            }
        )
        return find_violations(
            parse_rows(cells_df, table.columns), checks[name], ["table_name", "row_key"]
        )

    return union_all(map(validate_table, checks))


def find_all_orphans(db: Tables) -> DataFrame:
    """Return orphaned rows, once per violated foreign key, using the database's table names.

    The two registration subtypes are derived from the same row as their parent, so those two
    foreign keys hold by construction and need no join.
    """

    def report_orphans(foreign_key: ForeignKey) -> DataFrame:
        layout_tables = to_layout({foreign_key.child: orphans(db, foreign_key)})
        tables_with_key = [
            name for name in layout_tables if _has_columns(name, foreign_key.columns)
        ]
        # A foreign key shared with the parent registration isn't reported again for its subtypes.
        main_table = MAIN_TABLES.get(foreign_key.child)
        child_tables = (
            [main_table] if main_table in tables_with_key else tables_with_key
        )
        return list_rows(
            {name: layout_tables[name] for name in child_tables}
        ).selectExpr(
            "table_name AS child_table",
            f"'{MAIN_TABLES[foreign_key.parent]}' AS parent_table",
            "* EXCEPT (table_name, pays)",
        )

    return union_all(map(report_orphans, FOREIGN_KEYS))


def find_invalid_event_sizes(db: Tables) -> DataFrame:
    """Return events that strict size validation would reject, with their registration counts."""
    return (
        db["sport_events"]
        .filter(normalise.INVALID_SIZE_FOR_FORM)
        .select("numep", "formeep", "nbsportifsep")
        .join(count_registrations(db), "numep", "left")
        .fillna(0, ["n_registrations"])
    )


def find_mismatched_teams(db: Tables) -> DataFrame:
    """Return team entries with members who don't match the event's category or team's country.

    Members are pre-aggregated to one row per team, with a count per category, so the join to
    entries does not fan out.
    """
    athletes_df = db["athletes"].selectExpr(
        "numsp", "categoriesp", "pays AS own_country"
    )
    team_stats_df = (
        lookup_join_all(
            db["memberships"], [(athletes_df, "numsp"), (db["teams"], "numeq")], "inner"
        )
        .groupBy("numeq", "categoriesp")
        .agg(
            expr("count(*) AS n"), expr("count_if(own_country != pays) AS from_abroad")
        )
        .groupBy("numeq")
        .agg(
            expr("sum(n) AS n_members"),
            expr("sum(from_abroad) AS n_other_country"),
            expr(
                "map_from_entries(collect_list(struct(categoriesp, n))) AS categories"
            ),
        )
    )
    entries_df = _select_entries(db, "numeq")
    events_df = db["sport_events"].select("numep", "categorieep")
    other_category_count_sql = (
        "n_members - coalesce(try_element_at(categories, categorieep), 0)"
    )
    return (
        lookup_join_all(
            entries_df, [(events_df, "numep"), (team_stats_df, "numeq")], "inner"
        )
        .selectExpr(
            *entries_df.columns,
            "n_members",
            f"IF(categorieep = '{model.MIXED}', 0, {other_category_count_sql}) AS n_other_category",
            "n_other_country",
        )
        .filter("n_other_category > 0 OR n_other_country > 0")
    )


def find_podium_issues(db: Tables) -> DataFrame:
    """Return one row per event and podium issue. ``n_sound`` counts medals with a registration."""
    registrations_df = db["registrations"].selectExpr(
        "numin", "numep", "numin AS sound"
    )
    podiums_df = (
        db["medals"]
        .filter(col("medal").isin(*model.MEDALS))
        .join(registrations_df, ["numin", "numep"], "left")
        .groupBy("numep")
        .agg(
            expr("count(*) AS n_medals"),
            expr("count(sound) AS n_sound"),
            expr("size(collect_set(sound)) AS n_holders"),
            expr(f"count(sound) FILTER (WHERE medal = '{model.GOLD}') AS n_gold"),
        )
    )
    issue_conditions = {
        "orphan_medal": "n_sound < n_medals",
        "double_medal": "n_holders < n_sound",
        "no_gold": "n_gold = 0",
        "incomplete": f"n_sound < least({len(model.MEDALS)}, n_registrations)",
    }
    podiums_df = podiums_df.join(count_registrations(db), "numep", "left").fillna(
        0, ["n_registrations"]
    )
    return _explode_matching_conditions(podiums_df, issue_conditions, "issue").select(
        "numep", "issue", "n_sound", "n_registrations"
    )


def assess_roster_change_impact(db: Tables, sheets: Tables) -> DataFrame:
    """Return currently eligible team registrations that incoming members would make too large."""
    incoming_df = normalise.memberships(sheets).valid.selectExpr(
        "numsp", "numeq", "false AS stored"
    )
    enlarged_teams_df = (
        incoming_df.union(db["memberships"].selectExpr("numsp", "numeq", "true"))
        .groupBy("numsp", "numeq")
        .agg(F.max("stored").alias("stored"))
        .groupBy("numeq")
        .agg(count_if("stored").alias("size_before"), count("*").alias("size_after"))
        .filter("size_after > size_before")
    )
    required_sizes_df = (
        db["sport_events"]
        .selectExpr("numep", f"{REQUIRED_SIZE} AS n_required")
        .dropna()
    )
    medal_counts_df = (
        db["medals"].groupBy("numin", "numep").agg(count("*").alias("n_medals"))
    )
    return (
        lookup_join_all(
            _select_entries(db, "numeq"),
            [(enlarged_teams_df, "numeq"), (required_sizes_df, "numep")],
            "inner",
        )
        .filter("size_before = n_required")
        .join(medal_counts_df, ["numin", "numep"], "left")
        .select("numin", "numep", "numeq", "size_before", "size_after", "n_medals")
        .fillna(0, ["n_medals"])
    )


def _select_entries(db: Tables, participant_column: str) -> DataFrame:
    return (
        db["registrations"]
        .select("numin", "numep", participant_column)
        .dropna(subset=[participant_column])
    )


def _has_columns(table_name: str, columns: tuple[str, ...]) -> bool:
    return set(columns) <= {column.lower() for column in LAYOUT[table_name].columns}


def _find_rule_violations(enriched_df: DataFrame, kind: str) -> DataFrame:
    conditions = {rule.name: rule.broken for rule in RULES if rule.kind == kind}
    return _explode_matching_conditions(enriched_df, conditions, "rule")


def _explode_matching_conditions(
    df: DataFrame, conditions: dict[str, str], output_column: str
) -> DataFrame:
    """Emit each row once per matching SQL condition, with its name in ``output_column``."""
    names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return (
        df.filter(" OR ".join(f"({condition})" for condition in conditions.values()))
        .selectExpr("*", f"explode(array({names_sql})) AS {output_column}")
        .filter(f"{output_column} IS NOT NULL")
    )
