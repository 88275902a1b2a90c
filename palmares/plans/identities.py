"""Entity resolution for stored and incoming athlete records.

Records with the same id are the same person, as in the database. Different ids are linked by
*match keys*, each of which tolerates one kind of change, so no pairwise comparison is needed. Every
key includes the full first name and the category, since nothing else distinguishes twins.

Records that fully agree on a high-confidence (``is_firm``) key are always linked. Weaker evidence
only yields candidates: any other key, or a less specific record, such as Jean versus Jean-Pierre.
A person is linked to their best candidate if it is unique. Each person selects at most one, which
must be at least as specific, so Jean-Pierre is never linked transitively via Jean to Jean-Paul.

A match therefore depends only on the records that share a key, not on the size of the dataset.

A record has dozens of match keys and shares very few. A few *blocking keys* per record are compared
first, and a match key is generated only for the ids (``holder``) that might share it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    shiftrightunsigned,
    trim,
    when,
    xxhash64,
)

from palmares.functions.text import fold_accents, normalize_spaces
from palmares.model import ATHLETE_CATEGORIES, ATHLETE_SHEET, POSITION, Tables
from palmares.operators.components import connected_components
from palmares.operators.constraints import parse_rows
from palmares.operators.frames import union_all, repartition_small_scan
from palmares.operators.joins import (
    lookup_join,
    lookup_join_all,
    selective_lookup_join,
    apply_bloom_filter,
)
from palmares.sources.scratch import stage, stage_result

_DESCRIPTION = ("numsp", "nomsp", "prenomsp", "pays", "categoriesp", "datenaissp")
_TRAITS = ("surname", "first_name", "country", "born")
# Surrogates for missing ids start here, above any id that a sheet can contain.
_FIRST_STAND_IN = 2**62
# Surname particles, which are recorded inconsistently.
_PARTICLES = "al ben bin d da das de del della den der des di dos du el ibn l la le o van von".split()


@dataclass(frozen=True)
class MatchKey:
    """A rule for matching two records with the same first name and category.

    ``same`` lists the SQL expressions that must be equal; no key is generated if any is null.
    ``says_more`` is a predicate for records with information that the key omits, and ``doubtful``
    for records whose match on this key should be reported but not linked.
    """

    name: str
    same: tuple[str, ...]
    is_firm: bool = False
    first_name: str = "first_name"
    says_more: str = "false"
    doubtful: str = "false"


_SAME_DETAILS = MatchKey("same_details", ("surname", "country", "born"), is_firm=True)
_MISSPELT_SURNAME = MatchKey(
    "misspelt_surname", ("gapped", "country", "born"), is_firm=True
)
_NEW_SURNAME = MatchKey("new_surname", ("born", "numeq"), is_firm=True)
_OTHER_CHANGES = (
    # January 1 is a common placeholder for an unknown date, leaving little but the name to match.
    MatchKey("new_country", ("surname", "born"), doubtful="dayofyear(born) = 1"),
    MatchKey("no_birth_day", ("surname", "country"), says_more="born IS NOT NULL"),
    # Two sets of 32-day buckets, offset by half: dates within 16 days share at least one bucket.
    *(
        MatchKey(
            "near_birth_day",
            ("surname", "country", f"floor((unix_date(born) + {offset}) / 32)"),
        )
        for offset in (0, 16)
    ),
    MatchKey(
        "swapped_birth_day",
        (
            "surname",
            "country",
            "year(born)",
            "sort_array(array(day(born), month(born)))",
        ),
    ),
    MatchKey(
        "other_birth_year",
        ("surname", "country", "month(born)", "day(born)"),
        doubtful="dayofyear(born) = 1",
    ),
    MatchKey(
        "initial_only",
        ("surname", "country", "born"),
        first_name="left(first_name, 1)",
        says_more="length(first_name) > 1",
    ),
)
# Ordered from the strongest evidence to the weakest.
MATCH_KEYS = (_SAME_DETAILS, _MISSPELT_SURNAME, *_OTHER_CHANGES, _NEW_SURNAME)
_KEY_NAMES = list(dict.fromkeys(key.name for key in MATCH_KEYS))


@dataclass(frozen=True)
class BlockingKey:
    """A single-hash prefilter. Records that share one of ``keys`` share a blocking key for it.

    If a match key only applies to incomplete records, ``sought_by`` is the SQL predicate for them.
    """

    keys: tuple[str, ...]
    same: tuple[str, ...]
    sought_by: str | None = None


_NAMESAKE = ("first_name", "surname", "country")
_CLUES = (
    BlockingKey(("same_details", "new_country"), ("first_name", "surname", "born")),
    # A masked surname keeps at least four letters, so three precede the gap or two follow it.
    *(
        BlockingKey(("misspelt_surname",), ("first_name", affix, "country", "born"))
        for affix in ("left(surname, 3)", "right(surname, 2)")
    ),
    *(
        BlockingKey(("near_birth_day", "swapped_birth_day"), (*_NAMESAKE, year))
        for year in ("year(born)", "IF(month(born) = 1, year(born) - 1, NULL)")
    ),
    BlockingKey(("other_birth_year",), (*_NAMESAKE, "month(born)", "day(born)")),
    BlockingKey(("new_surname",), ("first_name", "born", "numeq")),
    BlockingKey(("no_birth_day",), _NAMESAKE, sought_by="born IS NULL"),
    BlockingKey(
        ("initial_only",),
        ("left(first_name, 1)", "surname", "country", "born"),
        sought_by="length(first_name) = 1",
    ),
)


def resolve_identities(db: Tables, sheets: Tables) -> DataFrame:
    """Assign a ``person_id`` to every stored athlete and every row of the athlete sheet.

    ``person_id`` is the person's smallest id, or a surrogate above 2**62 if none of their records
    has a parseable id. ``n_ids`` counts the person's ids. ``status`` is ``matched`` if the record's
    id is linked to another, with the strongest linking key in ``matched_by``; ``doubtful`` if it
    has candidates but none could be selected; and ``single`` otherwise.

    For matched and doubtful records, ``rarity`` measures in bits how unusual the names, country
    and birth date are among all records. It is for manual review and does not affect matching.
    """
    records = stage(_records(db, sheets))
    matches = stage_result(
        records.sparkSession, lambda: _match_records(records, db["memberships"])
    )
    return selective_lookup_join(records, matches, "holder").selectExpr(
        "origin",
        *POSITION,
        *_DESCRIPTION,
        "coalesce(person_id, holder) AS person_id",
        "coalesce(n_ids, IF(numsp IS NULL, 0, 1)) AS n_ids",
        "coalesce(status, 'single') AS status",
        "matched_by",
        "rarity",
    )


def _match_records(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per ``holder`` whose status is ``matched`` or ``doubtful``."""
    spark = records.sparkSession
    candidates = stage_result(spark, lambda: _find_candidates(records, memberships))
    profiles = stage_result(spark, lambda: _build_profiles(records, candidates))
    keys = stage_result(
        spark, lambda: _shared_keys(_build_all_match_keys(profiles, memberships))
    )
    confident_links = stage(_find_confident_links(keys))
    proposals = stage(_propose_links(keys, connected_components(confident_links)))
    links = confident_links.unionByName(proposals.filter("is_chosen").drop("is_chosen"))

    labels = connected_components(links).withColumnRenamed("node", "holder")
    people = labels.groupBy("component").agg(
        F.min("holder").alias("person_id"),
        count_if(col("holder") < _FIRST_STAND_IN).alias("n_ids"),
    )
    match_status = stage(
        links.selectExpr("explode(array(a, b)) AS holder", "key_no")
        .union(proposals.selectExpr("a", "NULL"))
        .groupBy("holder")
        .agg(get(lit(_KEY_NAMES), F.min("key_no")).alias("matched_by"))
        .selectExpr("*", "nvl2(matched_by, 'matched', 'doubtful') AS status")
    )
    person_ids = lookup_join(labels, people, "component", "inner")
    rarity = _score_rarity(
        apply_bloom_filter(profiles, match_status.select("holder")), records
    )
    return match_status.join(person_ids, "holder", "left").join(rarity, "holder")


def _records(db: Tables, sheets: Tables) -> DataFrame:
    """Union and normalize all records. ``holder`` is the id, or a surrogate if it is missing."""
    stored = repartition_small_scan(db["athletes"], "numsp").selectExpr(
        "'stored' AS origin", *_DESCRIPTION
    )
    sheet = repartition_small_scan(sheets[ATHLETE_SHEET.name], *POSITION)
    incoming = parse_rows(sheet, ATHLETE_SHEET.cells).selectExpr(
        "'delivered' AS origin", *POSITION, *_DESCRIPTION, "numeq"
    )
    surrogate_id = shiftrightunsigned(xxhash64(*POSITION), 2) + _FIRST_STAND_IN
    category = lower(trim("categoriesp"))
    without_particles = F.filter("surname", lambda token: ~token.isin(_PARTICLES))
    return (
        union_all([incoming, stored])
        .withColumns(
            {
                "holder": coalesce("numsp", surrogate_id),
                "surname": _tokenize_name("nomsp"),
                "first_name": _tokenize_name("prenomsp"),
                "country": fold_accents(normalize_spaces("pays")),
                "category": when(category.isin(*ATHLETE_CATEGORIES), category),
                "born": col("datenaissp"),
            }
        )
        .withColumn("surname", coalesce(nullif(without_particles, array()), "surname"))
    )


def _tokenize_name(column: str) -> Column:
    """Split a name into tokens, normalizing case and removing accents and punctuation."""
    return regexp_extract_all(fold_accents(column), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _find_candidates(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find ids that share a blocking key. ``may_share`` is a bitmask of possible match keys."""
    without_category = records.selectExpr(
        "holder", "origin", "numeq", *POSITION, *_TRAITS, "string(NULL) AS category"
    )
    names = stage(
        _expand_profile_variants(without_category).drop("category", "abridged")
    )
    members = _join_stored_teams(
        names.select("holder", "origin", "first_name", "born"), memberships
    )
    names = union_all([names, stage(members)])

    symmetric_keys = _explode_blocking_keys(
        names, *(key for key in _CLUES if not key.sought_by)
    )
    symmetric_keys = symmetric_keys.groupBy("clue").agg(
        F.expr("min(holder) != max(holder) AS is_shared")
    )
    probe_keys = (
        _explode_blocking_keys(names.filter(key.sought_by), key)
        for key in _CLUES
        if key.sought_by
    )
    probe_keys = union_all(probe_keys).select("clue").distinct()
    candidate_keys = stage(
        symmetric_keys.filter("is_shared").select("clue").union(probe_keys)
    )
    candidates = selective_lookup_join(
        _explode_blocking_keys(names, *_CLUES), candidate_keys, "clue", "left_semi"
    )
    return candidates.groupBy("holder").agg(bit_or("leads_to").alias("may_share"))


def _explode_blocking_keys(names: DataFrame, *blocking_keys: BlockingKey) -> DataFrame:
    def build_stack_args(key: BlockingKey) -> str:
        bitmask = _key_bitmask(*key.keys)
        all_not_null = " AND ".join(f"({expr}) IS NOT NULL" for expr in key.same)
        return f"{bitmask}, IF({all_not_null}, xxhash64({bitmask}, {', '.join(key.same)}), NULL)"

    stack_expr = f"stack({len(blocking_keys)}, {', '.join(map(build_stack_args, blocking_keys))}) AS (leads_to, clue)"
    return names.selectExpr("holder", *POSITION, stack_expr).filter("clue IS NOT NULL")


def _key_bitmask(*key_names: str) -> int:
    return sum(1 << _KEY_NAMES.index(name) for name in key_names)


def _join_stored_teams(rows: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per stored record and team. Incoming records already include their team."""
    stored = rows.filter("origin = 'stored'").drop("numeq")
    return lookup_join(
        memberships.withColumnRenamed("numsp", "holder"), stored, "holder", "inner"
    )


def _build_profiles(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct attributes and teams of ``candidates`` in a block with another id.

    Records share a block if they agree on two of: birth date, first surname token and first
    given-name token. ``has_rival`` is true if they agree on first name and birth date.
    """
    block_exprs = ("get(surname, 0)", "get(first_name, 0)", "born")
    stack_args = ", ".join(
        f"{block_exprs[0] not in pair}, xxhash64({index}, {', '.join(pair)})"
        for index, pair in enumerate(combinations(block_exprs, 2))
    )
    stack_expr = f"stack(3, {stack_args}) AS (has_rival, block)"
    profile_cols = ["holder", "origin", "numeq", "category", *_TRAITS, "may_share"]
    profiles = stage(
        selective_lookup_join(records, candidates, "holder", "inner")
        .select(*profile_cols)
        .distinct()
    )
    blocks = profiles.selectExpr("*", stack_expr)
    block_members = apply_bloom_filter(
        records.selectExpr("holder", stack_expr), blocks.select("block")
    )
    block_stats = block_members.groupBy("block").agg(
        F.expr("min(holder) != max(holder) AS shared")
    )
    return (
        lookup_join(blocks, stage(block_stats.filter("shared")), "block", "left_semi")
        .groupBy(*profile_cols)
        .agg(F.max("has_rival").alias("has_rival"))
    )


def _expand_profile_variants(profiles: DataFrame) -> DataFrame:
    """Return each profile plus its ``abridged`` variants, with shortened names or no category."""

    def build_variants_expr(column: str) -> str:
        shortened = f"slice({column}, 1, 1), slice({column}, 1, greatest(size({column}) - 1, 1))"
        return f"explode_outer(array_distinct(array({column}, {shortened}))) AS {column}_form"

    name_cols = ("surname", "first_name")
    is_original = " AND ".join(
        f"{column}_form <=> {column}" for column in (*name_cols, "category")
    )
    return (
        profiles.selectExpr("*", build_variants_expr("surname"))
        .selectExpr("*", build_variants_expr("first_name"))
        .selectExpr(
            "*", "explode(array_distinct(array(category, NULL))) AS category_form"
        )
        .selectExpr(
            *(
                column
                for column in profiles.columns
                if column not in (*name_cols, "category")
            ),
            *(
                f"nullif(array_join({column}_form, ''), '') AS {column}"
                for column in name_cols
            ),
            "coalesce(category_form, '') AS category",
            f"NOT ({is_original}) AS abridged",
        )
    )


def _build_all_match_keys(profiles: DataFrame, memberships: DataFrame) -> DataFrame:
    def filter_candidates(key: MatchKey) -> DataFrame:
        return profiles.filter(
            f"has_rival AND (may_share & {_key_bitmask(key.name)}) != 0"
        )

    renamed = filter_candidates(_NEW_SURNAME)
    with_teams = _join_stored_teams(
        renamed, apply_bloom_filter(memberships, renamed.selectExpr("holder AS numsp"))
    )
    # Mask up to two adjacent letters at each position of the surname, keeping at least four.
    masked_surnames = (
        _expand_profile_variants(filter_candidates(_MISSPELT_SURNAME))
        .selectExpr("*", "explode(array(0, 1, 2)) AS gap")
        .filter("length(surname) - gap >= 4")
        .selectExpr("*", "explode(sequence(1, length(surname) - gap + 1)) AS start")
        .selectExpr("*", "overlay(surname, '*', start, gap) AS gapped")
    )
    return stage(
        _build_match_keys(
            _expand_profile_variants(profiles), _SAME_DETAILS, *_OTHER_CHANGES
        )
        .union(_build_match_keys(masked_surnames, _MISSPELT_SURNAME))
        .union(
            _build_match_keys(
                _expand_profile_variants(renamed.unionByName(with_teams)), _NEW_SURNAME
            )
        )
    )


def _build_match_keys(variants: DataFrame, *match_keys: MatchKey) -> DataFrame:
    """Return one row per variant and ``key``. ``is_whole`` means the key drops no information."""

    def build_stack_args(key: MatchKey) -> str:
        exprs = (key.first_name, "category", *key.same)
        all_not_null = " AND ".join(f"({expr}) IS NOT NULL" for expr in exprs)
        return (
            f"{_KEY_NAMES.index(key.name)}, {key.is_firm},"
            f" IF({all_not_null}, xxhash64({MATCH_KEYS.index(key)}, {', '.join(exprs)}), NULL),"
            f" NOT (abridged OR {key.says_more}), {key.doubtful}"
        )

    stack_expr = (
        f"stack({len(match_keys)}, {', '.join(map(build_stack_args, match_keys))})"
    )
    aliased_expr = f"{stack_expr} AS (key_no, is_firm, key, is_whole, is_doubtful)"
    keys = variants.selectExpr("holder", "may_share", aliased_expr)
    return keys.filter("key IS NOT NULL AND bit_get(may_share, key_no) = 1").drop(
        "may_share"
    )


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Keep keys shared by multiple ids and add ``first``, the smallest id with ``is_whole`` set."""
    key_stats = keys.groupBy("key").agg(
        F.expr("min(IF(is_whole, holder, NULL)) AS first"),
        F.expr("min(holder) != max(holder) AS is_shared"),
    )
    return lookup_join(
        keys, key_stats.filter("is_shared AND first IS NOT NULL"), "key", "inner"
    )


def _find_confident_links(keys: DataFrame) -> DataFrame:
    linked = keys.filter("is_firm AND is_whole AND holder != first")
    return linked.selectExpr("holder AS a", "first AS b", "key_no")


def _propose_links(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """Propose links from id ``a`` to ``b``. ``is_chosen`` marks those the cluster of ``a`` selects.

    A cluster is a connected component of high-confidence links. It selects the candidates for its
    strongest key that has any, provided they all belong to a single other cluster.
    """
    cluster_keys = stage(
        lookup_join(keys, clusters.withColumnRenamed("node", "holder"), "holder")
        .groupBy("key", "key_no", coalesce("component", "holder").alias("own"))
        .agg(F.expr("max(struct(is_whole, is_doubtful, holder)) AS best"))
        .select("key", "key_no", "own", "best.*")
    )
    key_stats = cluster_keys.groupBy("key").agg(
        F.expr("count(*) AS n_groups"),
        F.expr("min(struct(own, holder)) AS low"),
        F.expr("max(struct(own, holder)) AS high"),
    )
    candidates = stage(
        lookup_join(
            cluster_keys.filter("is_whole"),
            key_stats.filter("n_groups > 1"),
            "key",
            "inner",
        ).selectExpr(
            "own",
            "holder AS a",
            "key_no",
            "is_doubtful",
            "IF(own = low.own, high, low) AS other",
            "n_groups > 2 AS is_crowded",
        )
    )
    unambiguous_expr = (
        "min(other.own) = max(other.own) AND NOT any(is_crowded) AS is_unanimous"
    )
    best_keys = (
        candidates.filter("NOT is_doubtful")
        .groupBy("own", "key_no")
        .agg(F.expr(unambiguous_expr))
        .groupBy("own")
        .agg(F.expr("min(struct(key_no, is_unanimous)) AS best"))
    )
    chosen_expr = "coalesce(NOT is_doubtful AND key_no = best.key_no AND best.is_unanimous, false)"
    return lookup_join(candidates, best_keys, "own").selectExpr(
        "a", "other.holder AS b", "key_no", f"{chosen_expr} AS is_chosen"
    )


def _score_rarity(profiles: DataFrame, records: DataFrame) -> DataFrame:
    record_count = records.count()
    frequencies = [
        (records.groupBy(name).count().toDF(name, f"n_{name}"), name)
        for name in _TRAITS
    ]
    rarity_expr = " + ".join(
        f"coalesce(log2({record_count} / n_{name}), 0)" for name in _TRAITS
    )
    with_frequencies = lookup_join_all(profiles, frequencies)
    return with_frequencies.groupBy("holder").agg(
        F.expr(f"round(max({rarity_expr}), 1) AS rarity")
    )
