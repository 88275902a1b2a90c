from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest

from palmares.jobs.people import athlete_strength, resolve_athlete_identities
from palmares.operators.components import connected_components
from palmares.operators.frames import small_frame
from palmares.operators.similarity import find_one_edit_pairs
from palmares.plans import identities, strength
from palmares.sources.tables import open_tables
from tests.support import collect_row_counts, write_tables


def build_clusters(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_chain_star_and_ring_graphs(spark):
    ids = Random(5).sample(range(-(10**15), 10**15), 2500)
    chain = ids[:1500]
    star = ids[1500:2497]
    ring = ids[2497:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(ring, 2),
    ]
    labels = connected_components(small_frame(spark, edges * 2, "a bigint, b bigint"))
    assert build_clusters(labels.collect()) == {
        frozenset(chain),
        frozenset(star),
        frozenset(ring),
    }


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


@pytest.mark.usefixtures("as_on_a_cluster")
def test_one_edit_pairs_match_brute_force_comparison(spark):
    short_texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("aé𠮷", repeat=size)
    ]
    long_text = "ab" * 1000
    texts = [
        *short_texts,
        long_text,
        long_text + "x",
        long_text[1:],
        long_text[:-1] + "é",
        long_text[:999] + "ba" + long_text[999:],
    ]
    rows = [(text_id, text, 1) for text_id, text in enumerate(texts)] + [(-1, "aa", 2)]
    df = small_frame(spark, rows, "id bigint, name string, block int")
    expected = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(x, y)
    ]
    assert (
        sorted(
            collect_row_counts(
                find_one_edit_pairs(df, "id", "name", ["block"])
            ).elements()
        )
        == expected
    )


def test_one_edit_pairs_do_not_truncate_long_strings(spark):
    long_text = "é" * 100_000
    rows = [(1, long_text, 1), (2, long_text + "é", 1), (3, long_text + "ab", 1)]
    df = small_frame(spark, rows, "id bigint, name string, block int")
    assert find_one_edit_pairs(df, "id", "name", ["block"]).collect() == [(1, 2)]


# Synthetic data. Each case pairs a stored athlete with an incoming row that has a different ID.
SAME_PERSON_CASES = {
    "same_details": (
        "Marchal,Élodie,Eloria,1990-03-04",
        " MARCHAL-Petit,elodie,Eloria,1990-03-04",
    ),
    "misspelt_surname": (
        "Lindqvist,Arne,Norra,1991-05-06",
        "Lindkwist,Arne,Norra,1991-05-06",
    ),
    "new_country": (
        "Okafor,Chidi,Eloria,1992-07-08",
        "de Okafor,Chidi,Norra,1992-07-08",
    ),
    "no_birth_day": ("Tanaka,Yumi,Norra,1993-09-10", "Tanaka,Yumi,Norra,unknown"),
    "near_birth_day": (
        "Novak,Petra,Eloria,1994-12-28",
        "Novak,Petra,Eloria,1995-01-07",
    ),
    "swapped_birth_day": ("Silva,Rui,Norra,1995-02-11", "Silva,Rui,Norra,1995-11-02"),
    "other_birth_year": (
        "Haddad,Samir,Norra,2096-04-13",
        "Haddad,Samir,Norra,1996-04-13",
    ),
    "initial_only": ("Keller,Urs,Eloria,1997-06-15", "Keller,U.,Eloria,1997-06-15"),
    "new_surname": (
        "Moreau,Agathe,Eloria,1998-08-17",
        "Fontaine,Agathe,Eloria,1998-08-17",
    ),
}
DISTINCT_PEOPLE_CASES = {
    "twins": ("Berger,Maria,Eloria,1999-10-19", "Berger,Marta,Eloria,1999-10-19"),
    "either twin": ("Berger,Mona,Eloria,1999-10-19", "Berger,M.,Eloria,1999-10-19"),
    "hyphens": ("Roy,Jean-Pierre,Eloria,1981-02-03", "Roy,Jean-Paul,Eloria,1981-02-03"),
    "two names": (
        "Petit,Marie Claire,Norra,1982-03-04",
        "Petit,Marie Anne,Norra,1982-03-04",
    ),
    "syllables": ("Park,Ji-ho,Norra,1983-04-05", "Park,Ji-su,Norra,1983-04-05"),
    "namesakes": ("Costa,Luca,Eloria,1980-01-21", "Costa,Luca,Eloria,2001-06-02"),
    "strangers": ("Jansen,Femke,Norra,2000-12-23", "Virtanen,Femke,Norra,2000-12-23"),
    "a common name": ("Martin,Jean,Eloria,2000-01-01", "Martin,Jean,Norra,2000-01-01"),
}


@pytest.mark.parametrize("in_a_crowd", [False, True])
def test_identity_resolution_matches_variants_and_separates_distinct_people(
    spark, tmp_path, in_a_crowd
):
    rng = Random(6)

    def random_word() -> str:
        return "".join(rng.choices("bcdfglmnprstaeiou", k=9))

    start_date = date(1970, 1, 1)
    population = [
        (random_word(), random_word(), random_word(), start_date + timedelta(n))
        for n in range(8000)
    ]
    population += [
        ("Martin", random_word(), random_word(), date(2000, 1, 1)) for _ in range(300)
    ]
    population += [
        (random_word(), "Jean", random_word(), start_date + timedelta(n))
        for n in range(300)
    ]
    population *= in_a_crowd
    stored = [
        (1000 + n, *person[:3], "feminin", person[3])
        for n, person in enumerate(population)
    ]
    incoming, memberships = [], []
    cases = {**SAME_PERSON_CASES, **DISTINCT_PEOPLE_CASES}
    for athlete_id, (case, (old, new)) in enumerate(cases.items()):
        *fields, birth_date = old.split(",")
        stored.append((athlete_id, *fields, "feminin", date.fromisoformat(birth_date)))
        *fields, birth_date = new.split(",")
        team = str(athlete_id) if case in ("new_surname", "twins") else None
        incoming.append(
            (case, 2, None, str(100 + athlete_id), *fields, "feminin", birth_date, team)
        )
        memberships.append((athlete_id, athlete_id))
    incoming.append(
        ("no id", 2, None, "?", "Silva", "Rui", "Norra", None, "1995-11-02", None)
    )
    incoming += [("blank", row_no, *[None] * 8) for row_no in (2, 3)]
    tables = {
        "athletes": stored,
        "sheet_athletes": incoming,
        "memberships": memberships,
    }

    records = resolve_athlete_identities(
        spark, write_tables(tmp_path, tables)
    ).collect()

    assert len(records) == len(stored) + len(incoming)
    assert all(row.person_id == row.numsp for row in records if row.origin == "stored")
    results = {row.src: (row.person_id, row.n_ids, row.matched_by) for row in records}
    for athlete_id, case in enumerate(cases):
        if case in DISTINCT_PEOPLE_CASES:
            assert results[case] == (100 + athlete_id, 1, None), case
        elif case != "swapped_birth_day":
            assert results[case] == (athlete_id, 2, case)
    # The row without an ID duplicates the incoming Silva, so it transitively matches the stored one.
    expected_silva = (list(cases).index("swapped_birth_day"), 2, "same_details")
    assert results["no id"] == results["swapped_birth_day"] == expected_silva
    assert len({row.person_id for row in records if row.src == "blank"}) == 2


def test_ambiguous_records_do_not_transitively_merge_twins(spark, tmp_path):
    # Synthetic records that share a birth date, each with its expected person ID and status.
    cases = [
        ("Roy,Jean-Pierre,Eloria,masculin", 0, "single"),
        ("Roy,Jean,Eloria,masculin", 1, "doubtful"),
        ("Roy,Jean-Paul,Eloria,masculin", 2, "single"),
        ("Park,Ji-ho,Eloria,feminin", 3, "matched"),
        ("Park,Ji,Eloria,feminin", 3, "matched"),
        ("Park,Ji,Norra,feminin", 5, "matched"),
        ("Park,Ji-su,Norra,feminin", 5, "matched"),
        ("Petit,Claude,Norra,feminin", 7, "single"),
        ("Petit,Claude,Norra,?", 8, "doubtful"),
        ("Petit,Claude,Norra,masculin", 9, "single"),
    ]
    stored = [
        (n, *case[0].split(","), date(1990, 5, 6)) for n, case in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, {"athletes": stored, "sheet_athletes": [], "memberships": []}
    )
    records = resolve_athlete_identities(spark, data_dir).orderBy("numsp").collect()
    assert [(row.person_id, row.status) for row in records] == [
        case[1:] for case in cases
    ]
    assert all((row.rarity is None) == (row.status == "single") for row in records)


def test_no_match_keys_for_people_sharing_only_name_or_birth_date(
    spark, tmp_path, monkeypatch
):
    # Synthetic people: each shares a full name with some, and a first name and birth date with others.
    population = [
        (surname, "Lea", "Eloria", "feminin", date(1970 + n, 3, 1 + n))
        for surname, n in product(
            ["Marchal", "Okafor", "Tanaka", "Lindqvist"], range(25)
        )
    ]
    population += [("Novak", "Eva", "Norra", "feminin", date(1994, 12, 30))]
    population += [("Novak", "Eva", "Norra", "feminin", date(1995, 1, 2))]
    stored = [(n, *person) for n, person in enumerate(population)]
    data_dir = write_tables(
        tmp_path, {"athletes": stored, "sheet_athletes": [], "memberships": []}
    )
    ids_with_keys = set()

    def spy_shared_keys(keys, shared_keys=identities._shared_keys):
        ids_with_keys.update(row.holder for row in keys.collect())
        return shared_keys(keys)

    monkeypatch.setattr(identities, "_shared_keys", spy_shared_keys)
    matched = resolve_athlete_identities(spark, data_dir).filter("status != 'single'")
    assert {row.numsp for row in matched.collect()} == ids_with_keys == {100, 101}


def test_strength_iteration_does_not_shuffle_by_athlete(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(strength, "checkpoint", lambda df: df.explain() or df)
    athlete_strength(spark, odd_dir, iterations=2)
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "- Exchange " in line
    ]
    assert shuffles and not any("numsp" in line for line in shuffles)


def test_athlete_strength_does_not_modify_caller_session_config(
    spark, odd_dir, monkeypatch
):
    original_conf = spark.conf.getAll
    observed_confs = []
    monkeypatch.setattr(
        strength,
        "checkpoint",
        lambda df: observed_confs.append(spark.conf.getAll) or df,
    )
    assert athlete_strength(spark, odd_dir, iterations=1).sparkSession is spark
    assert observed_confs == [original_conf]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_each_record_and_athlete_id_resolves_to_one_person(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = resolve_athlete_identities(spark, data_dir).collect()
    inputs = open_tables(spark, data_dir)
    assert len(records) == inputs["athletes"].count() + inputs["sheet_athletes"].count()
    id_pairs = {(row.numsp, row.person_id) for row in records if row.numsp is not None}
    assert len(id_pairs) == len(dict(id_pairs))
    assert all(min(ids) == dict(id_pairs)[min(ids)] for ids in build_clusters(id_pairs))
