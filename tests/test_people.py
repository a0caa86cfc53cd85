"""Tests for entity resolution of person names. All names in this file are fictional."""

import random
import unicodedata
from collections import defaultdict

from reelmart.matching import queries
from reelmart.matching.people import resolve_people
from reelmart.specs import build_spec_sql
from tests.support import create_df, collect_sorted, run_sql


def get_spellings_by_person(spark, movies):
    """Map each resolved person's canonical name to the set of their spellings."""
    resolved_df = resolve_people(
        create_df(spark, movies, "director_raw string, actors_raw string")
    )
    spellings = defaultdict(set)
    for name, spelling in collect_sorted(resolved_df, "person_name", "spelling"):
        spellings[name].add(spelling)
    return spellings


def test_merges_name_variants_and_keeps_distinct_people_separate(spark):
    zoe_variants = {
        "Zoë Ørn",
        "ZOE ORN",
        "Zoe\u0308\u00a0Ørn\t",
        "Ørn, Zoë",
        "Orn Zoe",
        "Z. Ørn",
        "Ørn, Z.",
    }
    movies = [
        ("Zoë Ørn", "|".join(sorted(zoe_variants))),
        ("Unknown", "unknown|.|ルヴェカ|ルウェカ|王 伟|Q. Alone"),
        ("Dir One", "Ann Lee|Mo Ray"),
        ("Dir Two", "Abe Lee|Mia Ray"),
        ("Dir Two", "A. Lee"),
        (None, "M. Ray"),
    ]
    distinct_names = [
        "ルヴェカ",
        "ルウェカ",
        "王 伟",
        "Q. Alone",
        "Dir One",
        "Dir Two",
        "Ann Lee",
    ]
    ambiguous_names = ["Mo Ray", "Mia Ray", "M. Ray"]
    assert get_spellings_by_person(spark, movies) == {
        "Zoë Ørn": zoe_variants,
        "Abe Lee": {"Abe Lee", "A. Lee"},
        **{name: {name} for name in distinct_names + ambiguous_names},
    }


def test_name_variants_resolve_to_correct_person(spark, as_if_large):
    rng = random.Random(6)
    # Each surname is shared by two people who have the same initial but appear in different casts.
    casts = [
        [f"{given_name} Sür{n}x{member}" for member in range(4)]
        for n in range(20)
        for given_name in ("Éva", "Emil")
    ]
    name_transforms = [
        str.upper,
        lambda name: unicodedata.normalize("NFD", name),
        lambda name: ", ".join(reversed(name.split())),
        lambda name: f"É. {name.split()[1]}" if name.startswith("É") else name,
    ]
    movies, expected = [], defaultdict(set)
    for cast in casts:
        movies += [(cast[0], "|".join(cast))] * 2
        for name in cast:
            spelling = rng.choice(name_transforms)(name)
            movies.append((None, "|".join(cast).replace(name, spelling)))
            expected[name] |= {name, spelling}
    assert get_spellings_by_person(spark, movies) == expected


def test_each_known_name_maps_to_one_person_with_consecutive_ids(spark, odd_dir):
    result_df = queries.resolve_people(spark, odd_dir)
    resolved_rows = collect_sorted(result_df, "spelling", "person_id", "person_name")
    names = {
        name
        for dimension in ("dim_actors", "dim_directors")
        for _, name in run_sql(build_spec_sql(dimension), odd_dir)[1]
        if name.strip().lower() != "unknown"
    }
    assert [row[0] for row in resolved_rows] == sorted(names)
    people = sorted({row[1:] for row in resolved_rows})
    assert people == list(enumerate(sorted(name for _, name in people), 1))


def test_initials_are_order_sensitive_and_match_full_given_names(spark):
    expected = {
        "A. B. Cole": {"A. B. Cole", "Cole A. B."},
        "B. A. Cole": {"B. A. Cole"},
        "Simon Lars Jade": {"Simon Lars Jade", "Simon L. Jade", "S. Jade"},
        "Tia M. Oak": {"Tia M. Oak", "T. Oak"},
        "A. Lee": {"A. Lee", "Lee A."},
        "JO STRAUSS": {"JO STRAUSS", "Jo Strauß"},
    }
    movies = [
        (None, spelling) for spellings in expected.values() for spelling in spellings
    ]
    assert get_spellings_by_person(spark, movies) == expected
