"""Resolve the name variants of actors and directors into a single person dimension.

Spellings with the same words resolve to one person, ignoring case, accents, spacing and word
order; only the order of initials matters. A name with initials is merged into the most complete
name it abbreviates. If there are several candidates, the one with the most shared collaborators
is chosen. Otherwise it stays unmerged, since a false merge is harder to detect than a missed one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    isnotnull,
    lit,
    min_by,
    some,
    struct,
    when,
)

from reelmart.functions.names import (
    generate_abbreviations,
    is_initial,
    build_name_key,
    tokenize_name,
)
from reelmart.functions.text import split_distinct_names
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import number_rows
from reelmart.operators.ranking import top_k_per_group
from reelmart.operators.reshape import explode_lists
from reelmart.plans.classes import UNKNOWN
from reelmart.sources.scratch import checkpoint, spill

ROLE_COLUMNS = {"actor": "actors_raw", "director": "director_raw"}


def resolve_people(movies: DataFrame) -> DataFrame:
    """Return one row per `spelling`, with its resolved person and its movie count in each role.

    Surrogate keys run from 1 to N in order of `person_name`, the most frequent unabbreviated
    spelling. Join `spelling` to the name in either bridge table to report by person.
    """
    movies = checkpoint(movies.select(*ROLE_COLUMNS.values()))
    spellings = checkpoint(_aggregate_spellings(movies))
    expanded = lookup_join(
        spellings, spill(_resolve_abbreviations(spellings, movies)), ["short"], "left"
    )
    resolved = checkpoint(
        expanded.withColumn("person", coalesce("stands_for", "words"))
    )

    credit_count = col("acted") + col("directed")
    sort_key = struct(isnotnull("stands_for"), -credit_count, "spelling")
    people = resolved.groupBy("person").agg(
        F.min(sort_key)["spelling"].alias("person_name"),
        (F.sum("acted") > 0).alias("is_actor"),
        (F.sum("directed") > 0).alias("is_director"),
    )
    people = spill(number_rows(people, ["person_name"], "person_id"))
    return lookup_join(resolved, people, ["person"]).select(
        "person_id",
        "person_name",
        "is_actor",
        "is_director",
        "spelling",
        "acted",
        "directed",
    )


def _aggregate_spellings(movies: DataFrame) -> DataFrame:
    """Return each spelling with its credit counts, name key (`words`), normalized text if it has
    initials (`short`), and possible abbreviations (`shorter`).
    """
    credits = explode_lists(movies, [], ROLE_COLUMNS, "role", "spelling", once=True)
    credit_counts = credits.groupBy("spelling").agg(
        count_if(col("role") == "actor").alias("acted"),
        count_if(col("role") == "director").alias("directed"),
    )
    spellings = credit_counts.withColumn("parts", tokenize_name("spelling")).select(
        *credit_counts.columns,
        build_name_key("parts").alias("words"),
        when(exists("parts", is_initial), array_join("parts", " ")).alias("short"),
        generate_abbreviations("parts").alias("shorter"),
    )
    return spellings.filter(~col("words").isin("", UNKNOWN.lower()))


def _resolve_abbreviations(spellings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (short, stands_for) for observed abbreviations that resolve to a single full name."""
    abbreviated_names = spellings.filter("short IS NOT NULL").select(
        "spelling", "words", "short"
    )
    candidates = spellings.select(
        "spelling", "words", "short", explode("shorter").alias("offered")
    )
    generated_abbreviations = candidates.selectExpr("offered AS short").distinct()
    most_complete_names = candidates.filter("short IS NULL").unionByName(
        candidates.filter("short IS NOT NULL").join(
            generated_abbreviations, "short", "left_anti"
        )
    )
    all_names = spill(
        most_complete_names.selectExpr(
            "spelling", "words", "offered AS short", "false AS abbreviated"
        ).union(abbreviated_names.withColumn("abbreviated", lit(True)))
    )
    full_name = when(~col("abbreviated"), col("words"))
    expansions = all_names.groupBy("short").agg(
        some("abbreviated").alias("in_use"),
        F.min(full_name).alias("stands_for"),
        (F.min(full_name) != F.max(full_name)).alias("ambiguous"),
    )
    expansions = spill(expansions.filter("in_use"))
    ambiguous_names = lookup_join(
        all_names, expansions.filter("ambiguous"), ["short"], "left_semi"
    )
    unambiguous = expansions.filter("NOT ambiguous").select("short", "stands_for")
    return unambiguous.unionByName(
        _disambiguate_by_collaborators(spill(ambiguous_names), movies)
    )


def _disambiguate_by_collaborators(
    ambiguous_names: DataFrame, movies: DataFrame
) -> DataFrame:
    crew = split_distinct_names(concat_ws("|", *ROLE_COLUMNS.values()), without=UNKNOWN)
    credits = movies.select(crew.alias("crew")).withColumn(
        "spelling", explode_outer("crew")
    )
    collaborators = spill(
        lookup_join(credits, ambiguous_names, ["spelling"])
        .withColumn("coworker", explode(array_remove("crew", col("spelling"))))
        .select("short", "words", "abbreviated", "coworker")
        .distinct()
    )
    shared_collaborators = lookup_join(
        collaborators.filter("NOT abbreviated"),
        collaborators.filter("abbreviated"),
        ["short", "coworker"],
        "left_semi",
    )
    shared_counts = shared_collaborators.groupBy("short", "words").count()
    top_two = top_k_per_group(shared_counts, ["short"], [desc("count"), "words"], 2)
    best_matches = top_two.groupBy("short").agg(
        min_by("words", "position").alias("stands_for"),
        ((count("*") == 1) | (F.max("count") > F.min("count"))).alias("decided"),
    )
    return best_matches.filter("decided").drop("decided")
