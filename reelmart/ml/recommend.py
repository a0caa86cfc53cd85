"""Recommend actors to directors based on communities in the co-star graph.

The model assumes that a director picks a community in proportion to past collaborations, then an
actor within it by popularity. A community's best `k` new actors are therefore always in its top
`k + n`, where `n` is the number of its actors the director has already worked with. The exact top
`k` thus needs about as many candidates as there are known pairs, and no director-actor cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    some,
    when,
)

from reelmart.functions.text import split_distinct_names
from reelmart.graph.communities import propagate_labels
from reelmart.graph.costars import CostarGraph
from reelmart.ml.evaluation import EvaluationResult, is_held_out
from reelmart.operators.joins import lookup_join
from reelmart.operators.key_set import KeySet
from reelmart.operators.numbering import number_rows
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.classes import UNKNOWN
from reelmart.sources.scratch import checkpoint, spill

PAIR_COLUMNS = ["director_name", "actor_name"]
# Fallback group of all actors, for directors with too few candidates. Community IDs start at 1.
GLOBAL_GROUP_ID = 0


def recommend_actors(movies: DataFrame, k: int = 5) -> EvaluationResult:
    """Return recommendations from the training movies and their hit rate on the held-out set."""
    movies = checkpoint(movies)
    train = movies.filter(~is_held_out())
    held_out = movies.filter(is_held_out())
    actor_ranks = _rank_actors_in_groups(train)
    group_stats = spill(_summarize_groups(actor_ranks))
    affinities = _compute_affinities(
        _extract_credits(movies),
        actor_ranks.filter(col("circle") != GLOBAL_GROUP_ID),
        group_stats,
        k,
    )
    directors = spill(_summarize_directors(affinities))
    fallback_directors = spill(
        directors.filter(col("free") < k).select("director_name")
    )
    fallback_affinities = _compute_affinities(
        KeySet(fallback_directors).matching(_extract_credits(train), ["director_name"]),
        actor_ranks.filter(col("circle") == GLOBAL_GROUP_ID),
        group_stats,
        k,
    )
    recommendations = checkpoint(
        _select_top_recommendations(
            affinities.unionByName(fallback_affinities), actor_ranks, k
        )
    )
    hit_rate = _compute_hit_rate(recommendations, directors, _extract_credits(held_out))
    return EvaluationResult(recommendations, {"hit_rate": hit_rate})


def _extract_credits(movies: DataFrame) -> DataFrame:
    """Return one row per movie, director and actor, with `later` flagging held-out movies."""
    return movies.select(
        is_held_out().alias("later"),
        explode(split_distinct_names("director_raw", without=UNKNOWN)).alias(
            "director_name"
        ),
        split_distinct_names("actors_raw", without=UNKNOWN).alias("cast"),
    ).select("later", "director_name", explode("cast").alias("actor_name"))


def _rank_actors_in_groups(movies: DataFrame) -> DataFrame:
    """Rank actors (`seat`) by popularity in their community and in the global group (`circle`)."""
    graph = CostarGraph(movies)
    communities = propagate_labels(graph.links())
    members = graph.actors.join(communities, "vertex").select(
        "actor_name",
        col("movies").alias("popularity"),
        explode(array("label", lit(GLOBAL_GROUP_ID))).alias("circle"),
    )
    return spill(
        number_rows(members, ["circle", desc("popularity"), "actor_name"], "seat")
    )


def _summarize_groups(actor_ranks: DataFrame) -> DataFrame:
    return actor_ranks.groupBy("circle").agg(
        F.min("seat").alias("first_seat"),
        F.max("seat").alias("last_seat"),
        F.sum("popularity").alias("circle_popularity"),
    )


def _compute_affinities(
    credits: DataFrame, actor_ranks: DataFrame, group_stats: DataFrame, k: int
) -> DataFrame:
    """Compute `affinity` and the ranks of the top `k` new actors (`free`) per director and group.

    Held-out credits only determine whether a recommendation from the group `could_hit`. Row size
    depends on a director's distinct actors in one group, not on the number of movies.
    """
    train_ranks_sql, held_out_ranks_sql = (
        f"collect_set(if({condition}, seat, NULL))"
        for condition in ("NOT later", "later")
    )
    collaborations = (
        lookup_join(credits, actor_ranks, ["actor_name"])
        .groupBy("director_name", "circle")
        .agg(
            expr("count_if(NOT later) AS affinity"),
            expr(f"{train_ranks_sql} AS known"),
            expr(
                f"size(array_except({held_out_ranks_sql}, {train_ranks_sql})) > 0 AS could_hit"
            ),
        )
    )
    top_ranks_sql = (
        f"sequence(first_seat, least(first_seat + size(known) + {k} - 1, last_seat))"
    )
    candidate_ranks = expr(f"slice(array_except({top_ranks_sql}, known), 1, {k})")
    affinities = lookup_join(
        checkpoint(collaborations), group_stats, ["circle"]
    ).withColumn("free", candidate_ranks)
    return checkpoint(affinities.drop("known", "first_seat", "last_seat"))


def _summarize_directors(affinities: DataFrame) -> DataFrame:
    """Return the candidate count (`free`) and `could_hit` for each director in the training set."""
    directors = affinities.groupBy("director_name").agg(
        expr("sum(if(affinity > 0, size(free), NULL)) AS free"),
        some("could_hit").alias("could_hit"),
    )
    return directors.filter(isnotnull("free"))


def _select_top_recommendations(
    affinities: DataFrame, actor_ranks: DataFrame, k: int
) -> DataFrame:
    """Return each director's top `k` new actors. Fallback candidates score below all others."""
    candidates = affinities.filter("affinity > 0").withColumn("seat", explode("free"))
    candidates = candidates.select(
        "director_name", "affinity", "circle_popularity", "seat"
    )
    share = col("popularity") / col("circle_popularity")
    score = when(col("circle") == GLOBAL_GROUP_ID, share - 1).otherwise(
        col("affinity") * share
    )
    scored = lookup_join(candidates, actor_ranks, ["seat"]).select(
        *PAIR_COLUMNS, score.alias("score")
    )
    order = [desc("score"), "actor_name"]
    # The fallback can duplicate an actor, so keep 2 * k rows to get k distinct actors.
    top_candidates = top_k_per_group(scored, ["director_name"], order, 2 * k)
    deduplicated = top_candidates.groupBy(*PAIR_COLUMNS).agg(
        F.max("score").alias("score")
    )
    top_k = top_k_per_group(deduplicated, ["director_name"], order, k)
    return top_k.select("director_name", "position", "actor_name")


def _compute_hit_rate(
    recommendations: DataFrame, directors: DataFrame, held_out_credits: DataFrame
) -> float | None:
    """Return the hit rate among directors with a new, rankable actor in their held-out credits."""
    eligible_count = directors.filter("could_hit").count()
    directors_with_hit = (
        recommendations.join(
            held_out_credits.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS
        )
        .select("director_name")
        .distinct()
    )
    return directors_with_hit.count() / eligible_count if eligible_count else None
