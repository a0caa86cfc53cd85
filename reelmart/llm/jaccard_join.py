"""Exact n-gram Jaccard self-join using parity sketches, with deduplication by connected component.

1. A single pass computes each text's shingle-set digest and a blocking key per sketch block.
   Identical sets collapse into one vertex, so exact duplicates need no comparison.
2. Sets with the same block in a size band share a bucket. A matching pair shares more buckets than
   required, so each set is pruned from its largest ones, caused by boilerplate and empty blocks.
3. Buckets with the same minimum vertex merge into a neighbourhood, so two sets that share thousands
   of blocks are still compared only once or twice. Large neighbourhoods are split into tiles.
4. Each set in a dense group of near-duplicates is compared with the group's consensus text. Sets
   close enough to it form the core: they are guaranteed to match and skip pairwise comparison.
5. Each task filters the candidates in a pair of tiles by their folded sketches' Hamming distance.
6. Only the remaining candidates are joined to their texts and verified. Each task emits a spanning
   forest and link counts rather than the matching pairs.

Shingles are compared by their 64-bit hashes. A core is processed in linear time. Each non-core set
in a dense group is compared with the whole group; that work is distributed evenly across tasks.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelmart.llm import arrays
from reelmart.llm.parity_sketch import (
    NUM_BANDS,
    SimilarityConfig,
    compute_blocking_keys,
    build_foldable_sketches,
    build_shingle_sets,
)
from reelmart.llm.tasks import apply_text_udf
from reelmart.llm.tile_matching import (
    FOREST_SCHEMA,
    SLACK_SCHEMA,
    measure_slack,
    screen,
    verify,
)
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import Scratch, spill
from reelmart.sources.sizes import get_shuffle_partitions
from reelmart.sources.tables import create_literal_df

TILE_SHINGLES = 1 << 19
# Added to each set's shingle count, so that the number of sets per tile is also bounded.
SET_OVERHEAD_WEIGHT = 512
# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["id", "row_hash"]
FIRST_ROW_KEY = [f"first.{name}" for name in ROW_KEY]
# Broadcast up to this many row keys (16 bytes each). Above that, the texts are shuffled.
MAX_BROADCAST_ROWS = 2_000_000
CELL_KEY = ["leader", "low", "high"]
# Below this group size, pairwise comparison is cheaper than comparing with a consensus text.
MIN_DENSE_GROUP_SIZE = 32
# Approximate bounds on the sets sampled for a group's consensus; longer texts use fewer samples.
FEWEST_VOTERS, MOST_VOTERS = 4, 15
CORE_SCHEMA = "vertex long, core long, hub long, links long"


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each (doc_id, text) row.

    `component_id` is the minimum id in the row's connected component, and `n_links` is the number
    of other rows it matches. Null texts and texts without words match nothing. Duplicate rows match
    each other, rows that share an id are each matched on their own text, and null ids are ignored
    when choosing `component_id`. Texts are not truncated, and other columns are ignored.
    """
    rows = _assign_components(docs, similarity, tile_shingles, counts_links=True)
    return rows.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Ties are broken by row hash. Rows without words belong to no component and are always kept.
    """
    rows = _assign_components(docs, similarity, TILE_SHINGLES, counts_links=False)
    keep_flags = rows.groupBy(*ROW_KEY).agg(
        F.min("leads").alias("all"), F.max("leads").alias("any")
    )
    duplicate_keys = spill(
        keep_flags.filter("NOT `all`").select(*ROW_KEY, col("any").alias("one_stays"))
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_row_key_columns())
    deduplicated = _filter_by_row_key(keyed_docs, duplicate_keys, "left_anti").select(
        "row.*"
    )
    tied_keys = duplicate_keys.filter("one_stays")
    if tied_keys.isEmpty():
        return deduplicated
    tiebreak_window = Window.partitionBy(*ROW_KEY).orderBy(xxhash64(to_json("row")))
    tied_rows = _filter_by_row_key(keyed_docs, tied_keys, "left_semi")
    ranked = tied_rows.withColumn("place", row_number().over(tiebreak_window))
    return deduplicated.union(ranked.filter("place = 1").select("row.*"))


def _row_key_columns() -> list[Column]:
    return [
        nvl("doc_id", lit(0)).alias("id"),
        xxhash64("doc_id", "text").alias("row_hash"),
    ]


def _filter_by_row_key(rows: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on `ROW_KEY`, using a hash join to avoid sorting the texts."""
    strategy = "broadcast" if row_keys.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    return rows.join(row_keys.select(*ROW_KEY).hint(strategy), ROW_KEY, how)


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    counts_links: bool,
) -> DataFrame:
    """Return each row's key and component, with `leads` marking the component's representative."""
    texts = docs.select("doc_id", "text", *_row_key_columns())
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.spill(_sketch_rows(texts, similarity))
        vertices = scratch.spill(_deduplicate_sets(sketches))
        shared_keys = scratch.spill(_find_shared_keys(sketches, vertices))
        members = scratch.spill(
            _build_neighbourhoods(shared_keys, similarity, scratch)
            .join(vertices, "vertex")
            .join(sketches.selectExpr("row_id AS vertex", "parity"), "vertex")
            .select(
                "vertex",
                "leaders",
                "home",
                "copies",
                "n_shingles",
                "parity",
                *FIRST_ROW_KEY,
            )
        )
        cores = _find_cores(
            members, texts, similarity, tile_shingles, counts_links, scratch
        )
        members = members.drop("home").join(
            cores.select("vertex", "core"), "vertex", "left"
        )
        tiles = _tile_pairs(scratch.spill(members), tile_shingles, scratch)
        candidates = scratch.spill(
            _apply_per_cell(tiles, partial(screen, similarity), tiles.schema)
        )
        with_texts = _join_texts(candidates, texts, scratch)
        verified = _apply_per_cell(
            with_texts, partial(verify, similarity), FOREST_SCHEMA
        )
        forest = scratch.spill(verified.union(cores.select("vertex", "hub", "links")))

        rows = sketches.select("row_id", "doc_id", *ROW_KEY, "n_shingles", "digest")
        with_components = lookup_join(
            rows, _compute_components(vertices, forest, scratch), ["digest"], "left"
        )
        return spill(
            with_components.selectExpr(
                "doc_id",
                *ROW_KEY,
                "n_shingles",
                "nvl(head.doc_id, doc_id) AS component_id",
                *(["nvl(n_links, 0) AS n_links"] if counts_links else []),
                "nvl(head.row_id = row_id, true) AS leads",
            )
        )


def _compute_components(
    vertices: DataFrame, forest: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize (digest, head, n_links) for each set; `head` is its component's first row."""
    link_counts = forest.groupBy(col("src").alias("vertex")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(forest.select("src", "dst")).join(
        link_counts, "vertex"
    )
    labelled = scratch.spill(
        vertices.join(components, "vertex", "left").selectExpr(
            "digest",
            "first",
            "nvl(label, vertex) label",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = scratch.spill(
        labelled.groupBy("label").agg(F.min("first").alias("head"))
    )
    return scratch.spill(
        lookup_join(labelled, representatives, ["label"]).drop("label", "first")
    )


def _sketch_rows(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_text_udf(
        partial(_sketch_texts, similarity),
        "n_shingles long, digest binary, parity array<long>, keys array<long>, seen array<tinyint>",
    )
    # Row ids become stable once materialized; results do not depend on how they are assigned.
    with_row_ids = texts.withColumn("row_id", monotonically_increasing_id())
    return with_row_ids.withColumn("sketch", sketch).select(
        "row_id", "doc_id", *ROW_KEY, "sketch.*"
    )


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    """Compute the shingle count, digest, parity sketch and blocking keys of each text.

    `seen` is 0 for a key that is unique in this batch, else 1 for one occurrence and 2 for the rest.
    """
    shingle_sets = build_shingle_sets(texts, similarity.words)
    keys, offsets = compute_blocking_keys(shingle_sets, similarity)
    order = np.argsort(keys)
    is_run_start = arrays.is_run_start(keys[order])
    duplicate_flags = np.empty(len(keys), np.int8)
    duplicate_flags[order] = np.where(
        is_run_start, arrays.has_adjacent_duplicate(is_run_start), 2
    )
    return arrays.struct_array(
        n_shingles=shingle_sets.sizes,
        digest=shingle_sets.digests(),
        parity=build_foldable_sketches(shingle_sets, similarity),
        keys=arrays.list_array(keys, offsets),
        seen=arrays.list_array(duplicate_flags, offsets),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return (digest, n_shingles, first, copies, vertex) for each distinct non-empty set.

    `vertex` is the `row_id` of the set's first row.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY, "row_id")
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    return distinct_sets.withColumn("vertex", col("first.row_id"))


def _find_shared_keys(sketches: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return (vertex, key), dropping the vast majority of keys, which occur in only one row.

    Only one occurrence of a key per batch has to be co-located with those from other batches. The
    rest are already known to be shared and are salted, so hot keys do not cause partition skew.
    """
    keyed = sketches.select(
        col("row_id").alias("vertex"), inline(arrays_zip("keys", "seen"))
    )
    keyed = keyed.selectExpr(
        "vertex", "keys AS key", "if(seen = 2, vertex + 1, -seen) AS lot"
    )
    salted_window = Window.partitionBy("key", greatest("lot", lit(0)))
    shared_keys = keyed.withColumn("met", count("*").over(salted_window)).filter(
        "lot != 0 OR met > 1"
    )
    return shared_keys.join(vertices, "vertex", "left_semi").select("vertex", "key")


def _build_neighbourhoods(
    shared_keys: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return (vertex, leaders, home), listing the leaders of each set's buckets after pruning.

    A bucket's leader is its minimum vertex. `home` is (count, leader) for the most frequent leader.
    """
    buckets = shared_keys.groupBy("key").agg(
        count("*").alias("size"), F.min("vertex").alias("leader")
    )
    bucketed = lookup_join(
        shared_keys, scratch.spill(buckets.filter("size > 1")), ["key"]
    )
    per_band = bucketed.groupBy(
        "vertex", pmod("key", lit(NUM_BANDS)).cast("int").alias("band")
    ).agg(sort_array(collect_list(struct("size", "key", "leader"))).alias("buckets"))
    spare_blocks = lit([similarity.spare_blocks(band) for band in range(NUM_BANDS)])[
        col("band")
    ]
    required_leaders = F.slice(
        col("buckets.leader"), 1, greatest(size("buckets") - spare_blocks, lit(0))
    )
    pruned = per_band.select("vertex", required_leaders.alias("leaders")).repartition(
        "vertex"
    )
    leader_counts = (
        pruned.withColumn("leader", explode("leaders"))
        .groupBy("vertex", "leader")
        .count()
    )
    return leader_counts.groupBy("vertex").agg(
        sort_array(collect_list("leader")).alias("leaders"),
        F.max(struct("count", "leader")).alias("home"),
    )


def _find_cores(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    counts_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Return the sets guaranteed to match their dense group's `hub`, as `CORE_SCHEMA` rows.

    The hub is the set with the most slack. If `counts_links` is true, a core is restricted to sets
    that are all guaranteed to match each other.
    """
    # Near-duplicates share about half of their blocks; texts with only a common passage share few.
    num_blocks = col("n_shingles") * (100 / similarity.percent - 1)
    similar_members = members.filter(col("home.count") >= num_blocks / 8)
    near_duplicates = similar_members.select(
        "home.leader", "vertex", "copies", "n_shingles", *ROW_KEY
    )
    group_sizes = near_duplicates.groupBy("leader").agg(
        count("*").alias("size"), F.sum(_set_weight(tile_shingles)).alias("weight")
    )
    dense_groups, num_groups = scratch.spill_and_count(
        group_sizes.filter(col("size") >= MIN_DENSE_GROUP_SIZE)
    )
    if not num_groups:
        return create_literal_df(members.sparkSession, [], CORE_SCHEMA)

    num_tiles_sql = _tile_count_sql(
        "weight", tile_shingles, get_shuffle_partitions(members.sparkSession)
    )
    num_voters_sql = (
        f"least(greatest(size div {num_tiles_sql}, {FEWEST_VOTERS}), {MOST_VOTERS})"
    )
    tiled = lookup_join(near_duplicates, dense_groups, ["leader"]).selectExpr(
        "*",
        f"pmod(hash(vertex), {num_tiles_sql}) AS tile",
        f"pmod(xxhash64(vertex), size) < {num_voters_sql} AS votes",
    )
    target_tile = expr(
        f"explode(if(votes, sequence(0, {num_tiles_sql} - 1), array(tile)))"
    )
    cells = tiled.withColumn("low", target_tile).withColumn("high", col("low"))
    with_texts = _join_texts(cells, texts, scratch)
    slacks = scratch.spill(
        _apply_per_cell(with_texts, partial(measure_slack, similarity), SLACK_SCHEMA)
    )

    cliques = (
        slacks.filter("slack >= 0")
        .groupBy("core")
        .agg(
            expr("max(struct(slack, vertex)) AS hub"), expr("sum(copies) AS all_copies")
        )
    )
    is_core_member = "slack >= 0" if counts_links else "slack + hub.slack >= 0"
    core_members = lookup_join(slacks, scratch.spill(cliques), ["core"]).filter(
        is_core_member
    )
    return scratch.spill(
        core_members.selectExpr(
            "vertex", "core", "hub.vertex AS hub", "all_copies - copies AS links"
        )
    )


def _set_weight(tile_shingles: int) -> Column:
    return least(col("n_shingles") + SET_OVERHEAD_WEIGHT, lit(tile_shingles))


def _tile_count_sql(weight: str, tile_shingles: int, target_tiles: int) -> str:
    """Return SQL for the tile count of `weight`, shrinking tiles up to 8x to approach `target_tiles`."""
    small_tile_count = f"least(ceil(8 * ({weight}) / {tile_shingles}), {target_tiles})"
    return f"greatest(ceil(({weight}) / {tile_shingles}), {small_tile_count})"


def _tile_pairs(members: DataFrame, tile_shingles: int, scratch: Scratch) -> DataFrame:
    """Replicate each member to its cells: pairs of a neighbourhood's tiles, keyed by `CELL_KEY`.

    Two members need no comparison if they share an exclusion group (`circles`): either their first
    neighbourhood, when this is a later one, or their core, which is encoded as a negative id.
    """
    exclusion_groups = expr(
        "array_compact(array(nullif(leaders[0], leader), -1 - core))"
    )
    memberships = members.withColumn("leader", explode("leaders")).withColumn(
        "circles", exclusion_groups
    )
    with_grids = lookup_join(
        memberships,
        scratch.spill(_plan_tile_grids(memberships, tile_shingles)),
        ["leader"],
    )
    in_exclusion_group = "array_contains(circles, circle)"
    return with_grids.selectExpr(
        "*",
        f"if({in_exclusion_group}, fresh + pmod(hash(vertex), met), pmod(hash(vertex), fresh)) AS tile",
        f"explode(sequence(0, if({in_exclusion_group}, fresh, fresh + met) - 1)) AS other",
    ).selectExpr(
        "leader",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
        "tile",
        "filter(leaders, one -> one < leader) AS earlier",
        *members.drop("leaders").columns,
    )


def _apply_per_cell(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    cells = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *CELL_KEY
    ).groupBy(*CELL_KEY)
    return cells.applyInArrow(lambda cell: func(cell), schema)


def _join_texts(candidates: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    candidate_keys = scratch.spill(candidates.select(*ROW_KEY).distinct())
    candidate_texts = _filter_by_row_key(
        texts.drop("doc_id"), candidate_keys, "left_semi"
    ).dropDuplicates(ROW_KEY)
    # Sorting makes near-duplicates adjacent, so they compress very well in the next shuffle.
    return candidates.join(candidate_texts, ROW_KEY).sortWithinPartitions(*CELL_KEY)


def _plan_tile_grids(memberships: DataFrame, tile_shingles: int) -> DataFrame:
    """Return (leader, circle, met, fresh) tile counts for each neighbourhood with pairs to compare.

    Members of the heaviest exclusion group (`circle`) get `met` dedicated tiles, which are paired
    only with the `fresh` tiles holding the remaining members.
    """
    # A null `circle` aggregates the whole neighbourhood.
    group_stats = (
        memberships.withColumn(
            "circle", expr("explode(array_append(circles, bigint(NULL)))")
        )
        .groupBy("leader", "circle")
        .agg(
            F.sum(_set_weight(tile_shingles)).alias("weight"), count("*").alias("size")
        )
    )
    neighbourhood_stats = group_stats.groupBy("leader").agg(
        expr("max(if(circle IS NULL, NULL, struct(weight, circle))).circle AS circle"),
        expr("max(if(circle IS NULL, 0, weight)) AS met"),
        expr("max(weight) AS weight"),
        expr("max(size) AS size"),
    )
    # Enough tiles to give every task a tile pair.
    target_tiles = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(memberships.sparkSession))
    )
    return neighbourhood_stats.filter("size > 1 AND weight > met").selectExpr(
        "leader",
        "circle",
        f"{_tile_count_sql('met', tile_shingles, target_tiles)} AS met",
        f"{_tile_count_sql('weight - met', tile_shingles, target_tiles)} AS fresh",
    )
