"""Find all pairs of strings within edit distance two, without an all-pairs comparison.

Split the shorter string of a pair into segments. Two edits affect at most two segments, so the
other string contains the rest unchanged at known offsets. Each way of omitting two segments thus
yields a signature, or *bucket*, and every matching pair shares at least one.

Fewer segments mean fewer signatures, but templated strings ("The Return of the ...") then collide
in one bucket. Only small buckets are therefore compared. Oversized (`crowded`) buckets are refined
in the next iteration: the common prefix and suffix are stripped if they make up most of the text,
which preserves distances, and otherwise the segment count is doubled. No pair is missed, because
its shared bucket is either compared or passes both strings to the next iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, struct

from reelmart.functions import ColumnOrName
from reelmart.operators.joins import lookup_join, tiled_join
from reelmart.operators.reshape import union_all
from reelmart.sources.scratch import Scratch, spill
from reelmart.sources.sizes import choose_partition_count

MAX_EDITS = 2
MIN_SEGMENTS = MAX_EDITS + 1
# Entries are compared only if they share a blocking key and the same stripped prefix and suffix.
CONTEXT_COLUMNS = ("block", "head", "tail")
ENTRY_COLUMNS = (*CONTEXT_COLUMNS, "text", "item", "segments")
BUCKET_COLUMNS = ("bucket", *CONTEXT_COLUMNS)
SIZED_ITEM_SQL = "struct(length(text) AS size, item, text)"


def find_pairs_within_two_edits(
    df: DataFrame,
    block: Sequence[str],
    text: ColumnOrName,
    item: ColumnOrName,
    max_bucket_size: int = 128,
    spanning: bool = False,
) -> DataFrame:
    """Return (a, b, distance) for rows with the same `block` key and `text` within two edits.

    `item` identifies a row, and `a` is the smaller item. `max_bucket_size` trades comparisons
    against signatures and never changes the result. With `spanning`, strings that all match each
    other are paired only with the first, giving the same connected components with far fewer pairs.
    """
    entries = df.select(struct(*block), lit(""), lit(""), text, item, lit(0)).toDF(
        *ENTRY_COLUMNS
    )
    with Scratch(df.sparkSession) as scratch:
        # Most blocks are small, so start with one bucket per block.
        signatures = scratch.spill(entries).selectExpr(
            "*", "xxhash64(block) AS bucket", "true AS anchor", "false AS finest"
        )
        finalized_dfs: list[DataFrame] = []
        while True:
            buckets = scratch.spill(
                _find_candidate_buckets(signatures, max_bucket_size)
            )
            members, metrics = scratch.spill_and_measure(
                lookup_join(signatures, buckets, ["bucket"]),
                count_if("crowded").alias("crowded"),
            )
            finalized_dfs.append(members.filter("NOT crowded"))
            if not metrics["crowded"]:
                all_members = union_all(finalized_dfs)
                pairs = (
                    _generate_spanning_pairs(all_members, scratch)
                    if spanning
                    else _generate_pairs(all_members, all_members)
                )
                return spill(_compare(pairs))
            oversized = members.filter("crowded")
            refined = _refine_buckets(
                lookup_join(
                    oversized,
                    scratch.spill(_compute_common_affix_lengths(oversized)),
                    ["bucket"],
                )
            )
            # Set the partition count explicitly, as signature generation multiplies the row count.
            signatures = _generate_signatures(
                refined.repartition(
                    choose_partition_count(oversized), "item"
                ).distinct()
            )


def _generate_signatures(entries: DataFrame) -> DataFrame:
    """Generate each entry's buckets for matches of equal length or up to two characters `shorter`.

    Segments `i` and `j` are omitted. The prefix is aligned with the start of the string, the
    suffix with its end, and the middle has a `shift` of at most one. An entry is the `anchor` of
    the buckets generated for its own length with no shift.
    """

    def segment_offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div parts)"

    prefix_sql = f"left(text, {segment_offset_sql('i')})"
    middle_sql = f"substr(text, {segment_offset_sql('i + 1')} + shift + 1, {segment_offset_sql('j')} - {segment_offset_sql('i + 1')})"
    suffix_sql = f"substr(text, {segment_offset_sql('j + 1')} + shorter + 1)"
    return (
        entries.selectExpr(
            "*", "length(text) AS own_size", "xxhash64(block, head, tail) AS seed"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least({MAX_EDITS}, own_size))) AS shorter"
        )
        .selectExpr("*", "own_size - shorter AS size")
        .selectExpr("*", "greatest(least(segments, size), 2) AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, parts - 1)) AS j")
        .selectExpr(
            "*", "explode(if(j = i + 1, array(0), sequence(shorter - 1, 1))) AS shift"
        )
        .selectExpr(
            *ENTRY_COLUMNS,
            f"xxhash64(seed, parts, size, i, j, {prefix_sql}, {middle_sql}, {suffix_sql}) AS bucket",
            "shorter = 0 AND shift = 0 AS anchor",
            "size <= parts AS finest",
        )
    )


def _find_candidate_buckets(signed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return (bucket, crowded) for the buckets that can contain a matching pair.

    The `finest` buckets omit single characters, so their size scales with the output and they
    are never marked as crowded.
    """
    bucket_flags = signed.groupBy("bucket").agg(
        expr("count(*) > 1 AND any(anchor) AS shared"),
        expr(f"count(*) > {max_bucket_size} AND NOT any(finest) AS crowded"),
    )
    return bucket_flags.filter("shared").drop("shared")


def _compute_common_affix_lengths(members: DataFrame) -> DataFrame:
    """Compute the common prefix (`front`) and suffix (`back`) lengths for each bucket."""

    def common_prefix_length_sql(text: str) -> str:
        """Compare only the min and max strings, as all strings between them share their prefix."""
        prefix_matches_sql = f"n -> left(min({text}), n) = left(max({text}), n)"
        return (
            f"array_max(filter(sequence(0, min(length(text))), {prefix_matches_sql}))"
        )

    affix_lengths = members.groupBy("bucket").agg(
        expr(f"{common_prefix_length_sql('text')} AS front"),
        expr(f"{common_prefix_length_sql('reverse(text)')} AS back"),
        expr("min(length(text)) AS shortest"),
    )
    return affix_lengths.selectExpr(
        "bucket",
        "front",
        "least(back, shortest - front) AS back",
        "2 * (front + back) > shortest AS mostly_common",
    )


def _refine_buckets(members: DataFrame) -> DataFrame:
    """Prepare entries for the next iteration: strip common affixes or double the segment count."""
    return members.selectExpr(
        "block",
        "if(mostly_common, concat(head, left(text, front)), head) AS head",
        "if(mostly_common, concat(right(text, back), tail), tail) AS tail",
        "if(mostly_common, substr(text, front + 1, length(text) - front - back), text) AS text",
        "item",
        f"greatest(if(mostly_common, 0, 2 * segments), {MIN_SEGMENTS}) AS segments",
    )


def _generate_pairs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each anchor in `members` with the candidates in its bucket that sort after it."""
    anchors = members.filter("anchor").selectExpr(
        *BUCKET_COLUMNS, f"{SIZED_ITEM_SQL} AS a"
    )
    others = candidates.selectExpr(*BUCKET_COLUMNS, f"{SIZED_ITEM_SQL} AS b")
    return tiled_join(anchors, others, BUCKET_COLUMNS).filter("a < b")


def _generate_spanning_pairs(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Like `_generate_pairs`, but link a bucket's guaranteed matches only to the first of them."""
    is_guaranteed_match = expr(f"finest AND (anchor OR length(text) <= {MAX_EDITS})")
    matches = members.filter(is_guaranteed_match).selectExpr(
        *BUCKET_COLUMNS, f"{SIZED_ITEM_SQL} AS b"
    )
    representatives = scratch.spill(
        matches.groupBy(*BUCKET_COLUMNS).agg(F.min("b").alias("a"))
    )
    star_edges = lookup_join(matches, representatives, BUCKET_COLUMNS).filter("a < b")
    return star_edges.unionByName(
        _generate_pairs(members, members.filter(~is_guaranteed_match))
    )


def _compare(pairs: DataFrame) -> DataFrame:
    distances = pairs.selectExpr(
        "least(a.item, b.item) AS a",
        "greatest(a.item, b.item) AS b",
        f"levenshtein(a.text, b.text, {MAX_EDITS}) AS distance",
    )
    return distances.filter("distance >= 0").distinct()
