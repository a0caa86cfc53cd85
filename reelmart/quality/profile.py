"""Profile the raw table and audit the records removed during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.operators.reshape import explode_range
from reelmart.plans.staging import (
    MOVIE_KEY,
    MOVIE_VALUE_COLUMNS,
    has_required_keys,
    normalize_raw_rows,
)
from reelmart.sources.schemas import DATA_FIELDS
from reelmart.sources.scratch import spill
from reelmart.sources.tables import create_literal_df

# Unpivoted values keep their original type so that 64-bit integers stay distinct.
CELL_TYPES = {"whole": "bigint", "fraction": "double", "text": "string"}


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and min/max per data column in one scan.

    For string columns, min and max refer to string length.
    """
    unpivoted_df = raw.select(
        inline(array(*(_build_cell_struct(*item) for item in enumerate(DATA_FIELDS))))
    )
    value_counts_df = unpivoted_df.groupBy("position", *CELL_TYPES).count()
    value_or_length = coalesce(
        "fraction", col("whole").cast("double"), length("text").cast("double")
    )
    row_count = col("count")
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(value_or_length.isNull(), row_count)).alias("null_rows"),
        F.sum(when(trim("text") == "", row_count)).alias("blank_rows"),
        count(value_or_length).alias("distinct_values"),
        F.min(value_or_length).alias("min_value"),
        F.max(value_or_length).alias("max_value"),
    )
    records = (
        {"position": idx, "column_name": field.name}
        for idx, field in enumerate(DATA_FIELDS)
    )
    columns_df = create_literal_df(
        raw.sparkSession, records, "position int, column_name string"
    )
    count_cols = ["total_rows", "null_rows", "blank_rows", "distinct_values"]
    null_pct = try_divide(col("null_rows") * 100.0, "total_rows").alias("null_pct")
    return (
        columns_df.join(stats_df, "position", "left")
        .fillna(0, count_cols)
        .select(
            "column_name",
            *count_cols[:2],
            null_pct,
            *count_cols[2:],
            "min_value",
            "max_value",
        )
    )


def _build_cell_struct(position: int, field: StructField) -> Column:
    field_type = field.dataType.simpleString()
    value_exprs = (
        (
            col(field.name) if data_type == field_type else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in CELL_TYPES.items()
    )
    return struct(lit(position).alias("position"), *value_exprs)


def find_removed_duplicates(raw: DataFrame) -> DataFrame:
    """Return each record dropped by deduplication, with the kept rank and whether values differ."""
    normalized_df = normalize_raw_rows(raw.filter(has_required_keys()))
    values_struct = struct(
        *(name for name in MOVIE_VALUE_COLUMNS if name != "movie_id")
    )

    # The top two records per movie are enough to identify the kept record and detect duplicates.
    top_two_df = top_k_per_group(
        normalized_df, MOVIE_KEY, list(map(asc_nulls_last, MOVIE_VALUE_COLUMNS)), 2
    )
    retained_df = top_two_df.groupBy(*MOVIE_KEY).agg(
        F.min("movie_id").alias("kept_rank"),
        min_by(values_struct, "position").alias("kept_details"),
        count("*").alias("leaders"),
    )
    duplicated_movies_df = spill(retained_df.filter(col("leaders") > 1).drop("leaders"))

    comparison_df = lookup_join(normalized_df, duplicated_movies_df, MOVIE_KEY).select(
        *MOVIE_KEY,
        "kept_rank",
        col("movie_id").alias("removed_rank"),
        (~values_struct.eqNullSafe(col("kept_details"))).alias("values_differ"),
    )
    # The kept record is indistinguishable from its exact duplicates, so count all and exclude one.
    counts_df = comparison_df.groupBy(*comparison_df.columns).count()
    matches_retained = (col("removed_rank") == col("kept_rank")) & ~col("values_differ")
    first_removed_idx = matches_retained.cast("bigint") + 1
    return explode_range(counts_df, first_removed_idx, col("count"), "copy").select(
        *comparison_df.columns
    )


def find_movies_with_duplicate_ids(movies: DataFrame) -> DataFrame:
    """Return movies with a non-unique `movie_id`, with the count per ID in `movies_with_id`."""
    id_counts_df = movies.groupBy("movie_id").agg(count("*").alias("movies_with_id"))
    return lookup_join(
        movies, spill(id_counts_df.filter(col("movies_with_id") > 1)), ["movie_id"]
    )
