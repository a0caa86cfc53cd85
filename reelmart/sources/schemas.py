"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 14 fields of a chart entry, in CSV column order.
DATA_FIELDS = (
    StructField("rank", LongType()),
    StructField("title", StringType()),
    StructField("year", LongType()),
    StructField("genres", StringType()),
    StructField("director", StringType()),
    StructField("main_actors", StringType()),
    StructField("country", StringType()),
    StructField("imdb_rating", DoubleType()),
    StructField("rotten_tomatoes_pct", LongType()),
    StructField("runtime_mins", LongType()),
    StructField("language", StringType()),
    StructField("oscars_won", LongType()),
    StructField("box_office_millions", DoubleType()),
    StructField("metacritic_score", LongType()),
)
DATA_COLUMNS = tuple(field.name for field in DATA_FIELDS)

# Maximum length of each string column in the raw table, in code points.
TEXT_LIMITS = {
    "title": 500,
    "genres": 200,
    "director": 200,
    "main_actors": 500,
    "country": 200,
    "language": 200,
}

LOADED_AT = StructField("loaded_at", TimestampNTZType())

SCHEMAS = {
    "movies_raw": StructType([*DATA_FIELDS, LOADED_AT]),
    "movie_snapshots": StructType(
        [StructField("snapshot_at", TimestampNTZType()), *DATA_FIELDS, LOADED_AT]
    ),
    "movie_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField("is_deleted", BooleanType()),
            *DATA_FIELDS,
            LOADED_AT,
        ]
    ),
    "landing_lines": StructType(
        [
            StructField("file_id", LongType()),
            StructField("line_no", LongType()),
            StructField("line", StringType()),
        ]
    ),
    "landing_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField("object_key", StringType()),
            StructField("source_bytes", LongType()),
            StructField("uploaded_at", TimestampNTZType()),
        ]
    ),
}
