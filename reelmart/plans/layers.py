"""Build the staging layer (three views) and the marts layer (thirteen tables)."""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from reelmart.functions.clock import in_utc
from reelmart.operators.reshape import union_all
from reelmart.plans import marts, staging
from reelmart.plans.marts import ATTRIBUTES, Attribute
from reelmart.quality.report import EXPECTED_MOVIE_COUNT, build_quality_report
from reelmart.session import run_concurrently
from reelmart.sources.releases import ReleaseManager
from reelmart.sources.scratch import temporary_spills
from reelmart.sources.tables import create_literal_df
from reelmart.sources.warehouse import Warehouse

Relations = Mapping[str, DataFrame]
TableBuilder = Callable[[DataFrame, datetime], DataFrame]

# Each build also stores a snapshot of the cleaned movies it was built from.
SOURCE_MOVIES = "source_movies"


def build_staging_relations(
    cleaned_df: DataFrame, expected_movies: int = EXPECTED_MOVIE_COUNT
) -> Relations:
    """Return the lazily evaluated staging relations, keyed by name."""
    enriched_df = staging.enrich_movies(cleaned_df)
    return {
        "stg_movies_cleaned": cleaned_df,
        "stg_movies_enriched": enriched_df,
        "data_quality_report": build_quality_report(
            cleaned_df, enriched_df, expected_movies
        ),
    }


def publish_views(relations: Relations) -> Relations:
    """Create or replace a temporary view for each relation and return the views."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return {name: df.sparkSession.table(name) for name, df in relations.items()}


def get_mart_releases(warehouse: Warehouse) -> ReleaseManager:
    """Return the release manager for the warehouse's star schema builds."""
    return ReleaseManager(warehouse, "star")


def get_current_build(warehouse: Warehouse) -> Warehouse:
    """Return the published build, whose tables stay readable after newer builds are published."""
    releases = get_mart_releases(warehouse)
    return releases.tables(releases.current())


@contextmanager
def new_build(
    warehouse: Warehouse, run_time: datetime, label: str | None = None
) -> Iterator[Warehouse]:
    """Yield an empty build to write tables to, and publish it if the block succeeds.

    Spill files created inside the block are removed on exit.
    """
    releases = get_mart_releases(warehouse)
    build = releases.new_build(label or f"{run_time:%Y%m%d_%H%M%S}")
    with temporary_spills(warehouse.spark):
        yield releases.tables(build)
    releases.publish(build)


def store_mart(build: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write one mart table, sorting each file by the table's sort columns."""
    return build.replace(name, rows.sortWithinPartitions(*marts.ROW_ORDER[name]))


def store_attribute(
    movies: DataFrame,
    attribute: Attribute,
    build: Warehouse,
    run_time: datetime,
    members: DataFrame | None = None,
) -> Relations:
    """Write a lookup dimension (built from `movies` by default), then its bridge table."""
    if members is None:
        members = marts.build_lookup_dimension(movies, attribute, run_time)
    members = store_mart(build, attribute.dimension, members)
    bridge_df = store_mart(
        build, attribute.bridge, marts.bridge(movies, members, attribute, run_time)
    )
    return {attribute.dimension: members, attribute.bridge: bridge_df}


def store_marts(
    cleaned_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    label: str | None = None,
) -> Relations:
    """Build the thirteen mart tables, publish them atomically, and return the stored tables.

    If any table fails, readers still see the complete previous build.
    """
    run_time, spark = in_utc(run_time), warehouse.spark
    with new_build(warehouse, run_time, label) as build:
        movies = build.replace(SOURCE_MOVIES, cleaned_df)

        def store_table(name: str, builder: TableBuilder, df: DataFrame) -> Relations:
            return {name: store_mart(build, name, builder(df, run_time))}

        def store_attributes() -> Relations:
            jobs = [
                partial(store_attribute, movies, attribute, build, run_time, members)
                for attribute, members in marts.build_lookup_dimensions(
                    movies, run_time
                ).items()
            ]
            return ChainMap(*run_concurrently(spark, jobs))

        jobs = [
            store_attributes,
            partial(
                store_table,
                "dim_movies",
                marts.movie_dimension,
                staging.enrich_movies(movies),
            ),
            partial(store_table, "dim_time", marts.time_dimension, movies),
            partial(
                store_table, "fact_movie_performance", marts.performance_fact, movies
            ),
        ]
        tables = ChainMap(*run_concurrently(spark, jobs))
    return {name: tables[name] for name in marts.MART_TABLES}


def read_marts(warehouse: Warehouse) -> Relations:
    """Read the thirteen mart tables from the published build."""
    return read_tables(get_current_build(warehouse), marts.MART_TABLES)


def read_tables(build: Warehouse, table_names: Sequence[str]) -> Relations:
    """Read the given tables concurrently and return them keyed by name."""
    jobs = [partial(build.read, name) for name in table_names]
    return dict(zip(table_names, run_concurrently(build.spark, jobs), strict=True))


def count_rows(relations: Relations) -> DataFrame:
    """Return (relation, row_count) for every relation, including empty ones."""
    labeled_df = union_all(
        df.select(_relation_label(name)) for name, df in relations.items()
    )
    counts_df = labeled_df.groupBy("relation").agg(count("*").alias("row_count"))
    return fill_missing_counts(relations, counts_df)


def count_keys(tables: Relations) -> DataFrame:
    """Return (relation, row_count, distinct_keys) per mart table, keyed on its leading columns."""
    bridge_keys = {attribute.bridge: attribute.key for attribute in ATTRIBUTES}
    # Nearly every key is shuffled, so tag it with the table index rather than the longer name.
    keys_df = union_all(
        df.selectExpr(
            f"{idx} AS at",
            f"{df.columns[0]} AS a",
            f"{bridge_keys.get(name, '0L')} AS b",
        )
        for idx, (name, df) in enumerate(tables.items())
    )
    counts_df = keys_df.groupBy("at").agg(
        count("*").alias("row_count"), count_distinct("a", "b").alias("distinct_keys")
    )
    labeled_df = counts_df.withColumn("relation", lit(list(tables))[col("at")])
    return fill_missing_counts(tables, labeled_df.drop("at"))


def staging_balance(raw: DataFrame, views: Relations) -> DataFrame:
    """Return one row reconciling the raw row count with missing-key, duplicate and cleaned rows."""

    def aggregate_counts(
        df: DataFrame, total_col: str, **conditions: Column
    ) -> DataFrame:
        count_exprs = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.agg(count("*").alias(total_col), *count_exprs)

    is_failed = col("status") == "FAIL"
    counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            aggregate_counts(
                raw, "raw_rows", missing_key_rows=~staging.has_required_keys()
            ),
            aggregate_counts(views["stg_movies_cleaned"], "cleaned_rows"),
            aggregate_counts(views["stg_movies_enriched"], "enriched_rows"),
            aggregate_counts(
                views["data_quality_report"], "report_rows", failed_checks=is_failed
            ),
        ],
    )
    count_cols = counts_df.columns
    duplicate_count = col("raw_rows") - col("missing_key_rows") - col("cleaned_rows")
    totals_df = counts_df.agg(*(F.max(name).alias(name) for name in count_cols))
    return totals_df.select(
        *count_cols[:2], duplicate_count.alias("duplicate_rows"), *count_cols[2:]
    )


def _relation_label(name: str) -> Column:
    return lit(name).alias("relation")


def fill_missing_counts(relations: Relations, counts_df: DataFrame) -> DataFrame:
    """Return the counts per `relation`, with zeros for relations missing from `counts_df`."""
    records = ({"relation": name} for name in relations)
    relations_df = create_literal_df(counts_df.sparkSession, records, "relation string")
    return relations_df.join(counts_df, "relation", "left").fillna(0)
