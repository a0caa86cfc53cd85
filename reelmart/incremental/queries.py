"""Incremental jobs that build tables from `movies_raw` and then apply `movie_updates`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.incremental.attributes import GrowingDimension, IncrementalBridge
from reelmart.incremental.catalogue import Catalogue
from reelmart.incremental.derived import DerivedTable, merge_and_refresh_derived
from reelmart.incremental.fact import IncrementalFact
from reelmart.incremental.star import compare_builds, refresh_star, get_updated_ids
from reelmart.plans.inputs import read_raw
from reelmart.plans.layers import store_marts
from reelmart.plans.marts import ACTOR
from reelmart.plans.staging import clean_movies
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import Warehouse, create_temp_warehouse


def merge_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates and deletes into the stored catalogue and return it."""
    warehouse = create_temp_warehouse(spark)
    return Catalogue(warehouse).movies(_merge_updates(warehouse, data_dir))


def incremental_dim_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new actors from the updates to the stored dimension and return it."""
    warehouse = create_temp_warehouse(spark)
    dim_actors = GrowingDimension(warehouse, ACTOR)
    version = _merge_updates(warehouse, data_dir, dim_actors)
    return dim_actors.usage(Catalogue(warehouse), version)


def incremental_bridge_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the stored actor bridge table and return the changed links."""
    warehouse = create_temp_warehouse(spark)
    bridge = IncrementalBridge(warehouse, GrowingDimension(warehouse, ACTOR))
    return bridge.changes(_merge_updates(warehouse, data_dir, bridge))


def incremental_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the stored fact table and return it."""
    warehouse = create_temp_warehouse(spark)
    fact = IncrementalFact(warehouse)
    _merge_updates(warehouse, data_dir, fact)
    return fact.read()


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to all thirteen marts and return each one's added and removed row counts."""
    warehouse = create_temp_warehouse(spark)
    before = store_marts(
        clean_movies(read_raw(spark, data_dir), sieved=True), warehouse
    )
    after = refresh_star(warehouse, read_table(spark, data_dir, "movie_updates"))
    return compare_builds(before, after, get_updated_ids(warehouse))


def _merge_updates(
    warehouse: Warehouse, data_dir: str, *derived_tables: DerivedTable
) -> int:
    spark = warehouse.spark
    catalogue = Catalogue(warehouse).create_if_absent(read_raw(spark, data_dir))
    return merge_and_refresh_derived(
        catalogue, read_table(spark, data_dir, "movie_updates"), derived_tables
    )
