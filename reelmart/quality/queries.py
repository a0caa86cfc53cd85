"""Data tests and quality reports, each run from the input tables in `data_dir`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.functions.clock import in_utc
from reelmart.incremental.updates import apply_updates
from reelmart.ingest.loading import build_raw_rows
from reelmart.operators.reshape import union_all
from reelmart.plans import classes, layers, marts, staging
from reelmart.plans.inputs import FACT_INPUT_COLUMNS, read_movies, read_raw
from reelmart.quality import checks, profile, report, suite
from reelmart.sources.scratch import checkpoint
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import create_temp_warehouse

log = logging.getLogger(__name__)

# No movie has won more than eleven awards.
PLAUSIBLE_OSCARS = range(12)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 data quality checks on the staging layer."""
    movies = read_movies(spark, data_dir, *report.CHECKED_COLUMNS)
    return report.build_quality_report(movies, staging.classify_movies(movies))


def dq_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks from the quality report."""
    return report.failed_checks(data_quality_report(spark, data_dir))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed checks per category of the quality report."""
    return report.summarize_by_category(data_quality_report(spark, data_dir))


def staging_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 39 tests on the raw table and the staging layer."""
    raw = read_raw(spark, data_dir)
    relations = {
        "movies_raw": raw,
        **layers.build_staging_relations(staging.clean_movies(raw)),
    }
    return suite.evaluate_rules(suite.STAGING_RULES, relations)


def mart_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run its 55 key, relationship and flag tests."""
    run_time = in_utc()
    cleaned = staging.clean_movies(read_raw(spark, data_dir), run_time)
    tables = layers.store_marts(cleaned, create_temp_warehouse(spark), run_time)
    return suite.evaluate_rules(suite.MART_RULES, tables)


def all_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the star schema and run all 97 tests."""
    raw = read_raw(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    run_time = in_utc()
    cleaned = staging.clean_movies(raw, run_time)
    tables = layers.store_marts(cleaned, warehouse, run_time)
    cleaned = layers.get_current_build(warehouse).read(
        layers.SOURCE_MOVIES, cleaned.schema
    )
    relations = {"movies_raw": raw, **layers.build_staging_relations(cleaned), **tables}
    outcomes = suite.store_outcomes(relations, warehouse)
    log.info("The test suite %s", "passed" if suite.all_passed(outcomes) else "failed")
    return outcomes


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null in a required column, one row per null value."""
    return checks.find_null_values(
        read_raw(spark, data_dir), suite.REQUIRED_RAW_COLUMNS
    )


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs, before and after cleaning."""
    movies = read_movies(spark, data_dir, "movie_id")
    return _union_with_labels(
        "model",
        movies_raw=checks.find_duplicate_values(read_raw(spark, data_dir), "rank"),
        stg_movies_cleaned=checks.find_duplicate_values(movies, "movie_id"),
    )


def shared_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct movies that share an ID, which fan out every join on `movie_id`."""
    movies = checkpoint(read_movies(spark, data_dir, "movie_id", *staging.MOVIE_KEY))
    return profile.find_movies_with_duplicate_ids(movies)


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies with a placeholder category label or an implausible Oscar count."""
    raw = read_raw(spark, data_dir)
    enriched = staging.classify_movies(
        staging.deduplicate_movies(raw, *FACT_INPUT_COLUMNS)
    )
    accepted_labels = {
        column: [
            label
            for label in labels
            if label not in (classes.UNKNOWN, classes.NO_RATING)
        ]
        for column, labels in suite.CATEGORY_LABELS.items()
    }
    return _union_with_labels(
        "model",
        stg_movies_enriched=checks.find_unaccepted_values(enriched, accepted_labels),
        movies_raw=checks.find_unaccepted_values(raw, {"oscars_won": PLAUSIBLE_OSCARS}),
    )


def updates_without_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates whose rank or year has no match in the star schema."""
    updates = read_table(spark, data_dir, "movie_updates")
    movies = checkpoint(read_movies(spark, data_dir, "movie_id", "release_year"))

    def find_orphans(column: str, parent_key: str) -> DataFrame:
        child = updates.select("update_id", col(column).alias("value"))
        return checks.find_orphan_rows(child, "value", movies, parent_key).select(
            *child.columns
        )

    return _union_with_labels(
        "column_name",
        rank=find_orphans("rank", "movie_id"),
        year=find_orphans("year", "release_year"),
    )


def wrong_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count if it differs from the expected count."""
    movies = read_movies(spark, data_dir, "movie_id")
    return checks.check_movie_count(movies, report.EXPECTED_MOVIE_COUNT)


def links_orphaned_by_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bridge rows orphaned by merging updates without rebuilding the bridge tables."""
    source_columns = (attribute.source for attribute in suite.ORPHAN_CHECK_ATTRIBUTES)
    movies = checkpoint(
        read_movies(spark, data_dir, "movie_id", *staging.MOVIE_KEY, *source_columns)
    )
    bridges = {
        attr.bridge: marts.build_unkeyed_bridge(movies, attr)
        for attr in suite.ORPHAN_CHECK_ATTRIBUTES
    }
    updated_movies = apply_updates(movies, read_table(spark, data_dir, "movie_updates"))
    return checks.count_orphan_links(bridges, updated_movies)


def removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by deduplication, with the rank of the retained row."""
    return profile.find_removed_duplicates(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null rate, blanks, distinct values and range."""
    return profile.profile_columns(read_raw(spark, data_dir))


def _union_with_labels(label: str, **parts: DataFrame) -> DataFrame:
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in parts.items()
    )
