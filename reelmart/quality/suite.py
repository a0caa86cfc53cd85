"""The warehouse's 97 data tests: 39 on raw and staging, 55 on the marts and three assertions."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from reelmart.operators.reshape import union_all
from reelmart.plans import classes
from reelmart.plans.marts import ACTOR, ATTRIBUTES, DIRECTOR, GENRE, Attribute
from reelmart.plans.staging import AMOUNT_COLUMNS, MOVIE_KEY
from reelmart.quality import checks, report
from reelmart.quality.rules import (
    Rule,
    accepted_values,
    count_failures,
    not_null,
    relationships,
    unique,
)
from reelmart.session import run_concurrently
from reelmart.sources.scratch import checkpoint
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTCOME_TABLE = "test_outcomes"
OUTCOME_SCHEMA = (
    "model string, column_name string, test string, failures bigint, status string"
)

REQUIRED_RAW_COLUMNS = ("rank", "title", "year", "loaded_at")
REQUIRED_MOVIE_COLUMNS = ("movie_id", *MOVIE_KEY, "loaded_at", "dbt_updated_at")
CATEGORY_LABELS = {
    "rating_category": classes.RATING_CATEGORY.labels,
    "box_office_category": classes.BOX_OFFICE_CATEGORY.labels,
    "oscar_category": classes.OSCAR_CATEGORY.labels,
}
ORPHAN_CHECK_ATTRIBUTES = (GENRE, ACTOR, DIRECTOR)
MOVIE_ID_REFERENCE = ("dim_movies", "movie_id")
TIME_ID_REFERENCE = ("dim_time", "time_id")
FACT_TABLE = "fact_movie_performance"

STAGING_RULES = (
    *not_null("movies_raw", *REQUIRED_RAW_COLUMNS),
    *unique("movies_raw", "rank"),
    *not_null("stg_movies_cleaned", *REQUIRED_MOVIE_COLUMNS),
    *unique("stg_movies_cleaned", "movie_id"),
    *not_null("stg_movies_enriched", *REQUIRED_MOVIE_COLUMNS),
    *not_null(
        "stg_movies_enriched", "director", "country", "language", *AMOUNT_COLUMNS
    ),
    *not_null(
        "stg_movies_enriched", "decade", "era", "runtime_category", *CATEGORY_LABELS
    ),
    *unique("stg_movies_enriched", "movie_id"),
    *accepted_values("stg_movies_enriched", **CATEGORY_LABELS),
    *not_null(
        "data_quality_report", "category", "check_name", "value", "expected", "status"
    ),
    *accepted_values(
        "data_quality_report", category=report.CATEGORIES, status=report.STATUSES
    ),
)


def _build_attribute_rules(attribute: Attribute) -> list[Rule]:
    foreign_keys = {
        "movie_id": MOVIE_ID_REFERENCE,
        attribute.key: (attribute.dimension, attribute.key),
    }
    return [
        *not_null(attribute.dimension, attribute.key, attribute.name),
        *unique(attribute.dimension, attribute.key, attribute.name),
        *not_null(attribute.bridge, *foreign_keys),
        *relationships(attribute.bridge, **foreign_keys),
    ]


MART_RULES = (
    *not_null("dim_movies", "movie_id", *MOVIE_KEY),
    *unique("dim_movies", "movie_id"),
    *relationships("dim_movies", release_year=TIME_ID_REFERENCE),
    *not_null("dim_time", "time_id", "year"),
    *unique("dim_time", "time_id"),
    *(rule for attribute in ATTRIBUTES for rule in _build_attribute_rules(attribute)),
    *not_null(FACT_TABLE, "movie_id", "time_id"),
    *unique(FACT_TABLE, "movie_id"),
    *relationships(FACT_TABLE, movie_id=MOVIE_ID_REFERENCE, time_id=TIME_ID_REFERENCE),
    *accepted_values(FACT_TABLE, is_masterpiece=(0, 1), is_blockbuster=(0, 1)),
)


def evaluate_rules(
    rules: Sequence[Rule], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (model, column_name, test, failures, status) for the given rules."""
    return _with_status(count_failures(rules, relations))


def evaluate_all(
    relations: Mapping[str, DataFrame],
    expected_movies: int = report.EXPECTED_MOVIE_COUNT,
) -> DataFrame:
    """Run all 97 tests on the raw table, staging and the marts, and return their outcomes."""

    def checkpoint_failure_counts(rules: Sequence[Rule]) -> DataFrame:
        return checkpoint(count_failures(rules, relations))

    # Evaluate the layers separately: they share no keys, and each staging value then needs one
    # counter instead of seven.
    jobs = [
        partial(checkpoint_failure_counts, rules)
        for rules in (MART_RULES, STAGING_RULES)
    ]
    rule_results = union_all(run_concurrently(relations[FACT_TABLE].sparkSession, jobs))
    count_mismatch = checks.check_movie_count(relations["dim_movies"], expected_movies)
    assertions = [
        ("dim_movies", "assert_movie_count", count_mismatch),
        (
            "dim_movies",
            "assert_no_orphan_bridges",
            _find_bridges_with_orphans(rule_results),
        ),
        (
            FACT_TABLE,
            "assert_rating_consistency",
            checks.find_inconsistent_flags(relations[FACT_TABLE]),
        ),
    ]
    assertion_results = (
        violations.select(
            lit(model).alias("model"),
            lit("*").alias("column_name"),
            lit(test).alias("test"),
            count("*").alias("failures"),
        )
        for model, test, violations in assertions
    )
    return _with_status(union_all([rule_results, *assertion_results]))


def store_outcomes(
    relations: Mapping[str, DataFrame],
    warehouse: Warehouse,
    expected_movies: int = report.EXPECTED_MOVIE_COUNT,
) -> DataFrame:
    """Run all tests and overwrite the outcomes table in the warehouse."""
    return warehouse.replace(OUTCOME_TABLE, evaluate_all(relations, expected_movies))


def read_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read the outcomes of the latest test run."""
    return warehouse.read(OUTCOME_TABLE, OUTCOME_SCHEMA)


def get_failed_tests(outcomes: DataFrame) -> DataFrame:
    """Return the tests with status FAIL."""
    return outcomes.filter(col("status") == "FAIL")


def all_passed(outcomes: DataFrame) -> bool:
    """Return whether all tests passed. Collects and logs the failed tests (at most 97 rows)."""
    failures = get_failed_tests(outcomes).collect()
    for row in failures:
        log.warning(
            "%s on %s.%s: %d failures",
            row.test,
            row.model,
            row.column_name,
            row.failures,
        )
    return not failures


def _find_bridges_with_orphans(rule_results: DataFrame) -> DataFrame:
    """Find bridges with null or unmatched movie IDs, reusing rule results to avoid a second scan."""
    is_checked_bridge = col("model").isin(
        [attribute.bridge for attribute in ORPHAN_CHECK_ATTRIBUTES]
    )
    has_orphans = (col("column_name") == "movie_id") & (col("failures") > 0)
    return (
        rule_results.filter(is_checked_bridge & has_orphans).select("model").distinct()
    )


def _with_status(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "status", when(col("failures") == 0, "PASS").otherwise("FAIL")
    )
