"""Predefined reports built from the published star schema, without reading raw or staging data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import NumericType

from reelmart.analytics import box_office, breakdowns, origins, people, ratings
from reelmart.operators.reshape import union_all
from reelmart.plans.layers import Relations, read_marts
from reelmart.plans.marts import ACTOR, COUNTRY, DIRECTOR, GENRE, Attribute
from reelmart.session import run_concurrently
from reelmart.sources.warehouse import Warehouse

FACT_TABLE = "fact_movie_performance"
LIST_COLUMN_RENAMES = {
    "primary_director": "director_raw",
    "country_list": "country_raw",
    "language_list": "language_raw",
}


def _get_movies(marts: Relations) -> DataFrame:
    return marts["dim_movies"].withColumnsRenamed(LIST_COLUMN_RENAMES)


def _join_dimension_key(
    marts: Relations, attribute: Attribute, report: DataFrame
) -> DataFrame:
    dimension = marts[attribute.dimension]
    return report.join(dimension, attribute.name).select(attribute.key, *report.columns)


REPORTS: Mapping[str, Callable[[Relations], DataFrame]] = {
    "box_office_by_decade": lambda marts: box_office.aggregate_box_office_by_decade(
        marts[FACT_TABLE]
    ),
    "top_box_office": lambda marts: box_office.get_top_grossing_movies(
        marts[FACT_TABLE], marts["dim_movies"]
    ),
    "yearly_box_office_trend": lambda marts: box_office.compute_yearly_trend(
        marts[FACT_TABLE]
    ),
    "genre_performance": lambda marts: _join_dimension_key(
        marts,
        GENRE,
        breakdowns.aggregate_by_genre(marts[FACT_TABLE], marts[GENRE.bridge]),
    ),
    "director_scorecard": lambda marts: _join_dimension_key(
        marts,
        DIRECTOR,
        breakdowns.aggregate_by_director(marts[FACT_TABLE], marts[DIRECTOR.bridge]),
    ),
    "genre_country_matrix": lambda marts: breakdowns.aggregate_by_genre_country_and_era(
        marts[FACT_TABLE], marts[GENRE.bridge], marts[COUNTRY.bridge]
    ),
    "category_subtotals": lambda marts: breakdowns.compute_category_subtotals(
        _get_movies(marts)
    ),
    "top_movies_per_genre_decade": lambda marts: ratings.get_top_rated_per_genre_and_decade(
        _get_movies(marts)
    ),
    "rating_source_agreement": lambda marts: ratings.compare_rating_sources(
        _get_movies(marts)
    ),
    "language_share_by_era": lambda marts: origins.compute_language_shares(
        _get_movies(marts)
    ),
    "country_coproductions": lambda marts: origins.aggregate_coproductions(
        _get_movies(marts)
    ),
    "actor_careers": lambda marts: _join_dimension_key(
        marts, ACTOR, people.summarize_actor_careers(_get_movies(marts))
    ),
    "director_actor_collaborations": lambda marts: people.aggregate_collaborations(
        _get_movies(marts)
    ),
}


def write_reports(
    warehouse: Warehouse, names: Sequence[str] = tuple(REPORTS)
) -> Relations:
    """Overwrite the `reports/<name>` tables from a single build and return the written tables."""
    marts, names = read_marts(warehouse), list(dict.fromkeys(names))

    def write_report(name: str) -> DataFrame:
        return warehouse.replace(f"reports/{name}", REPORTS[name](marts))

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, [partial(write_report, n) for n in names]
            ),
        )
    )


def compute_control_totals(reports: Relations) -> DataFrame:
    """Return (report, column_name, row_count, filled_rows, total) for every numeric column."""

    def summarize_report(name: str, df: DataFrame) -> DataFrame:
        struct_exprs = ", ".join(
            f"""struct('{field.name}' AS column_name, count(*) AS row_count,
                count({field.name}) AS filled_rows, sum(double({field.name})) AS total)"""
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        )
        aggregated = df.selectExpr(f"array({struct_exprs}) AS lines")
        return aggregated.select(lit(name).alias("report"), inline("lines"))

    return union_all(summarize_report(*report) for report in reports.items())
