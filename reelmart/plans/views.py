"""The staging layer in Spark SQL, because a catalog can only persist a view as SQL text.

It shares its column lists and classifiers with `staging` and is tested to return the same rows.
"""

from reelmart.functions.measures import ThresholdBucketizer
from reelmart.functions.text import DUPLICATE_MARKER_PATTERN
from reelmart.plans.classes import UNKNOWN
from reelmart.plans.staging import (
    AMOUNT_COLUMNS,
    CLASSIFIERS,
    LIST_COLUMNS,
    MOVIE_KEY,
    DEDUP_ORDER_COLUMNS,
    RATING_COLUMNS,
)
from reelmart.quality.report import report_sql


def build_staging_view_sql(
    raw_table: str, schema: str, expected_movies: int
) -> dict[str, str]:
    """Return the SQL query for each view in `schema`, in dependency order."""
    cleaned_view = f"{schema}.stg_movies_cleaned"
    enriched_view = f"{schema}.stg_movies_enriched"
    return {
        "stg_movies_cleaned": _cleaned_view_sql(raw_table),
        "stg_movies_enriched": _enriched_view_sql(cleaned_view),
        "data_quality_report": report_sql(cleaned_view, enriched_view, expected_movies),
    }


def _cleaned_view_sql(raw_table: str) -> str:
    list_exprs = (
        f"nullif(trim({source}), '') AS {name}" for name, source in LIST_COLUMNS.items()
    )
    order_by = (f"{name} NULLS LAST" for name in DEDUP_ORDER_COLUMNS)
    return f"""
        WITH entries AS (
            SELECT rank AS movie_id,
                trim(regexp_replace(title, r'{DUPLICATE_MARKER_PATTERN}', '')) AS movie_title,
                year AS release_year, {", ".join((*RATING_COLUMNS, *AMOUNT_COLUMNS, *list_exprs))}, loaded_at
            FROM {raw_table}
            WHERE rank IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL
        ), ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(MOVIE_KEY)} ORDER BY {", ".join(order_by)}) AS place
            FROM entries
        )
        SELECT * EXCEPT (place), convert_timezone('UTC', localtimestamp()) AS dbt_updated_at
        FROM ranked WHERE place = 1"""


def _enriched_view_sql(cleaned_view: str) -> str:
    def coalesce_amount(name: str) -> str:
        return f"coalesce({name}, 0)" if name in AMOUNT_COLUMNS else name

    numeric_cols = (
        "runtime_mins",
        "oscars_won",
        *RATING_COLUMNS,
        "box_office_millions",
    )
    category_exprs = {
        name: (
            classifier.sql(coalesce_amount(source))
            if isinstance(classifier, ThresholdBucketizer)
            else _decade_sql(source)
        )
        for name, (source, classifier) in CLASSIFIERS.items()
    }
    column_exprs = {
        **{name: name for name in ("movie_id", *MOVIE_KEY)},
        **{
            n: f"coalesce({n}_raw, '{UNKNOWN}')"
            for n in ("director", "country", "language")
        },
        **{name: name for name in ("genres_raw", "actors_raw")},
        **{f"{name}_list": f"{name}_raw" for name in ("country", "language")},
        **{name: coalesce_amount(name) for name in numeric_cols},
        **category_exprs,
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return f"SELECT {select_list}, loaded_at, dbt_updated_at FROM {cleaned_view}"


def _decade_sql(year_col: str) -> str:
    return f"{year_col} - pmod({year_col}, 10)"
