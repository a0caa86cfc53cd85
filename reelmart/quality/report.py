"""The 13-check data quality report for the staging layer. Failed checks never stop a run."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

# The expected number of distinct movies in the chart.
EXPECTED_MOVIE_COUNT = 95

# The valid range of each rating, inclusive.
RATING_RANGES = {
    "imdb_rating": (0, 10),
    "rotten_tomatoes_pct": (0, 100),
    "metacritic_score": (0, 100),
}

# Report categories, in display order.
CATEGORIES = (
    "Row Counts",
    "NULL Checks",
    "Duplicates",
    "Range Checks",
    "Statistics",
    "Enrichment",
)
STATUSES = ("PASS", "FAIL", "INFO")
REQUIRED_COLUMNS = ("movie_id", "movie_title", "release_year")
CHECKED_COLUMNS = (*REQUIRED_COLUMNS, "imdb_rating", "rotten_tomatoes_pct")

CATEGORY_ORDER_SQL = f"array_position(array{CATEGORIES}, category)"
STATUS_SQL = "if(category = 'Statistics', 'INFO', if(value = expected, 'PASS', 'FAIL'))"
# Round off floating-point summation error first so it can't affect how an exact half is rounded.
ROUNDED_MEAN_SQL = "round(round(avg({}), 10), 2)"


class Check(NamedTuple):
    """One row of the report: a SQL aggregate and its expected value."""

    category: str
    name: str
    measure: str
    expected: float


def on_scale(rating: str) -> Column:
    """Return whether a rating is within its valid range, or null if the rating is null."""
    return col(rating).between(*RATING_RANGES[rating])


def has_out_of_range_rating() -> Column:
    """Return whether the IMDb or Rotten Tomatoes rating is outside its valid range."""
    return ~on_scale("imdb_rating") | ~on_scale("rotten_tomatoes_pct")


def build_quality_report(
    cleaned: DataFrame, enriched: DataFrame, expected_movies: int = EXPECTED_MOVIE_COUNT
) -> DataFrame:
    """Return (category, check_name, value, expected, status), scanning each relation once."""
    cleaned_results, enriched_results = (
        df.selectExpr(f"{_report_rows_sql(checks)} AS lines").selectExpr(
            "inline(lines)"
        )
        for df, checks in zip((cleaned, enriched), _build_checks(expected_movies))
    )
    report = cleaned_results.union(enriched_results).selectExpr(
        "*", f"{STATUS_SQL} AS status"
    )
    return report.orderBy(expr(CATEGORY_ORDER_SQL), "check_name")


def report_sql(
    cleaned: str, enriched: str, expected_movies: int = EXPECTED_MOVIE_COUNT
) -> str:
    """Return the SQL equivalent of `build_quality_report` for two named relations."""
    union_sql = " UNION ALL ".join(
        f"SELECT inline(lines) FROM (SELECT {_report_rows_sql(checks)} AS lines FROM {relation})"
        for relation, checks in zip((cleaned, enriched), _build_checks(expected_movies))
    )
    return f"SELECT *, {STATUS_SQL} AS status FROM ({union_sql}) ORDER BY {CATEGORY_ORDER_SQL}, check_name"


def rounded_mean(column: str) -> Column:
    """Return the column's mean, rounded to two decimal places."""
    return expr(ROUNDED_MEAN_SQL.format(column))


def _build_checks(expected_movies: int) -> tuple[list[Check], list[Check]]:
    """Return the checks for the cleaned movies and the checks for the enriched movies."""

    def count_out_of_range_sql(rating: str) -> str:
        lower, upper = RATING_RANGES[rating]
        return f"count_if({rating} NOT BETWEEN {lower} AND {upper})"

    return [
        Check("Row Counts", "Total Rows (Cleaned)", "count(*)", expected_movies),
        *(
            Check("NULL Checks", f"NULL {c}", f"count_if({c} IS NULL)", 0)
            for c in REQUIRED_COLUMNS
        ),
        Check(
            "Duplicates", "Duplicate movie_id", "count(*) - count(DISTINCT movie_id)", 0
        ),
        Check(
            "Range Checks",
            "IMDb Range (0-10)",
            count_out_of_range_sql("imdb_rating"),
            0,
        ),
        Check(
            "Range Checks",
            "RT Range (0-100)",
            count_out_of_range_sql("rotten_tomatoes_pct"),
            0,
        ),
        Check("Statistics", "Min IMDb", "round(min(imdb_rating), 2)", 7),
        Check("Statistics", "Max IMDb", "round(max(imdb_rating), 2)", 10),
        Check("Statistics", "Avg IMDb", ROUNDED_MEAN_SQL.format("imdb_rating"), 8),
    ], [
        Check("Row Counts", "Total Rows (Enriched)", "count(*)", expected_movies),
        Check(
            "Enrichment", "Rating Category", "count(rating_category)", expected_movies
        ),
        Check("Enrichment", "Decade Populated", "count(decade)", expected_movies),
    ]


def _report_rows_sql(checks: list[Check]) -> str:
    structs = ", ".join(
        f"""struct('{category}' AS category, '{name}' AS check_name,
            double({measure}) AS value, double({expected}) AS expected)"""
        for category, name, measure, expected in checks
    )
    return f"array({structs})"


def failed_checks(report: DataFrame) -> DataFrame:
    """Return the report rows with status FAIL."""
    return report.filter(col("status") == "FAIL")


def summarize_by_category(report: DataFrame) -> DataFrame:
    """Count passed and failed checks per category, excluding INFO checks."""
    status = col("status")
    per_category = report.filter(status != "INFO").groupBy("category")
    return per_category.agg(
        count_if(status == "PASS").alias("passed"),
        count_if(status == "FAIL").alias("failed"),
    )
