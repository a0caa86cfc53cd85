"""The box-office-by-decade report, updated incrementally after each merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from reelmart.functions.measures import decade
from reelmart.incremental.catalogue import ChangeSet
from reelmart.incremental.derived import DerivedTable
from reelmart.operators.reshape import union_all
from reelmart.sources.warehouse import Warehouse

# Totals are decimals because doubles accumulate rounding error as movies are added and removed.
# Any part of a value outside the decimal's range or scale is summed separately as a remainder.
AMOUNT, TOTAL = "decimal(24,9)", "decimal(38,9)"


class DecadeReport(DerivedTable):
    """Stores running sums and counts. Each merge subtracts the old rows and adds the new ones."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "box_office_by_decade", ["decade"])

    def read(self) -> DataFrame:
        """Return movie count, total box office, mean rating and total Oscars per non-empty decade."""
        totals = self._table.read().filter(col("movies") > 0)
        return totals.select(
            "decade",
            "movies",
            _combine_decimal_and_remainder("takings").alias("total_box_office"),
            try_divide(_combine_decimal_and_remainder("ratings"), "rated").alias(
                "avg_rating"
            ),
            "total_oscars",
        )

    def _build(self, movies: DataFrame) -> DataFrame:
        return _totals(_contributions(movies, 1))

    def _apply(self, change_set: ChangeSet) -> None:
        deltas = (
            _contributions(change_set.removed, -1),
            _contributions(change_set.added, 1),
        )
        self._table.replace(_totals(union_all([self._table.read(), *deltas])))


def _totals(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name != "decade")
    return df.groupBy("decade").agg(*sums)


def _contributions(movies: DataFrame, sign: int) -> DataFrame:
    def apply_sign(name: str) -> Column:
        return coalesce(name, lit(0)) * sign

    return movies.select(
        decade("release_year").alias("decade"),
        lit(sign).alias("movies"),
        (isnotnull("imdb_rating").cast("int") * sign).alias("rated"),
        apply_sign("oscars_won").alias("total_oscars"),
        *_split_decimal_and_remainder(apply_sign("box_office_millions"), "takings"),
        *_split_decimal_and_remainder(apply_sign("imdb_rating"), "ratings"),
    )


def _split_decimal_and_remainder(value: Column, name: str) -> list[Column]:
    decimal_value = coalesce(value.try_cast(AMOUNT), lit(0)).cast(TOTAL)
    return [
        decimal_value.alias(name),
        (value - decimal_value.cast("double")).alias(f"{name}_rest"),
    ]


def _combine_decimal_and_remainder(name: str) -> Column:
    return col(name).cast("double") + col(f"{name}_rest")
