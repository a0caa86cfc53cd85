"""Numeric column expressions with explicit null handling."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, try_subtract, when

from reelmart.functions import ColumnOrName, as_column

# The smallest positive float, so `>= MIN_POSITIVE_FLOAT` is equivalent to `> 0`.
MIN_POSITIVE_FLOAT = math.nextafter(0.0, 1.0)


@dataclass(frozen=True)
class ThresholdBucketizer:
    """Maps a number to the label of the first threshold it meets.

    `rungs` holds (inclusive lower bound, label) pairs in descending order.
    """

    rungs: tuple[tuple[float, str], ...]
    below: str
    missing: str | None = None

    def __call__(self, value: ColumnOrName) -> Column:
        """Return the bucket label. Nulls map to `missing` if it is set, otherwise to `below`."""
        value = as_column(value)
        bucket = when(value.isNull(), self.missing or self.below)
        for threshold, label in self.rungs:
            bucket = bucket.when(value >= threshold, label)
        return bucket.otherwise(self.below)

    def sql(self, value: str) -> str:
        """Return the equivalent CASE expression for the SQL expression `value`."""
        when_clauses = " ".join(
            f"WHEN {value} >= {threshold}D THEN '{label}'"
            for threshold, label in self.rungs
        )
        null_label = self.missing or self.below
        return f"CASE WHEN {value} IS NULL THEN '{null_label}' {when_clauses} ELSE '{self.below}' END"

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels that this bucketizer can return."""
        bucket_labels = (*(label for _, label in self.rungs), self.below)
        return (*bucket_labels, self.missing) if self.missing else bucket_labels


def decade(year: ColumnOrName) -> Column:
    """Round the year down to a multiple of ten using integer arithmetic (-1 gives -10)."""
    return try_subtract(year, pmod(year, lit(10)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)


def to_flag(condition: Column) -> Column:
    """Convert a condition to a summable flag: 1 if true, 0 if false or null."""
    return when(condition, 1).otherwise(0)


def count_non_null(*columns: ColumnOrName) -> Column:
    """Count how many of the columns are non-null in each row."""
    return reduce(
        operator.add, (as_column(column).isNotNull().cast("int") for column in columns)
    )


def all_non_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))
