"""Build lookup dimensions with dense surrogate keys and resolve names to those keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import number_rows


def assign_surrogate_keys(df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Return (key, name) for each distinct name, with keys 1 to N in code point order."""
    return number_rows(df.select(name_col).distinct(), [name_col], key_col)


def build_new_members(
    df: DataFrame, dim_df: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Return (key, name) for names missing from `dim_df`, continuing from its maximum key."""
    max_key = dim_df.agg(F.max(key_col)).first()[0] or 0
    new_names = df.select(name_col).distinct().join(dim_df, name_col, "left_anti")
    return number_rows(new_names, [name_col], key_col, start=max_key + 1)


def lookup_surrogate_keys(
    df: DataFrame,
    dim_df: DataFrame,
    key_col: str,
    name_col: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Add the surrogate key to each row by joining to the stored dimension on name.

    With `ignore_case`, a row keeps its original spelling and is repeated for every dimension
    member with the same lowercase name.
    """
    if not ignore_case:
        return lookup_join(df, dim_df.select(key_col, name_col), [name_col])
    lowercase_name = lower(name_col).alias("_folded")
    joined = lookup_join(
        df.select("*", lowercase_name),
        dim_df.select(key_col, lowercase_name),
        ["_folded"],
    )
    return joined.drop("_folded")
