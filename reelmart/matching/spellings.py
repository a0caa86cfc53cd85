"""Find dimension members that differ only in case. They split totals and fan out director links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct

from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import explode_lists
from reelmart.plans.marts import DIMENSION_LISTS
from reelmart.sources.scratch import checkpoint, spill


def find_case_conflicts(movies: DataFrame) -> DataFrame:
    """Return each conflicting member with its movie count, variant count and most used spelling."""
    names = explode_lists(movies, [], DIMENSION_LISTS, "dimension", "name", once=True)
    members = names.groupBy("dimension", "name").agg(count("*").alias("movies"))
    members = checkpoint(members.withColumn("folded", lower("name")))
    groups = members.groupBy("folded", "dimension").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("movies"), "name"))["name"].alias("preferred_name"),
    )
    conflicts = spill(groups.filter(col("spellings") > 1))
    return lookup_join(members, conflicts, ["folded", "dimension"]).drop("folded")
