"""Registry of built-in queries by name. Each takes a SparkSession and the input data directory."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import queries as analytics
from reelmart.graph import queries as graph
from reelmart.history import queries as history
from reelmart.incremental import queries as incremental
from reelmart.ingest import queries as ingest
from reelmart.inspection import (
    cleaning_steps,
    derived_columns,
    figures,
    load_steps,
    star_steps,
)
from reelmart.matching import queries as matching
from reelmart.ml import queries as ml
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    ingest,
    plans,
    quality,
    analytics,
    history,
    incremental,
    streaming,
    matching,
    graph,
    ml,
)
STEP_MODULES = (load_steps, cleaning_steps, derived_columns, star_steps, figures)


def discover_queries() -> dict[str, Query]:
    """Return every public function in the query modules, keyed by `<package>.<function>`."""
    return {
        f"{module.__name__.split('.')[1]}.{name}": query
        for module in (*JOB_MODULES, *STEP_MODULES)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
