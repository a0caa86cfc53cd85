"""Helpers for running NumPy code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reelmart.llm.arrays import slice_by_weight

T = TypeVar("T")

# Peak memory is roughly 20x this size, or 20x the size of any single text that exceeds it.
SLICE_BYTES = 4 * 1024**2


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text is never split."""
    for row_slice in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield texts[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one size-bounded slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it at every reference.
    return arrow_udf(process_batch, return_type).asNondeterministic()("text")


class WorkerCache(Generic[T]):
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *factory_args: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": factory_args})

    def get(self) -> T:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
