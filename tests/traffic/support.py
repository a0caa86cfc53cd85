"""Synthetic movie datasets and helpers for measuring a job's shuffle size."""

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.graph.costars import CostarGraph
from tests.support import make_raw_row, create_df, collect_sorted

LONG_TITLE_LENGTH = 2000


def generate_raw_rows(count: int, title_length: int = 16) -> list[dict]:
    """Generate raw rows with incompressible titles and actors mostly in clusters of twenty."""
    rng = random.Random(count)
    num_clusters = count // 40

    def sample_names(prefix: str, pool_size: int, sample_size: int) -> str:
        return "|".join(
            f"{prefix} {number}" for number in rng.sample(range(pool_size), sample_size)
        )

    return [
        make_raw_row(
            rank,
            rng.randbytes(title_length // 2).hex(),
            genres=sample_names("Genre", 20, 3),
            director=sample_names(f"Director {rank // 40}", 4, 1),
            main_actors=sample_names(f"Actor {rank // 40}", 20, 3)
            + "|"
            + sample_names(f"Actor {rng.randrange(num_clusters)}", 20, rank % 4 == 0),
            country=sample_names("Country", 15, 2),
            language=sample_names("Language", 10, 1),
        )
        for rank in range(count)
    ]


def costar_links(spark: SparkSession, num_movies: int) -> DataFrame:
    """Return the materialized co-star edges for `num_movies` rows from `generate_raw_rows`."""
    casts = [(row["main_actors"],) for row in generate_raw_rows(num_movies)]
    return CostarGraph(create_df(spark, casts, "actors_raw string")).links()


def run_and_measure_shuffle(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run the job and return its sorted rows and the size in bytes of its shuffle files.

    Requires a local session, since the sizes are read from the local disk.
    """
    local_dirs = list(spark._jsc.sc().env().blockManager().getLocalDiskDirs())

    def get_shuffle_file_sizes() -> dict[Path, int]:
        paths = (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        )
        return {path: size for path in paths if (size := _get_file_size(path))}

    existing_files = get_shuffle_file_sizes()
    rows = collect_sorted(job())
    return rows, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def _get_file_size(path: Path) -> int:
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0
