from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session, changed_settings
from reelmart.sources import scratch
from reelmart.sources.warehouse import Warehouse
from tests.odd_rows import write_sample_with_edge_cases
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST and a half-hour offset to expose time-zone-dependent results.
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing so small data gets large-data plans."""
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def own_scratch(spark: SparkSession, tmp_path, monkeypatch) -> Path:
    """Return a per-test scratch directory, isolated from other applications' spill files."""
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return tmp_path / "reelmart"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sample_with_edge_cases(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
