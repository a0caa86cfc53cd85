from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from reelmart.plans.inputs import read_raw
from reelmart.plans.layers import store_marts
from reelmart.plans.staging import clean_movies
from reelmart.session import changed_settings, run_concurrently
from reelmart.sources.scratch import Scratch, shared_folder, spill, temporary_spills
from reelmart.sources.versioned import VersionedTable
from tests.support import create_df, collect_sorted


def create_key_value_df(spark, **values):
    return create_df(spark, values.items(), "key string, value int")


def is_on_disk(table) -> bool:
    return all(Path(urlparse(file).path).exists() for file in table.inputFiles())


def test_temporary_spills_are_deleted_on_scope_exit_even_after_failure(spark):
    unscoped_df = spill(create_key_value_df(spark, a=1))
    with pytest.raises(OSError, match="made-up crash"), temporary_spills(spark):
        outer_df = spill(unscoped_df)
        with temporary_spills(spark):
            inner_dfs = run_concurrently(spark, [lambda: spill(outer_df)] * 2)
            assert all(map(is_on_disk, inner_dfs))
        assert is_on_disk(outer_df) and not any(map(is_on_disk, inner_dfs))
        raise OSError("made-up crash")
    assert not is_on_disk(outer_df)
    assert collect_sorted(spill(unscoped_df)) == [("a", 1)]


def test_mart_build_cleans_up_spill_files(spark, warehouse, odd_dir, own_scratch):
    tables = store_marts(clean_movies(read_raw(spark, odd_dir)), warehouse)
    assert list(own_scratch.iterdir()) == []
    assert tables["dim_actors"].count() > 0


def test_scratch_deletes_only_its_own_tables(spark):
    external_df = spill(spark.range(3))
    with Scratch(spark) as scratch:
        owned_df, count = scratch.spill_and_count(spark.range(5))
        scratch.release(external_df)
        assert count == 5 and is_on_disk(owned_df)
    assert is_on_disk(external_df) and not is_on_disk(owned_df)
    assert urlparse(shared_folder(spark)).path in external_df.inputFiles()[0]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_partial_write_is_unreadable_and_preserves_existing_table(spark, warehouse):
    failing_df = spark.range(1).select(raise_error("made-up failure").cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("t", failing_df)
    with pytest.raises(FileNotFoundError, match="not completely written"):
        warehouse.read("t", failing_df.schema)

    original_df = warehouse.replace("t", create_key_value_df(spark, a=0))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("t", failing_df)
    assert collect_sorted(warehouse.read("t")) == [("a", 0)]
    warehouse.replace("t", create_key_value_df(spark, b=1))
    assert (collect_sorted(original_df), collect_sorted(warehouse.read("t"))) == (
        [("a", 0)],
        [("b", 1)],
    )


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, warehouse):
    table = VersionedTable(warehouse, "t", ["key"], max_change_sets=2)
    table.replace(spark.range(400_000).selectExpr("'k' || id AS key", "0 AS value"))
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = table.read(
            only=create_key_value_df(spark, k7=0, k399999=0, absent=0)
        )
        assert sorted(lookup_df.collect()) == [("k399999", 0), ("k7", 0)]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000

    for value in (1, 2, 3):
        table.upsert(create_key_value_df(spark, k7=value, **{f"new{value}": value}))
    assert len(list(Path(warehouse.path("t")).glob("*-full"))) == 1
    changed_rows = collect_sorted(table.read().filter("value > 0"))
    assert changed_rows == [("k7", 3), ("new1", 1), ("new2", 2), ("new3", 3)]


def test_all_versions_remain_readable_after_compaction(spark, warehouse):
    table = VersionedTable(warehouse, "t", ["key"], max_change_sets=2)
    changes = [{"a": 0, "b": 0}, {"a": 1}, {"a": 2, "c": 2}, {}, {"b": 4}, {"c": 5}]
    assert [
        table.upsert(create_key_value_df(spark, **change)) for change in changes
    ] == list(range(6))

    reopened_table = VersionedTable(warehouse, "t", ["key"])
    expected = {}
    for version, change in enumerate(changes):
        expected |= change
        assert dict(collect_sorted(reopened_table.read(version))) == expected
    assert collect_sorted(reopened_table.changes(2)) == [("a", 2), ("c", 2)]
    assert collect_sorted(
        reopened_table.read(5, only=create_key_value_df(spark, a=0, c=0, z=0))
    ) == [("a", 2), ("c", 5)]
    assert len({Path(file).parent for file in reopened_table.read().inputFiles()}) == 2


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    table = VersionedTable(warehouse, "t", ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(create_key_value_df(spark, a=0))
    with pytest.raises(Exception, match="made-up failure"):
        error_expr = raise_error("made-up failure").cast("int")
        table.upsert(create_key_value_df(spark, a=1).withColumn("value", error_expr))
    assert collect_sorted(table.read()) == [("a", 0)]

    # Simulate a crash during commit, which leaves data files without a _SUCCESS marker.
    table.upsert(create_key_value_df(spark, a=2))
    next(Path(warehouse.path("t")).glob("*-changes/_SUCCESS")).unlink()
    assert collect_sorted(table.read()) == [("a", 0)]
    assert table.upsert(create_key_value_df(spark, b=3)) == 1
    assert collect_sorted(table.read()) == [("a", 0), ("b", 3)]
