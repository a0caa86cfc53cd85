"""Tests for physical plan properties that query results on small datasets cannot verify."""

import re

import pytest

from reelmart.analytics import queries as analytics
from reelmart.ingest import loading
from reelmart.operators.joins import repeated_lookups
from reelmart.operators.numbering import number_rows
from reelmart.plans import layers, staging
from reelmart.plans.inputs import read_raw
from reelmart.quality import suite
from reelmart.quality.queries import data_quality_report
from reelmart.sources.scratch import spill
from reelmart.sources.tables import read_table
from tests.support import collect_sorted, get_sample_dir


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def list_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children listed before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, odd_dir, explain):
    plan = explain(staging.clean_movies(read_raw(spark, odd_dir)))
    operators = list_plan_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "PushedFilters: [IsNotNull(rank), IsNotNull(title), IsNotNull(year)]" in plan


@pytest.mark.parametrize(
    "report",
    [analytics.box_office_by_decade, analytics.category_subtotals, data_quality_report],
)
def test_measure_reports_prune_list_columns(spark, odd_dir, explain, report):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", explain(report(spark, odd_dir))))
    read_columns = set(re.findall(r"(\w+):", schemas))
    assert "imdb_rating" in read_columns and not read_columns & set(
        staging.LIST_COLUMNS.values()
    )


def test_snapshot_filter_is_pushed_down_through_deduplication(spark, odd_dir, explain):
    snapshots_df = read_table(spark, odd_dir, "movie_snapshots")
    movies_df = staging.deduplicate_movies(
        snapshots_df, "movie_id", within=["snapshot_at"]
    )
    assert "EqualTo(snapshot_at" in explain(
        movies_df.filter("snapshot_at = '2025-02-19 06:00:00'")
    )


def test_load_splits_each_line_once_without_shuffle(spark, odd_dir, explain):
    plan = explain(loading.build_raw_rows(read_table(spark, odd_dir, "landing_lines")))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in list_plan_operators(plan)


def test_parsing_repartitions_only_single_task_input(spark, explain, monkeypatch):
    lines_df = read_table(spark, get_sample_dir("sf0.1"), "landing_lines")
    repartitioned_df = loading.select_valid_rows(loading.parse_lines(lines_df))
    monkeypatch.setattr("reelmart.sources.sizes.ONE_ROW_GROUP_BYTES", 1000)
    unshuffled_df = loading.select_valid_rows(loading.parse_lines(lines_df))
    assert ("Exchange" in list_plan_operators(explain(repartitioned_df))) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert "Exchange" not in list_plan_operators(explain(unshuffled_df))
    assert collect_sorted(repartitioned_df) == collect_sorted(unshuffled_df)


def test_row_numbering_avoids_window_and_shuffle(spark, explain, as_if_large):
    operators = list_plan_operators(
        explain(number_rows(spark.range(100), ["id"], "number"))
    )
    assert not {"Window", "Exchange"} & set(operators)


def test_mart_rules_scan_each_table_once(spark, odd_dir, warehouse, explain):
    tables = layers.store_marts(
        spill(staging.clean_movies(read_raw(spark, odd_dir))), warehouse
    )
    operators = list_plan_operators(
        explain(suite.evaluate_rules(suite.MART_RULES, tables))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (len(tables), 2)


def test_repeated_lookups_do_not_reshuffle_cached_side(spark, explain, as_if_large):
    with repeated_lookups(spill(spark.range(50_000)), ["id"]) as join:
        assert join(spark.range(5)).count() == 5
        plan_tree = explain(join(spark.range(100))).split("\n\n")[0]
    assert "Exchange" not in plan_tree[: plan_tree.index("InMemoryTableScan")]
