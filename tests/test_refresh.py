from datetime import datetime

import pytest

from reelmart.ingest.loading import reload_raw_table
from reelmart.plans import layers, queries
from reelmart.plans.refresh import DailyRefresh, RetriesExhausted, RunLog, RunSuperseded
from reelmart.sources.tables import read_table
from reelmart.sources.warehouse import Warehouse
from reelmart.specs import build_spec_sql
from tests.support import assert_matches_sql, create_df, collect_sorted, run_sql

RUN_TIME = datetime(2025, 3, 21, 6)
LOADED_RAW_SQL = f"SELECT *, TIMESTAMP '{RUN_TIME}' AS loaded_at FROM ({build_spec_sql('loaded_raw_table')})"


class FailingWarehouse(Warehouse):
    def replace(self, name, df):
        if name == "bridge_movie_actor":
            raise OSError("made-up outage")
        return super().replace(name, df)


def get_expected_rows(spec_name, data_dir):
    return run_sql(build_spec_sql(spec_name), data_dir, movies_raw=LOADED_RAW_SQL)[1]


def test_summary_covers_all_17_relations(spark, odd_dir):
    raw_count, _, _, movie_count, *_ = get_expected_rows("staging_balance", odd_dir)[0]
    row_counts = {
        name: count
        for name, count, _ in get_expected_rows("star_schema_sizes", odd_dir)
    } | {
        "movies_raw": raw_count,
        "stg_movies_cleaned": movie_count,
        "stg_movies_enriched": movie_count,
        "data_quality_report": 13,
    }
    failed_models = [
        row[0]
        for row in get_expected_rows("all_test_outcomes", odd_dir)
        if row[-1] == "FAIL"
    ]
    summary = collect_sorted(queries.daily_refresh(spark, odd_dir))
    assert summary == sorted(
        (name, count, failed_models.count(name)) for name, count in row_counts.items()
    )


def test_empty_input_still_publishes_all_relations(spark, empty_dir):
    summary = collect_sorted(queries.daily_refresh(spark, empty_dir))
    assert len(summary) == 17
    assert [row for row in summary if row[1:] != (0, 0)] == [
        ("data_quality_report", 13, 1),
        ("dim_movies", 0, 1),
    ]


def test_failed_run_resumes_from_persisted_state(spark, warehouse, odd_dir):
    lines_df = read_table(spark, odd_dir, "landing_lines")
    failing_warehouse = FailingWarehouse(spark, warehouse.root)
    with pytest.raises(OSError, match="outage"):
        DailyRefresh(lambda: lines_df, failing_warehouse, run_time=RUN_TIME).run()

    # A new session has no temp views, and pytest.fail ensures the source is not read again.
    restarted_warehouse = Warehouse(spark.newSession(), warehouse.root)
    resumed_job = DailyRefresh(pytest.fail, restarted_warehouse, run_time=RUN_TIME)
    assert resumed_job.run() is False

    raw_count, _, _, movie_count, *_ = get_expected_rows("staging_balance", odd_dir)[0]
    assert collect_sorted(resumed_job.run_log.tasks()) == [
        ("land", 1, lines_df.count()),
        ("load", 1, raw_count),
        (
            "marts",
            2,
            sum(
                count for _, count, _ in get_expected_rows("star_schema_sizes", odd_dir)
            ),
        ),
        ("staging", 1, movie_count),
        (
            "tests",
            1,
            [row[-1] for row in get_expected_rows("all_test_outcomes", odd_dir)].count(
                "FAIL"
            ),
        ),
    ]
    for name, df in layers.read_marts(warehouse).items():
        assert_matches_sql(df, build_spec_sql(name), odd_dir, movies_raw=LOADED_RAW_SQL)


def test_refresh_is_idempotent(spark, warehouse, odd_dir):
    summaries = []
    for _ in range(2):
        job = DailyRefresh(
            lambda: read_table(spark, odd_dir, "landing_lines"), warehouse
        )
        job.run()
        summaries.append(collect_sorted(job.summary()))
    assert summaries[0] == summaries[1]


def test_task_allows_one_retry_per_run(warehouse):
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            RunLog(warehouse, RUN_TIME).run_once("load", lambda: 1 // 0)
    with pytest.raises(RetriesExhausted):
        RunLog(warehouse, RUN_TIME).run_once("load", lambda: 1)
    assert collect_sorted(RunLog(warehouse, RUN_TIME).tasks()) == [("load", 2, None)]

    next_day_log = RunLog(warehouse, datetime(2025, 3, 22, 6))
    next_day_log.run_once("load", lambda: 5)
    assert collect_sorted(next_day_log.tasks()) == [("load", 1, 5)]


def test_failed_run_does_not_resume_after_newer_load(spark, warehouse):
    def create_lines_df(title):
        return create_df(spark, [(1, 2, f"1,{title},2000" + "," * 11)], "landing_lines")

    failing_warehouse = FailingWarehouse(spark, warehouse.root)
    with pytest.raises(OSError, match="outage"):
        DailyRefresh(
            lambda: create_lines_df("Day One"), failing_warehouse, run_time=RUN_TIME
        ).run()
    reload_raw_table(create_lines_df("Day Two"), warehouse)
    with pytest.raises(RunSuperseded):
        DailyRefresh(pytest.fail, warehouse, run_time=RUN_TIME).run()
    with pytest.raises(FileNotFoundError, match="No build"):
        layers.read_marts(warehouse)
