"""The daily job: land, load, staging, marts, tests.

Scheduling is left to the orchestrator; the job only makes reruns safe. It logs each task's
attempts and outcome in the warehouse, keyed by run time, and a rerun with the same run time
resumes from the first unfinished task. It refuses to resume if another run has since
overwritten the output of the finished tasks.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmart.functions.clock import in_utc
from reelmart.ingest import landing, loading
from reelmart.plans import layers, staging
from reelmart.quality import suite
from reelmart.quality.report import EXPECTED_MOVIE_COUNT
from reelmart.sources.filesystem import create_file, glob_paths
from reelmart.sources.scratch import temporary_spills
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2
CLEANED_TABLE = "stg_movies_cleaned"
STORED_TABLES = {
    "load": loading.RAW_TABLE,
    "staging": CLEANED_TABLE,
    "tests": suite.OUTCOME_TABLE,
}


class RetriesExhausted(RuntimeError):
    """A task has exhausted its retries. Fix the cause and start a run with a new run time."""


class RunSuperseded(RuntimeError):
    """An interrupted run's output has been overwritten. Start a run with a new run time."""


class RunLog:
    """Append-only log of one run's task events, each stored as a small immutable JSON file."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._spark = warehouse.spark
        self.run_id = f"{run_time:%Y%m%d_%H%M%S_%f}"
        self._folder = warehouse.path(f"runs/{self.run_id}")

    def is_finished(self, task: str) -> bool:
        """Return whether any attempt in this run has finished the task."""
        return self._count(task, "finished") > 0

    def run_once(self, task: str, task_fn: Callable[[], int]) -> None:
        """Run `task_fn` and log the metric it returns, unless the task has already finished."""
        if self.is_finished(task):
            log.info("Task %s is already finished", task)
            return
        attempt = self._count(task, "started") + 1
        if attempt > MAX_ATTEMPTS:
            raise RetriesExhausted(
                f"Task {task} failed {MAX_ATTEMPTS} times; see {self._folder}"
            )
        self._note(task, attempt, "started")
        try:
            with temporary_spills(self._spark):
                metric = task_fn()
        except Exception as error:
            self._note(task, attempt, "failed", error=repr(error))
            raise
        self._note(task, attempt, "finished", measure=metric)

    def tasks(self) -> DataFrame:
        """Return (task, attempts, measure), where `measure` is null until the task finishes."""
        events_df = self._spark.read.json(
            self._folder, "task string, attempt int, measure bigint"
        )
        return events_df.groupBy("task").agg(
            F.max("attempt").alias("attempts"), F.max("measure").alias("measure")
        )

    def _count(self, task: str, event: str) -> int:
        return len(glob_paths(self._spark, self._folder, f"{task}-*-{event}.json"))

    def _note(self, task: str, attempt: int, event: str, **details: object) -> None:
        entry = {
            "task": task,
            "attempt": attempt,
            "event": event,
            "at": str(in_utc()),
            **details,
        }
        log.info("%s", entry)
        create_file(
            self._spark,
            f"{self._folder}/{task}-{attempt}-{event}.json",
            json.dumps(entry),
        )


@dataclass
class DailyRefresh:
    """One run of the daily job. Each task reads only the persisted output of upstream tasks.

    `delivery` returns the day's (file_id, line_no, line) rows. It is not called once they land.
    """

    delivery: Callable[[], DataFrame]
    warehouse: Warehouse
    expected_movies: int = EXPECTED_MOVIE_COUNT
    run_time: datetime | None = None

    def __post_init__(self) -> None:
        self.run_time = in_utc(self.run_time)
        self.run_log = RunLog(self.warehouse, self.run_time)

    def run(self) -> bool:
        """Run the unfinished tasks in order and return whether all data tests passed.

        A task failure aborts the run. Malformed lines and failed data tests do not.
        """
        self._check_ownership()
        self.run_log.run_once("land", self._land)
        self.run_log.run_once("load", self._load)
        self.run_log.run_once("staging", self._publish_staging)
        self.run_log.run_once("marts", self._store_marts)
        self.run_log.run_once("tests", self._test)
        return suite.all_passed(suite.read_outcomes(self.warehouse))

    def summary(self) -> DataFrame:
        """Return (relation, row_count, failed_tests) per relation published by the finished run."""
        failed_tests_df = suite.get_failed_tests(suite.read_outcomes(self.warehouse))
        by_relation = failed_tests_df.groupBy(col("model").alias("relation"))
        failure_counts_df = by_relation.agg(count("*").alias("failed_tests"))
        return (
            layers.count_rows(self._published)
            .join(failure_counts_df, "relation", "left")
            .fillna(0)
        )

    def _land(self) -> int:
        return self._sign(
            "land", landing.land_delivery(self.delivery(), self.warehouse)
        )

    def _load(self) -> int:
        lines_df = landing.read_delivery(self.warehouse)
        return self._sign(
            "load", loading.reload_raw_table(lines_df, self.warehouse, self.run_time)
        )

    def _publish_staging(self) -> int:
        raw = loading.read_raw_table(self.warehouse)
        self.warehouse.replace(CLEANED_TABLE, staging.clean_movies(raw, self.run_time))
        return self._sign("staging", self._views[CLEANED_TABLE].count())

    def _store_marts(self) -> int:
        tables = layers.store_marts(
            self._views[CLEANED_TABLE], self.warehouse, self.run_time
        )
        return self._sign(
            "marts", layers.count_rows(tables).agg(F.sum("row_count")).first()[0]
        )

    def _test(self) -> int:
        results_df = suite.store_outcomes(
            self._published, self.warehouse, self.expected_movies
        )
        return self._sign("tests", suite.get_failed_tests(results_df).count())

    def _output(self, task: str) -> str:
        """Return the directory of the task's current output, regardless of which run wrote it."""
        if task == "land":
            return self.warehouse.path(landing.DELIVERY_PATH)
        if task == "marts":
            return layers.get_current_build(self.warehouse).root
        return self.warehouse.location(STORED_TABLES[task])

    def _sign(self, task: str, metric: int) -> int:
        create_file(self.warehouse.spark, f"{self._output(task)}/{self._signature}", "")
        return metric

    def _check_ownership(self) -> None:
        for task in filter(self.run_log.is_finished, ("land", "marts", *STORED_TABLES)):
            if not glob_paths(
                self.warehouse.spark, self._output(task), self._signature
            ):
                raise RunSuperseded(
                    f"The output of {task} is no longer that of {self.run_time}"
                )

    @property
    def _signature(self) -> str:
        return f"_run_{self.run_log.run_id}"

    @cached_property
    def _views(self) -> layers.Relations:
        """The staging views. They are session-scoped, so a resumed run recreates them on demand."""
        cleaned_df = self.warehouse.read(CLEANED_TABLE)
        return layers.publish_views(
            layers.build_staging_relations(cleaned_df, self.expected_movies)
        )

    @cached_property
    def _published(self) -> layers.Relations:
        raw = loading.read_raw_table(self.warehouse)
        return {
            loading.RAW_TABLE: raw,
            **self._views,
            **layers.read_marts(self.warehouse),
        }
