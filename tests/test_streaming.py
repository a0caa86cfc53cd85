"""Tests for streaming jobs, including a crash after a micro-batch write to force a replay."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from reelmart.ingest.loading import read_raw_table, reload_raw_table
from reelmart.plans.inputs import read_raw
from reelmart.plans.staging import clean_movies
from reelmart.sources.tables import read_table
from reelmart.specs import build_spec_sql
from reelmart.streaming.corrections import CatalogueMerger, LiveDecadeReport
from reelmart.streaming.entries import BestEntries, LineLoader
from reelmart.streaming.monitors import HourlyQuality, UnknownNames
from tests.support import assert_matches_sql, make_raw_row, create_df, collect_sorted

SPECS_BY_JOB = {
    LineLoader: "loaded_lines",
    BestEntries: "best_entries",
    CatalogueMerger: "merged_movies",
    LiveDecadeReport: "corrected_box_office_by_decade",
    HourlyQuality: "hourly_quality",
    UnknownNames: "unknown_names",
}


@pytest.mark.parametrize("job_type", SPECS_BY_JOB, ids=lambda job_type: job_type.name)
def test_batch_replay_is_idempotent(spark, warehouse, odd_dir, job_type):
    class CrashingJob(job_type):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise OSError("made-up crash")

    input_df = read_table(spark, odd_dir, job_type.input_table)
    # Alternate rows so that duplicates and a movie's out-of-order updates span different batches.
    in_first_batch = col("_metadata.row_index") % 2 == 0
    source_dir = warehouse.path("inbox")
    input_df.filter(in_first_batch).write.parquet(source_dir)
    job_type(warehouse).prepare(lambda: read_raw(spark, odd_dir)).drain(
        source_dir, partitions=2
    )
    input_df.filter(~in_first_batch).write.parquet(source_dir, mode="append")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(warehouse).drain(source_dir)
    job = job_type(warehouse).prepare(lambda: read_raw(spark, odd_dir))
    job.drain(source_dir)

    assert_matches_sql(job.result(), build_spec_sql(SPECS_BY_JOB[job_type]), odd_dir)
    if job_type is LineLoader:
        assert_matches_sql(job.quarantine(), build_spec_sql("load_rejects"), odd_dir)


def test_running_job_updates_table_without_changing_session_config(spark, warehouse):
    source_dir = warehouse.path("inbox")
    job = BestEntries(warehouse)
    original_conf = spark.conf.getAll
    create_df(
        spark, [make_raw_row(5, "A"), make_raw_row(6, "B")], "movies_raw"
    ).write.parquet(source_dir)
    query = job.start(source_dir, partitions=2, processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted(job.result(), "movie_id", "entries") == [(5, 1), (6, 1)]
        next_batch_df = create_df(
            spark, [make_raw_row(1, "A (dup)"), make_raw_row(9, "B")], "movies_raw"
        )
        next_batch_df.write.parquet(source_dir, mode="append")
        # The first call may return based on a file listing that began before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted(job.result(), "movie_id", "entries") == [(1, 2), (6, 2)]
        state_metrics = query.lastProgress["stateOperators"][0]
    finally:
        query.stop()
    assert (
        state_metrics["numShufflePartitions"] == 2
        and "rocksdbPutCount" in state_metrics["customMetrics"]
    )
    assert spark.conf.getAll == original_conf


def test_streamed_lines_appear_in_raw_table_until_next_full_load(spark, warehouse):
    def create_lines_df(rank, title):
        return create_df(
            spark, [(rank, 2, f"{rank},{title},2000" + "," * 11)], "landing_lines"
        )

    reload_raw_table(create_lines_df(1, "Loaded"), warehouse)
    create_lines_df(2, "Streamed").write.parquet(warehouse.path("inbox"))
    LineLoader(warehouse).drain(warehouse.path("inbox"))
    cleaned_df = clean_movies(read_raw_table(warehouse)).filter("loaded_at IS NOT NULL")
    assert collect_sorted(cleaned_df, "movie_title") == [("Loaded",), ("Streamed",)]
    reload_raw_table(create_lines_df(3, "Next"), warehouse)
    assert collect_sorted(read_raw_table(warehouse), "title") == [("Next",)]
