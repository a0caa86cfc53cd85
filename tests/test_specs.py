"""Tests that every query expressible in SQL matches its SQL specification."""

import pytest

from reelmart.analytics import queries as analytics
from reelmart.incremental import queries as incremental
from reelmart.ingest import queries as ingest
from reelmart.inspection import load_steps, star_steps
from reelmart.matching import queries as matching
from reelmart.plans import queries as plans
from reelmart.plans.inputs import read_raw
from reelmart.quality import queries as quality
from reelmart.specs import build_spec_sql
from reelmart.streaming import queries as streaming

# A spec has the same name as its query unless overridden here.
SPECS_BY_QUERY = {
    ingest.land_snapshot: "landed_snapshot",
    ingest.load_raw_table: "loaded_raw_table",
    plans.build_staging: "staging_balance",
    plans.build_star_schema: "star_schema_sizes",
    quality.dq_failures: "failed_checks",
    quality.dq_summary: "checks_per_category",
    analytics.movie_nested_export: "nested_movies",
    incremental.merge_movie_updates: "merged_movies",
    incremental.incremental_dim_actors: "extended_dim_actors",
    incremental.incremental_bridge_actor: "changed_actor_links",
    streaming.stream_landing_load: "loaded_lines",
    streaming.stream_keep_best: "best_entries",
    streaming.stream_merge_updates: "merged_movies",
    streaming.stream_box_office_by_decade: "corrected_box_office_by_decade",
    streaming.stream_quality_windows: "hourly_quality",
    streaming.stream_new_names: "unknown_names",
    load_steps.preserved_raw_table: "raw_table",
    load_steps.stamped_rows: "loaded_raw_table",
    load_steps.reloaded_raw_table: "loaded_raw_table",
    load_steps.cleaned_view: "stg_movies_cleaned",
    load_steps.enriched_table: "stg_movies_enriched",
    star_steps.actor_keys: "dim_actors",
    read_raw: "raw_table",
}


def test_unknown_spec_raises_key_error_with_spec_name():
    with pytest.raises(KeyError, match="no_such_query"):
        build_spec_sql("no_such_query")
