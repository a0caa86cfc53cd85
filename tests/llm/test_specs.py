"""Compare the corpus queries on full sample tables with the SQL specs for their exact columns."""

import pytest

from reelmart.llm import queries
from reelmart.specs import build_spec_sql
from tests.support import assert_same_rows, collect_sorted, run_sql, get_sample_dir

QUERIES_BY_SPEC = {
    "benchmark_overlap": queries.benchmark_contamination,
    "repetition_counts": queries.repetition_coverage,
    "similar_document_groups": queries.jaccard_join,
    "unigram_scores": queries.language_model_scores,
}


@pytest.mark.parametrize("name", QUERIES_BY_SPEC)
def test_leading_columns_match_sql_spec(spark, name):
    data_dir = get_sample_dir("sf0.01")
    tables = {
        table: f"FROM '{data_dir}/{table}.parquet'"
        for table in ("documents", "benchmark")
    }
    columns, expected = run_sql(build_spec_sql(name), data_dir, **tables)
    result_df = QUERIES_BY_SPEC[name](spark, data_dir)
    assert result_df.dtypes[: len(columns)] == columns
    assert_same_rows(collect_sorted(result_df, *dict(columns)), expected)
