import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reelmart.llm.tables import SCHEMAS
from reelmart.sources.scratch import spill
from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import create_df, collect_sorted

BENCHMARK_ITEM = generate_text(500, 30)


def write_inputs(spark, data_dir, documents, benchmark):
    for name, rows in (("documents", documents), ("benchmark", benchmark)):
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100), "en", "large" if n < 36 else None, None)
        for n in range(40)
    ]
    clean.append((None, generate_text(40, 100), None, "large", None))
    low_quality = [
        (100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        clean[0],
        (200, apply_random_edits(clean[1][1], 1, 1), "en", "large", None),
    ]
    contaminated = [
        (300, f"{generate_text(300, 100)} {BENCHMARK_ITEM}", "en", "large", None)
    ]
    data_dir = write_inputs(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        [(1, BENCHMARK_ITEM)],
    )

    extra_columns = {
        name: lit(1) for name in ("kept", "row", "id", "matches", "epoch", "n_tokens")
    }
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(extra_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(spill(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    for df, expected in zip(
        stage_dfs[1:], (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert collect_sorted(df.drop(*extra_columns)) == collect_sorted(
            create_df(spark, expected, SCHEMAS["documents"])
        )
    mixed_df, stored_df = stage_dfs[-2:]
    assert mixed_df.filter("source IS NULL").count() > 8
    assert mixed_df.count() == pytest.approx(len(clean), abs=1)
    assert collect_sorted(stored_df, "doc_id") == collect_sorted(mixed_df, "doc_id")


def test_run_retains_only_token_shards_and_result_in_scratch_dir(
    spark, tmp_path, own_scratch
):
    documents = [(n, generate_text(n, 100), "en", "web", None) for n in range(5)]
    result_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents, [(1, BENCHMARK_ITEM)])
    )
    remaining_prefixes = sorted(
        path.name.partition("-")[0] for path in own_scratch.iterdir()
    )
    assert remaining_prefixes == ["spill", "tokens"]
    assert collect_sorted(result_df, "doc_id") == [(n,) for n in range(5)]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
        )
        == []
    )
