import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelmart.llm.mixing import (
    MixtureConfig,
    mix_sources,
    resample,
    compute_source_weights,
)
from tests.llm.support import EDGE_CASE_TEXTS, reference_tokenize
from tests.support import create_df, collect_sorted

SOURCE_TOTALS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def compute_weights_by_source(spark, **config_kwargs):
    totals_df = create_df(spark, SOURCE_TOTALS.items(), "source string, tokens bigint")
    return {
        row.source: row
        for row in compute_source_weights(
            totals_df, MixtureConfig(**config_kwargs)
        ).collect()
    }


def test_exponent_achieves_target_entropy(spark):
    weights = compute_weights_by_source(spark, target_entropy=1.2, max_epochs=100)
    assert -sum(
        r.weight * math.log2(r.weight) for r in weights.values()
    ) == pytest.approx(1.2, 1e-5)
    assert weights["web"].weight / weights["books"].weight == pytest.approx(
        10 ** weights["web"].exponent
    )
    assert sum(row.weight for row in weights.values()) == pytest.approx(1)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    smallest_source = compute_weights_by_source(
        spark, target_entropy=1.9, max_epochs=3
    )[None]
    assert smallest_source.weight == pytest.approx(3e-3, 1e-5)


@pytest.mark.parametrize(("entropy", "exponent"), [(0.1, 1), (5, 0)])
def test_exponent_is_clamped_for_unreachable_targets(spark, entropy, exponent):
    assert (
        compute_weights_by_source(spark, target_entropy=entropy, max_epochs=1000)[
            "web"
        ].exponent
        == exponent
    )


def test_quotas_are_capped_at_max_epochs_for_oversized_budget(spark):
    weights = compute_weights_by_source(spark, budget=10**8, max_epochs=2)
    assert all(
        weights[source].quota == 2 * tokens for source, tokens in SOURCE_TOTALS.items()
    )


def test_sampling_fills_quotas_epoch_by_epoch_regardless_of_partitioning(
    spark, as_if_large
):
    sizes = {"web": 1500, "books": 200, None: 40}
    rows = [
        (n, source, 1 + n % 20) for source, size in sizes.items() for n in range(size)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, source string, length bigint")
    config = MixtureConfig(block_tokens=200)
    sampled_rows = mix_sources(docs_df.repartition(5), config, col("length")).collect()
    budget = sum(row[2] for row in rows)
    for source, size in sizes.items():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source),
            key=lambda row: row.position,
        )
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].weight * budget
            )
            <= 11
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert [row.epoch for row in source_rows] == [
            i // size for i in range(len(source_rows))
        ]
        assert 0 < source_rows[0].position and source_rows[-1].position < 1
    doc_ids = [row.doc_id for row in source_rows]
    assert len(doc_ids) > 80 and doc_ids[:40] != doc_ids[40:80]

    single_partition_rows = mix_sources(
        docs_df.coalesce(1), config, col("length")
    ).collect()
    assert {row[:6] for row in single_partition_rows} == {
        row[:6] for row in sampled_rows
    }


def test_single_source_edge_case_rows_are_sampled_once_without_python_udfs(spark):
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "a b", None)] * 2,
    ]
    docs_df = create_df(
        spark, [*rows, rows[3]], "doc_id bigint, text string, source string"
    )
    docs_df = docs_df.withColumns({"Epoch": lit("extra"), "lot": lit("extra")})
    sampled_df = mix_sources(docs_df)
    assert Counter(
        collect_sorted(sampled_df, "text", "lot", "n_tokens", "epoch")
    ) == Counter(
        (text, "extra", len(reference_tokenize(text)) + 1, 0)
        for _, text, _ in [*rows, rows[3]]
    )
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(resample(docs_df)) == collect_sorted(docs_df)


def test_handles_empty_input(spark):
    assert (
        collect_sorted(
            mix_sources(
                create_df(spark, [], "doc_id bigint, text string, source string")
            )
        )
        == []
    )
