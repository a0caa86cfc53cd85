"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from reelmart.llm.boosting import (
    BoostedTrees,
    FeatureGroup,
    Split,
    fit_boosted_trees,
    calibrate,
    find_precision_threshold,
)
from reelmart.llm.pii import find_pii, fit_pii_model
from reelmart.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import create_documents_df, build_rows_with_edge_cases
from tests.support import assert_same_rows, collect_sorted


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return sorted(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if {"email": "@", "ip": "."}.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def surroundings(spark):
    words = "the a of river stone quiet under was and seven green".split()
    texts = [" ".join(random.Random(seed).choices(words, k=20)) for seed in range(40)]
    return create_documents_df(spark, [*enumerate(texts), (None, None)])


@pytest.fixture(scope="module")
def model(surroundings):
    return fit_pii_model(generate_synthetic_examples(surroundings))


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        *"  ..-+@()é😀\n0",
        "a@b.c",
        "x_",
        "255",
        "256",
        "1.2.",
        "4" + "1" * 15,
        "+1 23456",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    long_texts = ["1" * 50_000, "1 " * 30_000, "a@" + "b." * 20_000, "+1" + " " * 9000]
    long_texts.append("😀 1.2.3.4 " * 3000)
    rows = build_rows_with_edge_cases(
        [*texts, *long_texts, "a@b.c_d@e.f", "0000001.2.3.4", "1.2.3.256.1.2.3.4"]
    )
    spans_df = find_pii(
        create_documents_df(spark, rows, "spans", "hits", "g"), model
    ).selectExpr(
        "doc_id",
        """sort_array(transform(filter(spans, s -> s.certain),
            s -> concat_ws(':', s.kind, s.start, s.end)))""",
    )
    assert_same_rows(
        collect_sorted(spans_df),
        [(doc_id, brute_force_pii_spans(text or "")) for doc_id, text in rows],
    )


def test_classifier_redacts_additional_formats_and_ignores_hard_negatives(spark, model):
    cases = {
        "😀 write to jo [at] example [dot] org or jo@example.org.": "😀 write to <EMAIL> or <EMAIL>.",
        "call (555) 010-4477 or 555-010-4478 today": "call <PHONE> or <PHONE> today",
        "amex 3782 822463 10005 expires": "amex <CARD> expires",
        "from 2001:db8:85a3:0:0:8a2e:370:7334 at 12:30:45": "from <IP> at 12:30:45",
        "both +1 (555) 010-7672 192.168.100.218 here": "both <PHONE> <IP> here",
        "order 4111111111111112 of 2024-05-17": "order 4111111111111112 of 2024-05-17",
        "version 1.22.933.4051 is out": "version 1.22.933.4051 is out",
        "\ufeff1.2.3.4\ufeff é 5.6.7.8": "\ufeff<IP>\ufeff é <IP>",
        None: "",
    }
    result_df = find_pii(create_documents_df(spark, list(enumerate(cases))), model)
    assert collect_sorted(result_df, "doc_id", "redacted") == list(
        enumerate(cases.values())
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_held_out_precision_and_recall(spark, surroundings, model):
    examples = generate_synthetic_examples(surroundings, 1500, seed=7).collect()
    result_df = find_pii(
        create_documents_df(spark, [(n, row.text) for n, row in enumerate(examples)]),
        model,
    )
    true_spans = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    predicted_spans = {
        (row.doc_id, *span[:3]) for row in result_df.collect() for span in row.spans
    }
    assert len(true_spans & predicted_spans) > 0.97 * max(
        len(true_spans), len(predicted_spans)
    )


def test_boosting_learns_feature_interaction_and_compiles_to_equivalent_sql(spark):
    feature_groups = [
        FeatureGroup(0, 1, 60),
        FeatureGroup(1, 40, 1),
        FeatureGroup(2, 50, 1),
        FeatureGroup(3, 1, 30),
    ]
    ensemble = calibrate(
        fit_boosted_trees(feature_groups, trees=9, depth=2, rate=0.5), feature_groups
    )
    assert [ensemble.probability(bits) > 0.5 for bits in range(4)] == [
        False,
        True,
        True,
        False,
    ]
    sql_predictions = collect_sorted(
        spark.range(4).selectExpr("id", ensemble.probability_sql("id"))
    )
    assert_same_rows(
        sql_predictions, [(bits, ensemble.probability(bits)) for bits in range(4)]
    )


def test_calibration_corrects_overconfidence_and_thresholds_track_target_precision():
    held_out = [FeatureGroup(0, 600, 400), FeatureGroup(1, 900, 100)]
    ensemble = calibrate(BoostedTrees([Split(0, 3.0, 9.0)]), held_out)
    assert [ensemble.probability(bits) for bits in (0, 1)] == pytest.approx(
        [0.6, 0.9], abs=0.01
    )
    thresholds = [
        find_precision_threshold(ensemble, held_out, precision)
        for precision in (0.7, 0.85, 0.95)
    ]
    assert thresholds == pytest.approx([0.5, 0.75, 1.0], abs=0.01)


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        collect_sorted(
            find_pii(docs_df, fit_pii_model(generate_synthetic_examples(docs_df)))
        )
        == []
    )
