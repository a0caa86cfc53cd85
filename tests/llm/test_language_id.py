import math

import pytest

from reelmart.llm import queries
from reelmart.llm.language_id import (
    UNSEEN_FEATURE_PENALTY,
    identify_languages,
    fit_language_profiles,
)
from reelmart.llm.tables import read_corpus_table
from tests.llm.support import create_documents_df, build_rows_with_edge_cases
from tests.support import create_df, collect_sorted, get_sample_dir


def train_language_profiles(spark, *rows):
    return fit_language_profiles(create_df(spark, rows, "text string, lang string"))


def predict_languages(spark, profiles, *texts):
    predictions_df = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), profiles
    )
    return [row[1:] for row in collect_sorted(predictions_df)]


def test_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_prefers_known_words_and_backs_off_to_shorter_ngrams(spark):
    # Two synthetic languages: "kakak" resembles the first but is in the second's vocabulary.
    training_rows = (
        ("kaka kakaka akak " * 9, "ka"),
        ("жужу lolo kakak", "lo"),
        ("q", None),
    )
    profiles = train_language_profiles(spark, *training_rows)
    predictions = predict_languages(
        spark, profiles, "KAKAK!", "kakakakaka", "xlolx", "qЖq", "«жужу»—12"
    )
    assert [lang for lang, _ in predictions] == ["lo", "ka", "lo", "lo", "lo"]


def test_scores_are_derived_from_log_frequencies(spark):
    profiles = train_language_profiles(spark, ("a a a b", "x"), ("a c", "y"))
    margin = (math.log10(0.75 / 0.5) + UNSEEN_FEATURE_PENALTY) / 2
    assert predict_languages(spark, profiles, "a b") == [
        ("x", pytest.approx(1 / (1 + 10**-margin)))
    ]


def test_breaks_ties_by_most_frequent_language(spark):
    profiles = train_language_profiles(
        spark, ("same", "aa"), ("same", "zz"), ("same", "zz"), (None, "zz")
    )
    assert predict_languages(spark, profiles, "same", "漢") == [("zz", 0.5)] * 2


def test_returns_prediction_for_every_edge_case_row(spark):
    rows = build_rows_with_edge_cases(["123 ½ ²", "😀 \u0301", "\u0301a"])
    docs_df = create_documents_df(spark, rows, "lang", "verdict", "score")
    predictions = collect_sorted(
        identify_languages(docs_df, train_language_profiles(spark, ("word", "en")))
    )
    expected = [
        (doc_id, *(("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0)))
        for doc_id, text in rows
    ]
    assert sorted(predictions, key=str) == sorted(expected, key=str)


def test_handles_empty_inputs(spark):
    profiles = train_language_profiles(spark)
    assert predict_languages(spark, profiles) == []
    assert predict_languages(spark, profiles, "word") == [("und", 0.0)]
    assert predict_languages(
        spark, train_language_profiles(spark, (None, "en")), "word"
    ) == [("en", 1.0)]
