"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import lit

from reelmart.llm import queries
from reelmart.llm.url_filter import (
    RuleMiningConfig,
    apply_curated_rules,
    classify_urls,
    mine_rules,
)
from reelmart.sources.scratch import spill
from tests.support import assert_same_rows, create_df, collect_sorted, get_sample_dir

LABELLED_URL_SCHEMA = "url string, verdict string"


def run_url_filter(spark, pages, labelled_rows=()):
    pages = create_df(spark, pages, "page_id bigint, url string").withColumn(
        "host", lit("extra")
    )
    curated_rules_df = create_df(
        spark, queries.CURATED_URL_RULES, "host string, path string, verdict string"
    )
    mined_rules_df = mine_rules(create_df(spark, labelled_rows, LABELLED_URL_SCHEMA))
    return classify_urls(
        pages, spill(apply_curated_rules(pages, curated_rules_df)), mined_rules_df
    )


def test_longest_matching_curated_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "com"
    cases = {
        "https://M.Example.ORG/es/5?x=/#y": (
            "m.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/a://b.org/\n": ("É.com", "/de/a://b.org/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        f"http://{long_host}/de/": (long_host, "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    actual = collect_sorted(
        run_url_filter(spark, pages), "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(actual, [(page_id, *cases[url]) for page_id, url in pages])


def test_mined_rules_match_brute_force_including_long_urls(spark, as_if_large):
    rng, examples = random.Random(1), []
    for _ in range(300):
        words = set(rng.sample("abcdefghijklmn", rng.choice([2, 3, 4, 5, 12])))
        is_blocked = {"a", "n"} <= words or rng.random() < 0.1
        examples.append((sorted(words), "block" if is_blocked else "allow"))
    counts = Counter(
        (itemset, verdict)
        for words, verdict in examples
        for size in (1, 2, 3)
        for itemset in combinations([f"path:{word}" for word in words], size)
    )
    strong_rules = {
        (itemset, verdict): confidence
        for (itemset, verdict), n in counts.items()
        if n >= 9
        and (confidence := n / (counts[itemset, "allow"] + counts[itemset, "block"]))
        >= 0.6
    }
    expected = [
        (list(itemset), verdict, counts[itemset, verdict], confidence)
        for (itemset, verdict), confidence in strong_rules.items()
        if not any(
            strong_rules.get((subset, verdict), 0) >= confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    ]
    rows = [("x:///" + "/".join(words), verdict) for words, verdict in examples]
    labelled_df = create_df(
        spark, [*rows, ("x:///a", None), (None, "block")], LABELLED_URL_SCHEMA
    )
    mined_rules_df = mine_rules(
        labelled_df, RuleMiningConfig(min_rows=9, min_confidence=0.6)
    )
    assert_same_rows(
        collect_sorted(
            mined_rules_df, "antecedent", "verdict", "support", "confidence"
        ),
        expected,
    )


def test_multi_token_rule_blocks_unseen_urls_unless_overridden_by_curated_rule(spark):
    verdicts = {"free-pills": "block", "free-books": "allow", "pills-research": "allow"}
    labelled_rows = [
        (f"http://{site}.test/{n}", verdicts[site])
        for site in verdicts
        for n in range(9)
    ]
    hosts = ["pills.free.net", "free.net", "pills.net", "free-pills.org"]
    result_df = run_url_filter(
        spark, [(n, f"http://{host}/") for n, host in enumerate(hosts)], labelled_rows
    )
    assert collect_sorted(result_df, "page_id", "verdict", "learned_rule") == [
        (0, "block", "host:free & host:pills"),
        *((n, "allow", None) for n in (1, 2, 3)),
    ]


def test_every_sample_page_gets_one_verdict(spark):
    actual = collect_sorted(
        queries.url_verdicts(spark, get_sample_dir("sf0.001")), "page_id", "verdict"
    )
    pages_df = spark.read.parquet(f"{get_sample_dir('sf0.001')}/pages.parquet")
    assert [row[:1] for row in actual] == collect_sorted(pages_df, "page_id")
    assert {verdict for _, verdict in actual} == {"allow", "block"}


def test_handles_empty_input(spark):
    assert collect_sorted(run_url_filter(spark, [])) == []
