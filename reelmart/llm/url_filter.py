"""Classify URLs with curated rules, falling back to association rules mined from labelled data.

FP-growth finds the sets of URL tokens that frequently co-occur with a label. A set becomes a rule
if it meets the support and confidence thresholds and has higher confidence than its subsets. Each
rule is indexed by its rarest token, so a URL is only tested against rules it is likely to match.
"""

import math
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    translate,
)

from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import Scratch, spill
from reelmart.sources.sizes import choose_partition_count

ALLOW, BLOCK = "allow", "block"
WORD_PATTERN = r"[\p{L}\p{N}]+"
TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class RuleMiningConfig:
    """Rule thresholds: minimum support (fraction and count), minimum confidence, maximum length."""

    min_support: float = 0.002
    min_rows: int = 5
    min_confidence: float = 0.8
    max_tokens: int = 3


def apply_curated_rules(pages: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return (url, host, path, rule, verdict) per distinct `url`, treating null as the empty URL.

    A curated (host, path, verdict) rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule wins, with ties going to block. If no rule matches,
    `rule` and `verdict` are null.
    """
    urls = _with_host_and_path(_select_urls(pages).distinct())
    rules = spill(
        curated_rules.selectExpr("host AS domain", "nvl(path, '') AS prefix", "verdict")
    )
    # No rule has more domain labels than this, so longer host suffixes can be skipped.
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = urls.withColumn("labels", split("host", r"\.")).selectExpr(
        "url",
        "host",
        "path",
        f"""explode(transform(sequence(1, least(size(labels), {max_labels})),
            n -> array_join(slice(labels, -n, n), '.'))) AS domain""",
    )
    best_rule = F.expr(
        """max(if(startswith(path, prefix) AND verdict IS NOT NULL,
            struct(length(domain || prefix), verdict, domain || prefix AS rule), NULL)) AS best"""
    )
    candidates = lookup_join(domains, rules, ["domain"], "left")
    best_matches = candidates.groupBy("url", "host", "path").agg(best_rule)
    return best_matches.select("url", "host", "path", "best.rule", "best.verdict")


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine a rule index (token, antecedent, verdict, support, confidence) from (url, verdict) rows.

    Rows with a verdict other than allow or block are ignored. Duplicate rows are counted
    separately, and empty input produces no rules.
    """
    valid_rows = labelled.select("url", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    with Scratch(labelled.sparkSession) as scratch:
        examples, num_examples = scratch.spill_and_count(
            _with_tokens(valid_rows).select("tokens", "verdict")
        )
        min_count = max(config.min_rows, math.ceil(config.min_support * num_examples))
        token_counts = (
            examples.select(explode("tokens").alias("token")).groupBy("token").count()
        )
        frequent_tokens = scratch.spill(token_counts.filter(col("count") >= min_count))
        transactions, num_transactions = scratch.spill_and_count(
            _build_transactions(examples, frequent_tokens, config.max_tokens)
        )

        min_support = min(1.0, (min_count - 0.5) / max(num_transactions, 1))
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=choose_partition_count(transactions)
        )
        rule_index = scratch.spill(
            _build_rule_index(
                fp_growth.fit(transactions).freqItemsets,
                frequent_tokens,
                config.max_tokens,
            )
        )

        num_correct = count_if(col("label") == col("verdict"))
        matches = _match_rules(
            examples.withColumnRenamed("verdict", "label"), rule_index
        )
        rule_stats = matches.groupBy(*rule_index.columns).agg(
            num_correct.alias("support"), (num_correct / count("*")).alias("confidence")
        )
        is_strong = (col("support") >= min_count) & (
            col("confidence") >= config.min_confidence
        )
        return spill(
            _prune_redundant_rules(scratch.spill(rule_stats.filter(is_strong)))
        )


def classify_urls(
    pages: DataFrame, curated_verdicts: DataFrame, rule_index: DataFrame
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, learned_rule, confidence) per (page_id, url) row.

    `curated_verdicts` is the materialized output of `apply_curated_rules` for these pages, and
    `rule_index` is that of `mine_rules`. Curated rules take precedence. Otherwise the matching
    learned rule with the highest confidence applies, with ties broken by support and then in
    favour of block. Pages that match no rule are allowed.

    A URL that is null or lacks `://` has an empty host and path. Long URLs are not truncated,
    duplicate rows and null ids are preserved, and other columns are ignored.
    """
    best_rule = F.max(struct("confidence", "support", "verdict", "antecedent")).alias(
        "best"
    )
    unmatched_urls = _with_tokens(curated_verdicts.filter("rule IS NULL").select("url"))
    learned_verdicts = (
        _match_rules(unmatched_urls, rule_index).groupBy("url").agg(best_rule)
    )
    verdicts = curated_verdicts.join(learned_verdicts, "url", "left").select(
        "url",
        "host",
        "path",
        "rule",
        coalesce("verdict", "best.verdict", lit(ALLOW)).alias("verdict"),
        array_join("best.antecedent", " & ").alias("learned_rule"),
        "best.confidence",
    )
    return lookup_join(_select_urls(pages, "page_id"), spill(verdicts), ["url"]).drop(
        "url"
    )


def _select_urls(pages: DataFrame, *extra_columns: str) -> DataFrame:
    return pages.select(nvl("url", lit("")).alias("url"), *extra_columns)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def _with_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens`: the distinct words of the host, path and query, prefixed by their URL part."""
    url_parts = {
        "host": "host",
        "path": "path",
        "query": "regexp_extract(url, '^[^?#]*[?]([^#]*)')",
    }
    word_exprs = ", ".join(
        f"transform(regexp_extract_all(lower({expr}), r'{WORD_PATTERN}', 0), w -> '{part}:' || w)"
        for part, expr in url_parts.items()
    )
    tokens = F.expr(f"sort_array(array_distinct(concat({word_exprs})))")
    return _with_host_and_path(df.fillna({"url": ""})).withColumn("tokens", tokens)


def _build_transactions(
    examples: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Build FP-growth transactions from each example's frequent tokens and verdict.

    FP-growth has no itemset length limit and would enumerate every subset of a long, repeated URL.
    To avoid this, tokens are split into groups, and each combination of `max_tokens` groups forms
    a transaction. A typical URL yields a single transaction. No candidate antecedent is lost, and
    exact counts are computed afterwards.
    """
    examples_with_id = spill(
        examples.withColumn("example", monotonically_increasing_id())
    )
    exploded = examples_with_id.select(
        "example", "verdict", explode("tokens").alias("token")
    )
    grouped = lookup_join(exploded, frequent_tokens, ["token"], "left_semi").groupBy(
        "example", "verdict"
    )
    transactions = grouped.agg(
        sort_array(collect_list("token")).alias("tokens")
    ).selectExpr("tokens", "array(verdict) AS items", "-1 AS chosen")
    num_groups = f"greatest(int(ceil(size(tokens) / {TOKENS_PER_GROUP})), {max_tokens})"
    for remaining in range(max_tokens, 0, -1):
        later_groups = F.expr(f"sequence(chosen + 1, {num_groups} - {remaining})")
        transactions = transactions.withColumn("chosen", explode(later_groups))
        group = F.slice(
            "tokens", col("chosen") * TOKENS_PER_GROUP + 1, TOKENS_PER_GROUP
        )
        transactions = transactions.withColumn("items", concat("items", group))
    return transactions.select("items")


def _build_rule_index(
    itemsets: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Return (token, antecedent, verdict) for itemsets with a verdict and 1-`max_tokens` tokens."""
    verdicts = lit([ALLOW, BLOCK])
    rules = itemsets.select(
        sort_array(array_except("items", verdicts)).alias("antecedent"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    ).filter(size("antecedent") <= max_tokens)
    postings = lookup_join(
        rules.withColumn("token", explode("antecedent")), frequent_tokens, ["token"]
    )
    rarest_token = F.min(struct("count", "token"))["token"].alias("token")
    return (
        postings.groupBy("antecedent", "verdict")
        .agg(rarest_token)
        .select("token", *rules.columns)
    )


def _match_rules(df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of its `tokens`."""
    probes = df.withColumn("token", explode("tokens"))
    candidates = lookup_join(probes, rule_index, ["token"])
    return candidates.filter("size(array_except(antecedent, tokens)) = 0")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule whose confidence is no higher than a more general rule of the same verdict."""
    specific_rules = rules.selectExpr(
        "antecedent AS tokens", "verdict AS said", "confidence AS sure"
    )
    redundant = _match_rules(specific_rules, rules).filter(
        "verdict = said AND confidence >= sure AND size(antecedent) < size(tokens)"
    )
    redundant_keys = redundant.selectExpr("tokens AS antecedent", "verdict")
    return rules.join(redundant_keys, ["antecedent", "verdict"], "left_anti").select(
        *rules.columns
    )
