"""Finding and redacting personal data with boosted trees over candidate spans.

Generators propose overlapping spans, trees score each by its format and context, and a threshold
per kind, calibrated on held-out examples, selects. Spans that pass a strict pattern and its
validation are always selected. The trees are compiled to SQL, so the whole search is one projection
in the JVM, without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    transform,
)

from reelmart.llm.boosting import (
    BoostedTrees,
    FeatureGroup,
    fit_boosted_trees,
    calibrate,
    find_precision_threshold,
)
from reelmart.llm.pii_candidates import PII_KINDS, candidates_sql
from reelmart.llm.span_sql import let_sql, prefix_scan_sql

TREES, DEPTH, LEARNING_RATE = 24, 4, 0.5
HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiModel:
    """Calibrated trees, and the probability that a span of each kind must exceed."""

    forest: BoostedTrees
    thresholds: Mapping[str, float]


def fit_pii_model(
    examples: DataFrame, precision: float = 0.98, max_examples: int = 50_000
) -> PiiModel:
    """Learn from at most `max_examples` rows of (text, spans of start, end and kind).

    A candidate is right only if it equals a span. A third of the rows calibrate the trees and set
    each threshold so that `precision` is met. A kind without examples gets only its certain spans.
    """
    chosen = examples.selectExpr("text", "spans", "xxhash64(text) AS lot")
    if chosen.count() > max_examples:
        chosen = chosen.orderBy("lot").limit(max_examples).repartition("lot")
    candidates = chosen.selectExpr(
        f"pmod(lot, {HOLDOUT_MODULUS}) = 0 AS held_out",
        "spans",
        f"inline({candidates_sql('text')})",
    )
    is_right = expr(
        "exists(spans, s -> s.start = start AND s.end = end AND s.kind = kind)"
    )
    alike = candidates.groupBy("held_out", "kind", "features")
    counts = alike.agg(count_if(is_right), count("*"))

    fitting = []
    held_out = {kind: [] for kind in PII_KINDS}
    for is_held_out, kind, features, right, rows in sorted(counts.collect()):
        (held_out[kind] if is_held_out else fitting).append(
            FeatureGroup(features, right, rows - right)
        )
    forest = calibrate(
        fit_boosted_trees(fitting, TREES, DEPTH, LEARNING_RATE),
        sum(held_out.values(), []),
    )
    return PiiModel(
        forest,
        {
            k: find_precision_threshold(forest, held_out[k], precision)
            for k in PII_KINDS
        },
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """(doc_id, spans, redacted) for each (doc_id, text) row.

    `spans` holds (start, end, kind, certain, probability) in code points, by start. An uncertain
    span inside another is left out. `redacted` has a mark such as `<EMAIL>` in place of each span.
    A null text is empty, and long texts are searched whole. Repeated rows and null ids get their
    rows, and other columns are ignored.
    """
    limits = ", ".join(
        f"'{kind}', {limit!r}d" for kind, limit in model.thresholds.items()
    )
    scored = f"""transform({candidates_sql("text")}, c -> struct(
        c.start, -c.end AS shortness, NOT c.certain AS doubtful,
        -({model.forest.probability_sql("c.features")}) AS unlikeliness, c.kind))"""
    selected = f"""sort_array(filter({scored},
        c -> NOT c.doubtful OR -c.unlikeliness > map({limits})[c.kind]))"""
    ordered = f"""transform({selected}, c -> struct(
        c.start, -c.shortness AS end, c.kind, NOT c.doubtful AS certain,
        -c.unlikeliness AS probability))"""
    outermost = _bind_running_max_end(
        "chosen", "filter(chosen, (s, i) -> s.certain OR s.end > reach[i])"
    )
    texts = docs.selectExpr("doc_id", "nvl(text, '') AS text")
    # As the result of a generator, the spans are computed once however often they are used.
    found = texts.selectExpr(
        "*", f"explode(array({let_sql('chosen', ordered, outermost)})) AS spans"
    )
    return found.select("doc_id", "spans", _redact_text().alias("redacted"))


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, by kind and then start, joined with commas."""

    def of_kind(kind: str) -> Column:
        own = F.filter(spans, lambda span: span["kind"] == kind)
        return transform(own, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))

    return array_join(concat(*map(of_kind, PII_KINDS)), ",")


def _bind_running_max_end(spans: str, body: str) -> str:
    """Binds `reach` to how far the spans before each one extend."""
    return let_sql("reach", prefix_scan_sql(f"{spans}.end", "greatest(a, b)"), body)


def _redact_text() -> Column:
    # In a fixed-width encoding a piece is cut out without scanning the text before it. The
    # decoder takes a first byte order mark for its own, so it is given one.
    gap = "substring(wide, 4 * reach[i] + 1, 4 * greatest(s.start - reach[i], 0))"
    marked = f"""array_join(transform(spans, (s, i) -> decode(X'0000FEFF' || {gap}, 'UTF-32')
        || if(s.end > reach[i], '<' || upper(s.kind) || '>', '')), '')"""
    up_to_last = let_sql(
        "wide", "encode(text, 'UTF-32')", _bind_running_max_end("spans", marked)
    )
    rest = "substring(text, array_max(spans.end) + 1)"
    return expr(f"if(size(spans) = 0, text, {up_to_last} || {rest})")
