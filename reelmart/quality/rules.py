"""Declarative column rules, evaluated together in one scan per relation and one large shuffle.

One query per rule would scan and shuffle the warehouse about a hundred times. Instead, each row is
unpivoted into the values the rules need, each tagged with a *domain* (columns compared with each
other: a key and its foreign keys) and a *slot* (the source column's index in the domain; 0 is the
key). Counts per value and slot then evaluate every rule, and are partially aggregated before the
shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnotnull, isnull, when
from pyspark.sql.types import IntegralType

from reelmart.operators.reshape import union_all
from reelmart.sources.tables import create_literal_df


@dataclass(frozen=True)
class Rule:
    """A data test on a single column. Create it with the factory functions below."""

    model: str
    column: str
    test: str
    accepted: tuple[object, ...] = ()
    parent: tuple[str, str] | None = None

    def needs_value(self) -> Column:
        """Return a predicate for the rows whose value this rule must count."""
        if self.test == "not_null":
            return isnull(self.column)
        if self.test == "accepted_values":
            return isnotnull(self.column) & ~col(self.column).isin(*self.accepted)
        return isnotnull(self.column)


def not_null(model: str, *columns: str) -> list[Rule]:
    """Build a not-null rule per column. Each row with a null is one failure."""
    return [Rule(model, column, "not_null") for column in columns]


def unique(model: str, *columns: str) -> list[Rule]:
    """Build a separate uniqueness rule per column. Each duplicated non-null value is one failure."""
    return [Rule(model, column, "unique") for column in columns]


def accepted_values(model: str, **accepted: Sequence[object]) -> list[Rule]:
    """Build accepted-values rules. Each distinct non-null value not in the list is one failure."""
    return [
        Rule(model, column, "accepted_values", accepted=tuple(values))
        for column, values in accepted.items()
    ]


def relationships(model: str, **parents: tuple[str, str]) -> list[Rule]:
    """Build foreign key rules. A row fails if its non-null value isn't in the parent (model, column)."""
    return [
        Rule(model, column, "relationships", parent=key)
        for column, key in parents.items()
    ]


def count_failures(
    rules: Sequence[Rule], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (model, column_name, test, failures) for every rule."""
    rule_slots = _assign_slots(rules)
    slots = range(max(slot for _, slot in rule_slots.values()) + 1)
    value_counts = (
        _unpivot_values(rule_slots, relations)
        .groupBy("domain", "number", "text")
        .agg(*(expr(f"count_if(slot = {slot}) AS n{slot}") for slot in slots))
    )
    domain_failures = value_counts.groupBy("domain").agg(
        array(*map(_count_failures_by_test, slots)).alias("by_slot")
    )
    rules_df = create_literal_df(
        domain_failures.sparkSession,
        (
            {"model": rule.model, "column_name": rule.column, "test": rule.test}
            | dict(zip(("domain", "slot"), rule_slots[rule], strict=True))
            for rule in rules
        ),
        "model string, column_name string, test string, domain int, slot int",
    )
    failures = expr("coalesce(by_slot[slot][test], 0) AS failures")
    joined = rules_df.join(domain_failures, "domain", "left")
    return joined.select("model", "column_name", "test", failures)


def _assign_slots(rules: Sequence[Rule]) -> dict[Rule, tuple[int, int]]:
    """Assign a (domain, slot) to each rule and to each parent key that a rule references."""
    domains: dict[Rule, list[Rule]] = defaultdict(list)
    for rule in rules:
        if rule.parent:
            domains[Rule(*rule.parent, "unique")].append(rule)
        else:
            domains.setdefault(rule, [])
    return {
        rule: (domain, slot)
        for domain, (parent, children) in enumerate(domains.items())
        for slot, rule in enumerate([parent, *children])
    }


def _unpivot_values(
    rule_slots: Mapping[Rule, tuple[int, int]], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot to (domain, slot, number, text). Integers stay numeric for cheaper aggregation."""
    string_domains = {
        domain
        for rule, (domain, _) in rule_slots.items()
        if not isinstance(
            relations[rule.model].schema[rule.column].dataType, IntegralType
        )
    }
    columns_by_model: dict[str, list[Column]] = defaultdict(list)
    for rule, (domain, slot) in rule_slots.items():
        column = f"`{rule.column}`"
        number, text = (
            ("NULL", column) if domain in string_domains else (column, "NULL")
        )
        value_sql = f"bigint({number}) AS number, string({text}) AS text"
        tagged_value = expr(f"struct({domain} AS domain, {slot} AS slot, {value_sql})")
        columns_by_model[rule.model].append(when(rule.needs_value(), tagged_value))
    unpivoted = union_all(
        relations[model].select(inline(array(*columns)))
        for model, columns in columns_by_model.items()
    )
    return unpivoted.filter(isnotnull("domain"))


def _count_failures_by_test(slot: int) -> Column:
    return expr(f"""map(
            'not_null', sum(n{slot}),
            'accepted_values', count(*),
            'unique', count_if(n{slot} > 1),
            'relationships', sum(if(n0 = 0, n{slot}, 0)))""")
