"""Named row rules. A row passes a rule only if its condition is true: null is a failure, never an unknown."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, concat_ws, when

from feedgate.functions.columns import all_of, built_once, named, sum_of


@dataclass(frozen=True, eq=False)
class Rule:
    """Any boolean expression under a name. ``column`` only labels the rule in reports."""

    name: str
    column: str
    holds: Column

    @cached_property
    def broken(self) -> Column:
        """True where the condition is false or null; never null itself."""
        return ~self.holds.eqNullSafe(True)


def not_null(column: str, name: str | None = None) -> Rule:
    """The column has a value. An empty string is a value."""
    return _make_rule(column, "not_null", name, named(column).isNotNull())


def positive(column: str, name: str | None = None) -> Rule:
    """The column is above zero. NaN is above every number."""
    return _make_rule(column, "positive", name, named(column) > 0)


def non_negative(column: str, name: str | None = None) -> Rule:
    """The column is zero or above. NaN is above every number."""
    return _make_rule(column, "non_negative", name, named(column) >= 0)


def in_set(column: str, allowed: Iterable, name: str | None = None) -> Rule:
    """The column equals one of ``allowed`` exactly. No row passes an empty set."""
    return _make_rule(
        column,
        "in_set",
        name,
        named(column).isin([value for value in allowed if value is not None]),
    )


def in_range(column: str, lower: float, upper: float, name: str | None = None) -> Rule:
    """The column lies between the bounds, both included."""
    return _make_rule(column, "range", name, named(column).between(lower, upper))


def _make_rule(column: str, kind: str, name: str | None, holds: Column) -> Rule:
    return Rule(f"{column}_{kind}" if name is None else name, column, holds)


def suite(*rules: Rule) -> tuple[Rule, ...]:
    """Rules in reporting order. Names must differ, so that a reason identifies its rule."""
    repeated = [
        name for name, uses in Counter(rule.name for rule in rules).items() if uses > 1
    ]
    if repeated:
        raise ValueError(f"Rule names are used more than once: {', '.join(repeated)}")
    return rules


@built_once
def passes(rules: Sequence[Rule], /) -> Column:
    """True if the row breaks no rule; never null."""
    return all_of(rule.holds for rule in rules).eqNullSafe(True)


@built_once
def reason_text(rules: Sequence[Rule], /) -> Column:
    """The names of the broken rules, joined with commas; empty for a valid row."""
    return concat_ws(",", *[when(rule.broken, rule.name) for rule in rules])


@built_once
def reason_list(rules: Sequence[Rule], /) -> Column:
    """The names of the broken rules as an array; empty for a valid row."""
    # Removing a filler stays inside whole-stage code generation, which dropping nulls from an array does not.
    filler = "\0"
    names = array(*[when(rule.broken, rule.name).otherwise(filler) for rule in rules])
    return array_remove(names.cast("array<string>"), filler)


@built_once
def violation_count(rules: Sequence[Rule], /) -> Column:
    """How many rules the row breaks."""
    return sum_of(rule.broken.cast("int") for rule in rules)
