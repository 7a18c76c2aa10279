"""Column helpers for null handling, classification and strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in names)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, result)` pairs, falling back to `default`."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(default) if expr is None else expr.otherwise(default)


def classify_tiers(
    value: Column | str, cutoffs: Sequence[tuple[float, str]], default: str = "bad"
) -> Column:
    """Return the label of the highest cutoff that `value` strictly exceeds, or `default`."""
    value = nan_to_null(value)
    return first_match(
        ((value > cutoff, label) for cutoff, label in sorted(cutoffs, reverse=True)),
        default,
    )


def classify_referrers(
    referrer: Column | str, rules: Sequence[tuple[str, str]]
) -> Column:
    """Return the channel of the first matching `(substring, channel)` rule, or the referrer."""
    referrer = as_column(referrer)
    return first_match(
        ((referrer.contains(text), channel) for text, channel in rules), referrer
    )


def upper_unicode(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules. Plain `upper` depends on the executor's locale."""
    return F.collate(F.upper(F.collate(as_column(text), "UNICODE")), "UTF8_BINARY")
