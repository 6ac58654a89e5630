"""Helpers for three-valued logic and conditional expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Apply SQL's IS TRUE: a null condition evaluates to false, so the result is never null."""
    return F.equal_null(condition, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def case_when(
    selector: Column | str, branches: Mapping[Any, Any], default: Any = None
) -> Column:
    """Build a CASE expression returning the branch that matches `selector`, or `default`."""
    selector_col = F.col(selector) if isinstance(selector, str) else selector
    if not branches:
        return F.lit(default)
    (first_key, first_value), *other_branches = branches.items()
    case_expr = F.when(selector_col == first_key, first_value)
    for key, value in other_branches:
        case_expr = case_expr.when(selector_col == key, value)
    return case_expr.otherwise(default)


def zero_if_null(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often `func` uses it."""
    return F.transform(F.array(expr), func)[0]
