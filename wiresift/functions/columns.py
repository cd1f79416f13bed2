"""General helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if it is reused."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def transform_unrolled(
    array_col: Column, max_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each element of an array with at most ``max_size`` elements.

    ``func`` must accept null. Spark interprets ``transform`` lambdas but generates code for this
    unrolled form, which is several times faster.
    """
    results = F.array(*(func(F.get(array_col, i)) for i in range(max(max_size, 1))))
    return F.slice(results, 1, F.array_size(array_col))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)
