"""IEEE 754 arithmetic and comparisons on doubles.

Spark SQL sorts NaN above infinity, treats it as equal to itself and does not support division by
zero. Alert rules require standard floating-point semantics instead.
"""

from __future__ import annotations

import math
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide(left: Column, right: Column) -> Column:
    """Return ``left / right``, where ``x / 0`` is signed infinity and ``0 / 0`` is NaN."""
    return F.when(right == 0, left * F.pow(right, -1.0)).otherwise(left / right)


def greater(left: Column | float, right: Column | float) -> Column:
    """Return ``left > right``, or false if either operand is NaN."""
    return F.nanvl(F.lit(left), F.lit(-math.inf)) > right


def equal(left: Column, right: Column | float) -> Column:
    """Return ``left == right``, or false if either operand is NaN."""
    return (left == right) & ~F.isnan(left)


ARITHMETIC = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": divide}
COMPARISONS = {
    ">": greater,
    "<": lambda left, right: greater(right, left),
    ">=": lambda left, right: greater(left, right) | equal(left, right),
    "<=": lambda left, right: greater(right, left) | equal(left, right),
    "==": equal,
    "!=": lambda left, right: ~equal(left, right),
}
