"""String cleaning, number parsing and number formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiresift.functions.columns import let

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHAR = "\ufffd"

_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply each literal ``(old, new)`` replacement to ``text`` in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse ``text`` as a number with optional sign, fraction and exponent; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, padding and suffixes such as ``86d``.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))


def decode_utf8(octets: Column) -> Column:
    """Decode ``octets`` as UTF-8, replacing each run of invalid bytes with a single U+FFFD."""
    text = octets.cast("string")
    # Temporarily escape any U+FFFD already in the input so it is not collapsed into a run.
    escaped = replace_each(text, [("~", "~t"), (REPLACEMENT_CHAR, "~r")])
    repaired = F.regexp_replace(
        F.make_valid_utf8(escaped), f"{REPLACEMENT_CHAR}+", REPLACEMENT_CHAR
    )
    unescaped = replace_each(repaired, [("~r", REPLACEMENT_CHAR), ("~t", "~")])
    return F.when(F.is_valid_utf8(text), text).otherwise(unescaped)


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent or ``.0``."""
    magnitude = F.abs(value)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), magnitude),
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.cast("double") == magnitude), 0
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.coalesce(
        non_finite_text(value),
        F.concat(sign, let(shortest, _expand_scientific_notation)),
    )


def non_finite_text(value: Column) -> Column:
    """Format ``value`` as ``NaN``, ``+Inf`` or ``-Inf``, or return null if it is finite."""
    return (
        F.when(F.isnan(value), "NaN")
        .when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."), F.lit(""))
    point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            point_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
        )
        .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
        .otherwise(
            F.concat(
                F.left(digits, point_pos), F.lit("."), F.substr(digits, point_pos + 1)
            )
        )
    )
