"""Strict JSON parsing and type-aware access to the parsed values.

Field names are case-sensitive and may contain dots. Pass multiple names to access nested fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import let


def allow_duplicate_keys(df: DataFrame) -> None:
    """Configure the session of ``df`` to accept duplicate JSON keys, keeping the last value.

    Duplicate keys are valid JSON, but Spark rejects them by default and has no per-call option, so
    every operator that parses JSON calls this. The setting does not affect any other input.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` into a struct whose ``value`` is cast to ``data_type`` (null if the cast
    fails). The struct itself is null unless ``text`` is exactly one standard JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel second element. The sentinel can only be read back
    if the parser consumed the entire text.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return let(
        F.try_parse_json(wrapped),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            F.struct(F.try_variant_get(parsed, "$[0]", data_type).alias("value")),
        ),
    )


def parse_json(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one standard JSON value."""
    return parse_json_as(text, "variant")["value"]


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one JSON object."""
    return F.when(starts_with_object(text), parse_json(text))


def starts_with_object(text: Column) -> Column:
    """Check whether ``text`` starts with ``{``, ignoring leading whitespace."""
    return text.startswith("{") | text.rlike(r"\A\s*\{")


def text_member(value: Column, *names: str) -> Column:
    """Extract a field as text (strings decoded, other types as JSON); null if missing or null."""
    return F.try_variant_get(value, _path(names), "string")


def string_member(value: Column, *names: str) -> Column:
    """Extract a decoded string field, or null if the field is not a JSON string."""
    # Strings are the only JSON type that can be cast to binary.
    return F.try_variant_get(value, _path(names), "binary").cast("string")


def int_member(value: Column, *names: str) -> Column:
    """Extract a 32-bit integer field; null for anything else, including ``"3"`` and ``3.0``."""
    is_integer = (
        F.schema_of_variant(F.try_variant_get(value, _path(names), "variant"))
        == "BIGINT"
    )
    return F.when(is_integer, F.try_variant_get(value, _path(names), "int"))


def _path(names: tuple[str, ...]) -> str:
    return "$" + "".join(f'["{name}"]' for name in names)
