"""Helpers for JSON objects represented as maps from field name to raw JSON text.

Unlike a fully parsed object, this representation preserves unmodified values verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_json(record: Column, name: str) -> Column:
    """Return a field's raw JSON text, or null if the field is missing or null."""
    return F.nullif(F.try_element_at(record, F.lit(name)), F.lit("null"))


def get_string(record: Column, name: str) -> Column:
    """Return a field's decoded value if it is a JSON string, otherwise null."""
    raw_json = F.try_element_at(record, F.lit(name))
    return F.when(raw_json.startswith('"'), F.get_json_object(raw_json, "$"))


def get_text(record: Column, name: str) -> Column:
    """Return a field's decoded string, raw JSON for other types, or null if missing or null."""
    return F.coalesce(get_string(record, name), get_json(record, name))


def get_int(record: Column, name: str) -> Column:
    """Return a 32-bit JSON integer field, or null for other values such as ``"3"`` and ``3.0``."""
    return F.try_element_at(record, F.lit(name)).try_cast("int")


def quote_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def serialize_object(record: Column, updates: dict[str, Column]) -> Column:
    """Serialise ``record`` as single-line JSON, adding or overwriting fields from ``updates``.

    The values in ``updates`` must already be JSON-encoded.
    """
    unchanged_entries = F.map_entries(
        F.map_filter(record, lambda name, _: ~name.isin(*updates))
    )
    unchanged_fields = F.transform(
        unchanged_entries,
        lambda entry: F.concat(_quote_name(entry["key"]), F.lit(":"), entry["value"]),
    )
    updated_fields = [
        F.concat(_quote_name(F.lit(name)), F.lit(":"), raw_json)
        for name, raw_json in updates.items()
    ]
    return F.concat(
        F.lit("{"), F.concat_ws(",", unchanged_fields, *updated_fields), F.lit("}")
    )


def _quote_name(name: Column) -> Column:
    # Fast path: almost all field names need no escaping and can skip the JSON writer.
    quoted = F.concat(F.lit('"'), name, F.lit('"'))
    return F.when(name.rlike(r'["\\\x00-\x1f]'), quote_json_string(name)).otherwise(
        quoted
    )
