"""Decode the index suffix of an OID into labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when, let
from wiresift.functions.snmp_text import ADDRESS_WIDTHS, render_octets, resolve_type
from wiresift.operators.snmp.catalog import (
    INTEGER_INDEX_TYPES,
    SIBLING_TYPES,
    Index,
    Metric,
)
from wiresift.operators.snmp.matching import lookup_by_column_no

# A length arc can imply gigabytes of padding. Above this limit, the label would not fit in a row.
MAX_OCTETS = 1 << 24

# Sentinel lengths: consume all remaining arcs, or read the length from the last header arc.
_REST, _LENGTH_ARC = -1, -2
_ARCS_SQL = r"if(index_arcs = '', array(), split(index_arcs, '\\.'))"
_LAYOUT_SCHEMA = (
    "array<struct<type: string, header: int, length: int, names: map<string, string>>>"
)


def decode_indexes(matched: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add the array columns ``texts`` and ``arcs``, holding each index's decoded text and raw arcs.

    Indexes consume arcs from the left; missing arcs default to 0 and extra arcs are ignored. The
    text is null for invalid UTF-8. Both text and arcs are null for an index over `MAX_OCTETS`.
    """
    padded_arcs = _take_padded(
        F.expr(_ARCS_SQL),
        lookup_by_column_no([len(m.index_defs) for m in metrics], "int"),
    )
    indexed = matched.withColumns({"arcs": padded_arcs, "texts": padded_arcs})
    if not any(_build_index_layout(metric) for metric in metrics):
        return indexed
    return (
        indexed.withColumn(
            "layout",
            lookup_by_column_no(map(_build_index_layout, metrics), _LAYOUT_SCHEMA),
        )
        .withColumn("decoded", _decode_by_layout())
        .withColumns(
            {name: F.coalesce(f"decoded.{name}", name) for name in ("texts", "arcs")}
        )
        .drop("layout", "decoded")
    )


def has_unreadable_index() -> Column:
    """Check whether `decode_indexes` produced a null text for any of a reading's indexes."""
    # Nulls sort first. A lambda would disable whole-stage codegen around this check.
    return F.expr("array_size(texts) > 0 AND get(sort_array(texts), 0) IS NULL")


def has_overlong_index() -> Column:
    """Check whether any of a reading's indexes declares a length too large to decode."""
    return F.expr("exists(arcs, listed -> listed IS NULL)")


def index_labels(indexed: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per reading and index, with ``label_name`` and ``label_value``."""
    label_names = lookup_by_column_no(
        [[i.label_name for i in m.index_defs] for m in metrics], "array<string>"
    )
    label_pairs = F.inline(F.arrays_zip(label_names, "texts")).alias(
        "label_name", "label_value"
    )
    return indexed.select("pdu_seq", "metric", label_pairs)


def _build_index_layout(metric: Metric) -> list[dict[str, Any]] | None:
    """Return a spec for each index, or None in the common case where all are plain integers."""
    if all(index.index_type in INTEGER_INDEX_TYPES for index in metric.index_defs):
        return None
    return [_build_index_spec(index) for index in metric.index_defs]


def _build_index_spec(index: Index) -> dict[str, Any]:
    """Return an index's type, header arc count and length. Address widths are resolved later."""
    index_type = index.index_type
    if index_type in INTEGER_INDEX_TYPES or index_type == "EnumAsInfo":
        enum_names = dict(index.enum_values) if index_type == "EnumAsInfo" else {}
        return {"type": "number", "header": 0, "length": 1, "names": enum_names}
    if index_type == "InetAddressMissingSize":
        header_size, length = 1, _REST
    elif index_type in SIBLING_TYPES:
        header_size, length = 2, _LENGTH_ARC
    elif index.implied or index_type in ADDRESS_WIDTHS:
        header_size, length = 0, _REST
    elif index.fixed_size > 0:
        header_size, length = 0, index.fixed_size
    else:
        header_size, length = 1, _LENGTH_ARC
    return {"type": index_type, "header": header_size, "length": length}


@cache
def _decode_by_layout() -> Column:
    empty_array = F.array().cast("array<string>")
    return F.aggregate(
        "layout", _state(F.expr(_ARCS_SQL), empty_array, empty_array), _consume_index
    )


def _consume_index(state: Column, index: Column) -> Column:
    remaining = state["rest"]
    header_size = index["header"]
    declared_length = index["length"]

    def get_arc(position: Column | int) -> Column:
        return F.coalesce(F.get(remaining, position), F.lit("0")).try_cast("int")

    def consume_as_type(index_type: Column) -> Column:
        length_arc = get_arc(header_size - 1)
        length = case_when(
            [
                *(
                    (index_type == name, width)
                    for name, width in ADDRESS_WIDTHS.items()
                ),
                (declared_length == _REST, F.size(remaining) - header_size),
                (declared_length != _LENGTH_ARC, declared_length),
                (length_arc <= MAX_OCTETS, length_arc),
            ]
        )
        return let(
            header_size + length, lambda arc_count: advance_state(index_type, arc_count)
        )

    def advance_state(index_type: Column, arc_count: Column) -> Column:
        consumed = F.slice(remaining, 1, arc_count)
        pad_count = F.greatest(arc_count - F.size(remaining), F.lit(0))
        padded = F.concat(F.array_join(consumed, "."), F.repeat(F.lit(".0"), pad_count))
        return _state(
            F.slice(
                remaining,
                F.coalesce(arc_count, F.size(remaining)) + 1,
                F.size(remaining),
            ),
            F.concat(
                state["texts"],
                F.array(_index_text(consumed, pad_count, index_type, index)),
            ),
            F.concat(state["arcs"], F.array(F.ltrim(padded, F.lit(".")))),
        )

    return let(resolve_type(index["type"], get_arc(0)), consume_as_type)


def _index_text(
    arcs: Column, pad_count: Column, index_type: Column, index: Column
) -> Column:
    # The last eight digits of an arc determine its value modulo 256, however large it is.
    hex_octets = F.transform(
        arcs,
        lambda arc: F.lpad(F.hex(F.substring(arc, -8, 8).cast("int") % 256), 2, "0"),
    )
    raw_bytes = F.unhex(
        F.concat(F.array_join(hex_octets, ""), F.repeat(F.lit("00"), pad_count))
    )
    # An index with an unknown type code is rendered in full, including its header.
    has_unknown_code = (index_type == "OctetString") & (index["type"] != "OctetString")
    payload = F.substr(
        raw_bytes, F.when(has_unknown_code, 1).otherwise(index["header"] + 1)
    )

    def render(octets: Column) -> Column:
        is_decodable = (index_type != "DisplayString") | F.is_valid_utf8(
            octets.cast("string")
        )
        return F.when(
            octets.isNotNull() & is_decodable, render_octets(octets, index_type)
        )

    first_arc = F.coalesce(F.get(arcs, 0), F.lit("0"))
    number_text = F.coalesce(F.try_element_at(index["names"], first_arc), first_arc)
    return F.when(index_type == "number", number_text).otherwise(let(payload, render))


def _take_padded(arcs: Column, count: Column) -> Column:
    return F.slice(F.concat(arcs, F.array_repeat(F.lit("0"), count)), 1, count)


def _state(remaining: Column, texts: Column, arcs: Column) -> Column:
    return F.struct(remaining.alias("rest"), texts.alias("texts"), arcs.alias("arcs"))
