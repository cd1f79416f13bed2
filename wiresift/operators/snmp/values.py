"""Decode the values of matched readings into samples.

The decoders read their settings from columns, so each is one fixed expression regardless of catalog
size. They are cached because a stream would otherwise rebuild them for every micro-batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when
from wiresift.functions.patterns import jvm_regex, jvm_replacement
from wiresift.functions.snmp_text import VALUE_COLUMNS, render_reading, read_unsigned
from wiresift.functions.snmp_times import (
    compile_date_pattern,
    ntp_seconds,
    packed_date_seconds,
    parse_date_seconds,
)
from wiresift.functions.text import parse_number
from wiresift.operators.snmp.catalog import (
    ENUM_TYPES,
    NUMERIC_TYPES,
    TIME_TYPES,
    Metric,
)
from wiresift.operators.snmp.indexes import has_overlong_index, has_unreadable_index
from wiresift.operators.snmp.matching import lookup_by_column_no

# Doubles represent integers exactly up to 2**53, so 64-bit counters wrap here to keep precision.
COUNTER64_WRAP = 2**53

# Index types that can contain invalid text or declare an invalid length.
_FALLIBLE_INDEX_TYPES = frozenset(
    {"DisplayString", "OctetString", "InetAddress", "LldpPortId"}
)
_SETTINGS_SCHEMA = """struct<
    decoder: string, scale: double, offset: double, enum_names: map<string, string>,
    date_regex: string, date_template: string,
    extracts: array<struct<suffix: string, rules: array<struct<regex: string, template: string>>>>
>"""
_SAMPLES_SCHEMA = """
    array<struct<
        metric: string, label_name: string, label_value: string, bit_no: int, sample_value: double>>
"""


def decode_values(
    matched: DataFrame, metrics: Sequence[Metric], wrap_counters: bool = True
) -> DataFrame:
    """Decode each reading into zero or more samples, one per row.

    A sample has a ``metric``, a ``kind``, a ``sample_value`` and an optional value label.
    Text and address metrics require the columns added by `StagedReadings.labelled`.
    """
    decoders: dict[str, Callable[[], Column]] = {
        "number": partial(_number_samples, wrap_counters),
        "time": _time_samples,
        "text": _text_samples,
        "regex": _regex_samples,
        "EnumAsInfo": _enum_info_samples,
        "EnumAsStateSet": _enum_state_samples,
        "Bits": _bit_samples,
    }
    used_decoders = {get_decoder_name(metric) for metric in metrics}
    df = _with_decoder_settings(matched, metrics)
    if used_decoders & {"text", "regex"}:
        df = df.withColumn("text", _text_value())
    samples = case_when(
        (F.col("decoder") == name, build())
        for name, build in decoders.items()
        if name in used_decoders
    )
    return df.select(
        *(name for name in matched.columns if name != "metric"),
        sample_kind().alias("kind"),
        F.inline(samples.cast(_SAMPLES_SCHEMA)),
    )


def with_numeric_value(
    matched: DataFrame, metrics: Sequence[Metric], wrap_counters: bool = True
) -> DataFrame:
    """Add the scaled ``sample_value`` of numeric readings; it is null for all other types."""
    value = F.when(
        F.col("decoder") == "number",
        _apply_scale_and_offset(_numeric_value(wrap_counters)),
    )
    with_settings = _with_decoder_settings(matched, metrics)
    return with_settings.select(*matched.columns, value.alias("sample_value"))


def sample_kind() -> Column:
    """Return the kind of a matched reading's samples: ``counter`` or ``gauge``."""
    return F.when(F.col("metric_type") == "counter", "counter").otherwise("gauge")


def get_decoder_name(metric: Metric) -> str:
    """Return the decoder name for ``metric``: number, time, text, regex, or its enum type."""
    if metric.metric_type in NUMERIC_TYPES:
        return "number"
    if metric.metric_type in TIME_TYPES:
        return "time"
    if metric.metric_type in ENUM_TYPES:
        return metric.metric_type
    return "regex" if metric.regex_extracts else "text"


def can_fail(metric: Metric) -> bool:
    """Return whether `with_reject_reason` can reject a reading of ``metric``."""
    index_can_fail = any(
        index.index_type in _FALLIBLE_INDEX_TYPES for index in metric.index_defs
    )
    return index_can_fail or get_decoder_name(metric) in ("time", "Bits")


def help_of(metric: Metric) -> str:
    """Return the HELP text shown for ``metric`` on a metrics page."""
    decoder = get_decoder_name(metric)
    note = (
        "regex extracted"
        if decoder == "regex"
        else decoder if decoder in ENUM_TYPES else None
    )
    return (metric.help_text or "") + (f" ({note})" if note else "")


def with_reject_reason(indexed: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add a rejection ``reason`` to readings with decoded indexes; it is null for valid readings."""
    decoder = F.col("decoder")
    reasons = [
        (has_overlong_index(), "index_too_long"),
        (has_unreadable_index(), "bad_index_text"),
        ((decoder == "Bits") & F.isnull("bytes_value"), "not_bytes"),
        ((decoder == "time") & F.isnull(_epoch_seconds()), "bad_time"),
    ]
    with_settings = _with_decoder_settings(indexed, metrics)
    return with_settings.select(*indexed.columns, case_when(reasons).alias("reason"))


def _with_decoder_settings(matched: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    settings = lookup_by_column_no(
        map(_build_decoder_settings, metrics), _SETTINGS_SCHEMA
    )
    return matched.withColumn("settings", settings).select(
        *matched.columns, "settings.*"
    )


def _build_decoder_settings(metric: Metric) -> dict[str, Any]:
    rules_by_suffix = defaultdict(list)
    for rule in metric.regex_extracts:
        rules_by_suffix[rule.suffix].append(
            {
                "regex": jvm_regex(rule.regex, whole=True),
                "template": jvm_replacement(rule.value_template, rule.regex),
            }
        )
    pattern = metric.datetime_pattern
    date_regex, date_template = (
        compile_date_pattern(pattern) if pattern else (None, None)
    )
    return {
        "decoder": get_decoder_name(metric),
        "scale": metric.value_scale or 1,
        "offset": metric.value_offset,
        "enum_names": dict(metric.enum_values),
        "date_regex": date_regex,
        "date_template": date_template,
        "extracts": [
            {"suffix": suffix, "rules": rules}
            for suffix, rules in rules_by_suffix.items()
        ],
    }


def _sample_struct(
    value: Column,
    suffix: Column | str = "",
    label: Column | None = None,
    bit_no: Column | None = None,
) -> Column:
    """Build a sample struct. The optional value label is named after the catalog metric."""
    null_string = F.lit(None).cast("string")
    return F.struct(
        F.concat("metric", F.lit(suffix)).alias("metric"),
        (null_string if label is None else F.col("metric")).alias("label_name"),
        (null_string if label is None else label).alias("label_value"),
        F.lit(bit_no).cast("int").alias("bit_no"),
        value.cast("double").alias("sample_value"),
    )


def _apply_scale_and_offset(value: Column) -> Column:
    return value.cast("double") * F.col("scale") + F.col("offset")


def _drop_null_samples(samples: Column) -> Column:
    return F.filter(samples, lambda sample: sample["sample_value"].isNotNull())


def _numeric_value(wrap_counters: bool) -> Column:
    int_value = F.col("int_value")
    if wrap_counters:
        wrapped = F.pmod(int_value, F.lit(COUNTER64_WRAP))
        int_value = F.when(F.col("is_counter64"), wrapped).otherwise(int_value)
    return F.coalesce(int_value.cast("double"), "float_value", F.lit(0.0))


@cache
def _number_samples(wrap_counters: bool) -> Column:
    return F.array(
        _sample_struct(_apply_scale_and_offset(_numeric_value(wrap_counters)))
    )


@cache
def _epoch_seconds() -> Column:
    metric_type = F.col("metric_type")
    octets = F.col("bytes_value")
    date_format = F.col("date_regex"), F.col("date_template")
    return (
        F.when(metric_type == "DateAndTime", packed_date_seconds(octets))
        .when(metric_type == "NTPTimeStamp", ntp_seconds(octets))
        .otherwise(parse_date_seconds(octets.cast("string"), *date_format))
    )


@cache
def _time_samples() -> Column:
    return _drop_null_samples(
        F.array(_sample_struct(_apply_scale_and_offset(_epoch_seconds())))
    )


@cache
def _text_value() -> Column:
    rendered = render_reading(F.struct(*VALUE_COLUMNS), F.col("metric_type"))
    return F.when(
        F.col("decoder").isin("text", "regex"), F.coalesce("typed_value.text", rendered)
    )


@cache
def _text_samples() -> Column:
    label = F.expr("if(map_contains_key(labels, metric), labels[metric], text)")
    return F.array(_sample_struct(_apply_scale_and_offset(F.lit(1)), label=label))


@cache
def _regex_samples() -> Column:
    def extract_number(rule: Column) -> Column:
        substituted = F.regexp_replace("text", rule["regex"], rule["template"])
        return F.when(F.rlike("text", rule["regex"]), parse_number(substituted))

    def extract_first_valid_sample(extract: Column) -> Column:
        numbers = F.array_compact(F.transform(extract["rules"], extract_number))
        return _sample_struct(F.get(numbers, 0), suffix=extract["suffix"])

    return _drop_null_samples(F.transform("extracts", extract_first_valid_sample))


def _enum_code() -> Column:
    return F.coalesce(F.col("int_value").cast("string"), F.lit("0"))


def _enum_name(code: Column) -> Column:
    return F.coalesce(F.try_element_at("enum_names", code), code)


@cache
def _enum_info_samples() -> Column:
    return F.array(
        _sample_struct(F.lit(1), suffix="_info", label=_enum_name(_enum_code()))
    )


@cache
def _enum_state_samples() -> Column:
    states = F.array_union(F.map_keys("enum_names"), F.array(_enum_code()))
    return F.transform(
        states,
        lambda state: _sample_struct(state == _enum_code(), label=_enum_name(state)),
    )


@cache
def _bit_samples() -> Column:
    def build_bit_sample(entry: Column) -> Column:
        bit_no = entry["key"].cast("int")
        octet = F.when(
            bit_no >= 0,
            read_unsigned(F.col("bytes_value"), F.shiftright(bit_no, 3) + 1),
        )
        is_set = F.bit_get(F.coalesce(octet, F.lit(0)), 7 - F.pmod(bit_no, F.lit(8)))
        return _sample_struct(is_set, label=entry["value"], bit_no=bit_no)

    return F.when(
        F.col("bytes_value").isNotNull(),
        F.transform(F.map_entries("enum_names"), build_bit_sample),
    )
