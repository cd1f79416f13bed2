"""Edge-case tests for column functions. The malformed strings and bytes are synthetic."""

import math
import operator
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force.labels import format_label_key
from tests.support import evaluate, create_df, collect_records
from wiresift.functions import (
    ieee,
    json_values,
    labels,
    patterns,
    snmp_times,
    text,
    times,
)
from wiresift.functions.snmp_text import render_octets


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(spark, data_type, cases, function))) == cases

    return assert_cases


def test_parse_json_accepts_only_single_valid_value(check):
    valid = ['{"a": [1, {"b": null}]}', " [] ", "null", "0", '"text"', '{\r\n"a":\t1}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{}',
        "{'a': 1}",
        '{"a": 1,}',
        "1,2",
        "1]",
        "[1",
        "NaN",
        "01",
        "",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    check(lambda value: json_values.parse_json_as(value, "string").isNotNull(), cases)


def test_member_accessors_respect_json_types(check):
    def extract_members(value):
        record = json_values.parse_json_object(
            F.concat(F.lit('{"a.b": '), value, F.lit("}"))
        )
        accessors = (
            json_values.text_member,
            json_values.string_member,
            json_values.int_member,
        )
        return F.array(
            *(accessor(record, "a.b").cast("string") for accessor in accessors)
        )

    cases = {
        "3": ["3", None, "3"],
        '"3"': ["3", "3", None],
        "3.5": ["3.5", None, None],
        "2147483648": ["2147483648", None, None],
        "true": ["true", None, None],
        "[1]": ["[1]", None, None],
        "null": [None, None, None],
        r'"é\n"': ["é\n", "é\n", None],
    }
    check(extract_members, cases)


def test_parse_time_rejects_malformed_and_out_of_range_timestamps(check):
    noon = partial(datetime, 2024, 2, 29, 12, tzinfo=UTC)
    invalid = [
        "2023-02-29T12:00:00",
        "2024-02-29T24:00:00",
        "2024-02-29T12:00:60",
        "2024-02-29T12:00:00+18:01",
        "2024-02-29T12:00:00.1234567",
        "2024-02-29T12:00:00\n",
        "2024-2-29T12:00:00",
        "2024-02-29",
        "",
    ]
    cases = dict.fromkeys(invalid) | {
        "2024-02-29 18:00:00": noon(),
        "2024-02-29T12:00:00.5Z": noon(microsecond=500_000),
        "2024-02-29T08:30:00-03:30": noon(),
    }
    check(lambda value: times.parse_time(value, "Asia/Dhaka"), cases)


@pytest.mark.parametrize("zone", ["Asia/Dhaka", "Asia/Kathmandu", "Europe/Berlin"])
def test_hour_labels_match_bounds_across_dst_transitions(spark, zone):
    start_times = datetime(2024, 3, 30, 15, tzinfo=UTC), datetime(
        2024, 10, 26, 15, tzinfo=UTC
    )
    instants = [
        ts + quarter * times.HOUR / 4 for ts in start_times for quarter in range(60)
    ]

    def build_label(value):
        return F.array(*times.hour_labels(value, zone).values())

    for instant, actual in zip(
        instants, evaluate(spark, "timestamp", instants, build_label)
    ):
        start, end = times.hour_bounds(instant, zone)
        assert start <= instant < end
        assert (
            tuple(actual)
            == times.hour_label(start, zone)
            != times.hour_label(end, zone)
        )


def test_label_keys_are_canonical_and_round_trip(spark):
    label_maps = [
        None,
        {},
        {"job2": "b", "job": "a", "Zone": "c", "é": "d"},
        {"job": "", "site": None, "rack": " "},
        {"a": 'x",job="decoy', "job": 'back\\nslash "quoted"\nline\ttab\\'},
        {"a": ",job=", "b": "y"},
        {f"label{i}": str(i) for i in range(20)} | {"job": "many"},
    ]
    df = create_df(
        spark, "labels map<string, string>", [(label_map,) for label_map in label_maps]
    )
    keyed_df = labels.with_label_key(df, "key").withColumns(
        {
            "filled": labels.fill_template("<{job}>", F.col("key")),
            "kept": labels.keep_labels(F.col("key"), ["job", "a"]),
        }
    )
    for row in collect_records(keyed_df):
        label_map = row["labels"] or {}
        assert row["key"] == format_label_key(label_map)
        assert row["filled"] == f"<{label_map.get('job', '')}>"
        assert row["kept"] == format_label_key(
            {name: label_map.get(name) for name in ("job", "a")}
        )


def test_label_column_overrides_map_entry(spark):
    rows = [
        (None, "r1"),
        ({"instance": "old", "job": "j"}, 'r"2'),
        ({"instance": "old"}, ""),
    ]
    df = create_df(spark, "labels map<string, string>, instance string", rows)
    for row in collect_records(labels.with_label_key(df, "key", "instance")):
        assert row["key"] == format_label_key(
            (row["labels"] or {}) | {"instance": row["instance"]}
        )


def test_division_and_comparisons_follow_ieee(spark):
    numbers = [0.0, -0.0, 1.5, -2.0, math.inf, -math.inf, math.nan]
    pairs_df = create_df(
        spark, "a double, b double", [(a, b) for a in numbers for b in numbers]
    )
    a, b = F.col("a"), F.col("b")
    comparison_cols = {op: compare(a, b) for op, compare in ieee.COMPARISONS.items()}
    operator_names = dict(zip(comparison_cols, ["gt", "lt", "ge", "le", "eq", "ne"]))
    for row in collect_records(
        pairs_df.withColumns(comparison_cols | {"/": ieee.divide(a, b)})
    ):
        with np.errstate(all="ignore"):
            assert repr(row["/"]) == repr(float(np.divide(row["a"], row["b"])))
        for op, name in operator_names.items():
            assert row[op] == getattr(operator, name)(row["a"], row["b"])


def test_numbers_are_parsed_strictly(check):
    rejected = dict.fromkeys(
        ["", "71%", "1,5", "NaN", "Infinity", "86d", " 1", "1\n", "0x1p3"]
    )
    check(text.parse_number, rejected | {"-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0})


def test_doubles_are_formatted_without_scientific_notation(check):
    cases = {
        1e10: "10000000000",
        1.5e-7: "0.00000015",
        -0.1: "-0.1",
        12.0: "12",
        0.0: "0",
    }
    check(
        text.plain_decimal, cases | {2e23: "2" + "0" * 23, math.inf: "+Inf"}, "double"
    )


def test_consecutive_invalid_bytes_decode_to_one_replacement_character(check):
    cases = {
        b"a\xff\xfe\xfdb\xc3": "a\ufffdb\ufffd",
        b"~r\xef\xbf\xbd\xff": "~r\ufffd\ufffd",
    }
    check(text.decode_utf8, cases | {"é".encode(): "é", b"": ""}, "binary")


@pytest.mark.parametrize(
    ("value_type", "cases"),
    [
        ("OctetString", {b"\x7f\x80\xff\x00": "0x7F80FF00", b"": ""}),
        (
            "PhysAddress48",
            {b"\x0a\xff": "0A:FF:00:00:00:00", bytes(range(8)): "00:01:02:03:04:05"},
        ),
        ("InetAddressIPv4", {b"\xc0\x00\x02\x01\x09": "192.0.2.1", b"": "0.0.0.0"}),
        ("InetAddressIPv6", {b"\x20\x01\x0d\xb8": "2001:0DB8" + ":0000" * 6}),
    ],
)
def test_octets_are_rendered_by_type(check, value_type, cases):
    check(lambda value: render_octets(value, F.lit(value_type)), cases, "binary")


def test_decodes_packed_dates_and_ntp_timestamps(check):
    packed = bytes([7, 226, 8, 15, 8, 1, 15, 0])
    valid = {
        packed: 1534320075,
        packed + b"+\2\0": 1534312875,
        packed + b"-\0\x1e": 1534321875,
    }
    invalid = [packed[:7], packed + b"?\2\0", bytes([7, 226, 13, 1, 0, 0, 0, 0]), b""]
    check(snmp_times.packed_date_seconds, valid | dict.fromkeys(invalid), "binary")
    ntp_seconds = (2208988800 + 86400).to_bytes(4)
    check(
        snmp_times.ntp_seconds,
        {ntp_seconds + b"\xff" * 4: 86400, ntp_seconds: None},
        "binary",
    )


def test_date_pattern_requires_full_match(check):
    compiled = [
        F.lit(part) for part in snmp_times.compile_date_pattern("%a %b %d (%Y)")
    ]
    invalid = [
        "Mon Jan 2 (1970)",
        "Mon Feb 30 (1970)",
        "Xyz Jan 02 (1970)",
        "Fri Jan 02 (1970)\n",
    ]
    cases = {"Fri Jan 02 (1970)": 86400, "Mon Jan 02 (1970)": 86400} | dict.fromkeys(
        invalid
    )
    check(lambda value: snmp_times.parse_date_seconds(value, *compiled), cases)


def test_replacement_templates_support_numbered_and_named_groups(check):
    regex = r"(?P<whole>\d+) and (\d+).*"
    template = patterns.jvm_replacement("${whole}.${2}0$9", regex)
    cases = {"4 and 25 \r": "4.250", "4 and 25 \n": "4 and 25 \n"}
    check(
        lambda value: F.regexp_replace(
            value, patterns.jvm_regex(regex, True), template
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("%e/%m/%y", {" 2/01/70": 86400, "31/12/69": -86400, "1/01/68": 3092601600}),
        (
            "%B %e %Y %T %z",
            {"May  1 1970 01:30:05 +0130": 10368005, "Jan 2 1970 01:30:05 Z": None},
        ),
        (
            "%A %F %l %p",
            {"Friday 1970-01-02 12 AM": 86400, "Friday 1970-01-01  1 pm": 46800},
        ),
        ("%Y.%j %%", {"1972.366 %": 94608000, "1970.366 %": None, "1970.000 %": None}),
    ],
)
def test_parses_additional_date_directives(check, pattern, cases):
    compiled = [F.lit(part) for part in snmp_times.compile_date_pattern(pattern)]
    check(lambda value: snmp_times.parse_date_seconds(value, *compiled), cases)


def test_jvm_translation_preserves_poller_regex_semantics(plain_session):
    cases = [
        ("([[:digit:]]+)", "42", "d"),
        ("[[:^alpha:]&&[.]+", "4&[", "a"),
        (r"\pL\p{Greek}\p{^Lu}\z", "éλx", "éλX"),
        (r"(?<n>a)(?P<m_2>b)", "ab", "a"),
        (r"{(\d+)}x{2}", "{7}xx", "7xx"),
        (r"(?i)é[]x]$\n?", "É]", "É]\n"),
        (r"\Q(a", "(a", "a"),
    ]
    assert not any(patterns.regex_fault(regex) for regex, _, _ in cases)
    translated = [
        (patterns.jvm_regex(regex, whole=True), *inputs) for regex, *inputs in cases
    ]
    df = create_df(plain_session, "regex string, fits string, unfit string", translated)
    assert collect_records(df.where("NOT fits RLIKE regex OR unfit RLIKE regex")) == []
    assert all(
        map(patterns.regex_fault, ["(", "a)(b", "[[:bogus:]]", r"\p{Bogus}", "(?U)a*"])
    )
