"""Convert SNMP dates and timestamps to integer epoch seconds. Invalid values become null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiresift.functions.columns import let
from wiresift.functions.snmp_text import read_unsigned

# Seconds between the NTP epoch (1900) and the Unix epoch (1970).
NTP_EPOCH_OFFSET = 2_208_988_800
MONTHS = "January February March April May June July August September October November December"
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

_SHORT_MONTHS = [name[:3] for name in MONTHS.split()]
_FIELD_DEFAULTS = dict(
    year="1900", month="1", day="1", hour="0", minute="0", second="0"
)
_FIELD_DEFAULTS |= dict(half="", year_day="1", zone="")
# Maps each date pattern directive to the field it sets and the regex that matches it.
_DIRECTIVES = {
    "%Y": ("year", r"\d{4}"),
    "%y": ("year", r"\d\d"),
    "%m": ("month", r"\d\d"),
    "%b": ("month", "|".join(_SHORT_MONTHS)),
    "%B": ("month", MONTHS.replace(" ", "|")),
    "%d": ("day", r"\d\d"),
    "%e": ("day", r" ?\d\d?"),
    "%j": ("year_day", r"(?!000)\d{3}"),
    "%H": ("hour", r"\d\d"),
    "%k": ("hour", r" ?\d\d?"),
    "%I": ("hour", "0[1-9]|1[0-2]"),
    "%l": ("hour", " ?(?:1[0-2]|0?[1-9])"),
    "%p": ("half", "[AP]M|[ap]m"),
    "%M": ("minute", r"\d\d"),
    "%S": ("second", r"\d\d"),
    "%f": (None, r"\d{1,9}"),
    "%z": ("zone", r"Z|[+-](?:0\d|1[0-7]):?[0-5]\d"),
    "%Z": (None, "UTC|GMT"),
    "%a": (None, "|".join(name[:3] for name in WEEKDAYS.split())),
    "%A": (None, WEEKDAYS.replace(" ", "|")),
    "%n": (None, r"\s+"),
    "%t": (None, r"\s+"),
    "%%": (None, "%"),
}
# Shorthand directives and their expansions.
_SHORTHANDS = {
    "%D": "%m/%d/%y",
    "%F": "%Y-%m-%d",
    "%R": "%H:%M",
    "%T": "%H:%M:%S",
    "%h": "%b",
}


def packed_date_seconds(octets: Column) -> Column:
    """Convert a DateAndTime (8 octets in UTC, or 11 with a UTC offset) to epoch seconds."""
    local_seconds = _epoch_seconds(
        [
            read_unsigned(octets, 1, 2),
            *(read_unsigned(octets, pos) for pos in range(3, 8)),
        ]
    )
    size = F.length(octets)
    sign = read_unsigned(octets, 9)
    offset = read_unsigned(octets, 10) * 3600 + read_unsigned(octets, 11) * 60
    return local_seconds - (
        F.when(size == 8, 0)
        .when((size == 11) & (sign == ord("+")), offset)
        .when((size == 11) & (sign == ord("-")), -offset)
    )


def ntp_seconds(octets: Column) -> Column:
    """Convert an NTP timestamp of at least eight octets to epoch seconds."""
    return F.when(F.length(octets) >= 8, read_unsigned(octets, 1, 4) - NTP_EPOCH_OFFSET)


def parse_date_seconds(text: Column, regex: Column, template: Column) -> Column:
    """Parse ``text`` to epoch seconds using ``regex`` and ``template`` from `compile_date_pattern`.

    Assumes UTC unless the text includes an offset. Two-digit years map to 1969 through 2068.
    """

    def convert_fields(field_values: Column) -> Column:
        raw_fields = {
            name: field_values[position]
            for position, name in enumerate(_FIELD_DEFAULTS)
        }
        year, month, day, hour, minute, second, _, day_of_year, _ = (
            field.try_cast("int") for field in raw_fields.values()
        )
        year = F.when(
            F.length(raw_fields["year"]) == 2, (year + 31) % 100 + 1969
        ).otherwise(year)
        month_from_name = F.find_in_set(
            F.substring(raw_fields["month"], 1, 3), F.lit(",".join(_SHORT_MONTHS))
        )
        is_pm = (F.upper(raw_fields["half"]) == "PM").cast("int")
        hour = F.when(raw_fields["half"] == "", hour).otherwise(hour % 12 + 12 * is_pm)
        zone = F.coalesce(F.nullif(raw_fields["zone"], F.lit("")), F.lit("UTC"))
        base_seconds = _epoch_seconds(
            [year, F.coalesce(month, month_from_name), day, hour, minute, second], zone
        )
        is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
        return F.when(
            day_of_year <= 365 + is_leap.cast("int"),
            base_seconds + (day_of_year - 1) * 86_400,
        )

    fields = F.split(F.regexp_replace(text, regex, template), ",")
    return F.when(F.rlike(text, regex), let(fields, convert_fields))


def compile_date_pattern(pattern: str) -> tuple[str, str]:
    """Compile a ``strptime``-style pattern to a full-match regex and a replacement template that
    yields comma-separated date fields. Needed because Spark's parser cannot skip a weekday.
    """
    fields = dict(_FIELD_DEFAULTS)
    regex = ""
    group_count = 0
    expanded = re.sub("%.", lambda match: _SHORTHANDS.get(match[0], match[0]), pattern)
    for token in re.findall(r"%.?|[^%]+", expanded, re.DOTALL):
        if not token.startswith("%"):
            regex += re.escape(token)
        elif token in _DIRECTIVES:
            field, field_regex = _DIRECTIVES[token]
            regex = f"{regex}({field_regex})"
            group_count = group_count + 1
            if field:
                fields[field] = f"${group_count}"
        else:
            raise ValueError(
                f"unsupported directive {token!r} in date pattern {pattern!r}"
            )
    return rf"\A{regex}\z", ",".join(fields.values())


def _epoch_seconds(fields: Sequence[Column], zone: Column | str = "UTC") -> Column:
    year, *_, second = fields
    ts = F.try_make_timestamp(*(field.cast("int") for field in fields), F.lit(zone))
    return F.when((year > 0) & (second < 60), F.unix_seconds(ts))
