"""Format SNMP values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when
from wiresift.functions.text import decode_utf8, plain_decimal

# Sizes of the fixed-width address types, in octets.
ADDRESS_WIDTHS = {"PhysAddress48": 6, "InetAddressIPv4": 4, "InetAddressIPv6": 16}
# Types decoded according to an accompanying subtype code. Unlisted codes mean raw octets.
CODED_TYPES = {
    "InetAddress": {"InetAddressIPv4": [1], "InetAddressIPv6": [2]},
    "InetAddressMissingSize": {"InetAddressIPv4": [1], "InetAddressIPv6": [2]},
    "LldpPortId": {"PhysAddress48": [3], "DisplayString": [1, 2, 5, 7]},
}
VALUE_COLUMNS = ("wire_type", "int_value", "float_value", "text_value", "bytes_value")


def read_unsigned(octets: Column, position: Column | int, width: int = 1) -> Column:
    """Read a ``width``-octet big-endian integer at 1-based ``position``; null if past the end."""
    return F.conv(F.hex(F.substring(octets, position, width)), 16, 10).cast("bigint")


def resolve_type(value_type: Column, code: Column) -> Column:
    """Resolve a coded type using its subtype ``code``. Other types are returned unchanged."""
    cases = [
        ((value_type == coded_type) & code.isin(codes), resolved_type)
        for coded_type, subtypes in CODED_TYPES.items()
        for resolved_type, codes in subtypes.items()
    ]
    is_coded = value_type.isin(*CODED_TYPES)
    return F.when(is_coded, case_when(cases, default="OctetString")).otherwise(
        value_type
    )


def render_octets(octets: Column, value_type: Column) -> Column:
    """Format ``octets`` as text, ``0x`` hex or an address (truncated or padded to its width)."""
    hex_digits = F.hex(octets)

    def pad_address(address_type: str) -> Column:
        return F.rpad(hex_digits, 2 * ADDRESS_WIDTHS[address_type], "0")

    def format_hex_groups(address_type: str, group_size: int) -> Column:
        return F.regexp_replace(
            pad_address(address_type), rf".{{{group_size}}}(?!\z)", "$0:"
        )

    ipv4_octets = (
        F.conv(F.substring(pad_address("InetAddressIPv4"), pos, 2), 16, 10)
        for pos in (1, 3, 5, 7)
    )
    return (
        F.when(value_type == "DisplayString", decode_utf8(octets))
        .when(value_type == "PhysAddress48", format_hex_groups("PhysAddress48", 2))
        .when(value_type == "InetAddressIPv4", F.concat_ws(".", *ipv4_octets))
        .when(value_type == "InetAddressIPv6", format_hex_groups("InetAddressIPv6", 4))
        .when(hex_digits == "", "")
        .otherwise(F.concat(F.lit("0x"), hex_digits))
    )


def render_reading(reading: Column, value_type: Column) -> Column:
    """Format a struct of `VALUE_COLUMNS` as a string, or ``''`` if the reading has no value."""
    text = reading["text_value"]
    float_value = reading["float_value"]
    octets = reading["bytes_value"]
    has_leading_dot = (reading["wire_type"] == "ObjectIdentifier") & text.startswith(
        "."
    )
    return F.coalesce(
        reading["int_value"].cast("string"),
        F.when(float_value.isNotNull(), plain_decimal(float_value)),
        F.when(has_leading_dot, F.substr(text, F.lit(2))).otherwise(text),
        F.when(octets.isNotNull(), render_octets(octets, value_type)),
        F.lit(""),
    )
