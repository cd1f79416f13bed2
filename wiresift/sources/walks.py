"""Parse recorded SNMP walks: text files with one ``oid|tag|value`` reading per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when

# Wire types keyed by ASN.1 tag number; a trailing x marks a hex-encoded value.
INTEGER_TAGS = {
    "2": "Integer",
    "65": "Counter32",
    "66": "Gauge32",
    "67": "TimeTicks",
    "70": "Counter64",
}
TEXT_TAGS = {"6": "ObjectIdentifier", "64": "IPAddress"}
OCTET_TAGS = {"4": "OctetString", "4x": "OctetString"}

_INTEGER_WITH_COMMENT = r"\A *(-?\d{1,20}) *(?:#|\z)"
_DIRECTIVE_SETTING = r"(?:\A|,)(?:initial|value)=([^,]*)"


def parse_walk_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank, non-comment line into a row, flagging invalid ones in ``problem``.

    A tag such as ``2:numeric`` is a directive for a device simulator. Its ``initial`` or ``value``
    setting is read as a constant.
    """
    line, parts, tag, value = (
        F.col(name) for name in ("line", "parts", "tag", "value")
    )
    directive_value = F.get(
        F.regexp_extract_all(F.get(parts, 2), F.lit(_DIRECTIVE_SETTING), 1), 0
    )
    wire_types = INTEGER_TAGS | TEXT_TAGS | OCTET_TAGS
    int_value = F.regexp_extract(value, _INTEGER_WITH_COMMENT, 1).try_cast(
        "decimal(20, 0)"
    )
    is_hex = (tag == "4x") & value.rlike(r"\A(?:\p{XDigit}{2})*+\z")
    octets = F.when(tag == "4", value.cast("binary")).when(is_hex, F.unhex(value))
    error_cases = [
        (F.size(parts) < 3, "missing_field"),
        (~F.col("oid").rlike(r"\A\d++(?:\.\d++)*+\z"), "bad_oid"),
        (F.col("wire_type").isNull(), "unknown_tag"),
        (
            F.expr("int_value IS NULL AND text_value IS NULL AND bytes_value IS NULL"),
            "bad_value",
        ),
    ]
    return (
        lines.select("file_id", "landed_at", F.col("line_no").cast("int"), "line")
        .where(line.rlike(r"\S") & ~line.startswith("#"))
        .withColumn("parts", F.split(line, r"\|", 3))
        .withColumns(
            {
                "oid": parts[0],
                "tag": F.substring_index(F.get(parts, 1), ":", 1),
                "value": F.when(
                    F.get(parts, 1).contains(":"), directive_value
                ).otherwise(F.get(parts, 2)),
            }
        )
        .withColumns(
            {
                "wire_type": case_when(
                    (tag == code, name) for code, name in wire_types.items()
                ),
                "int_value": F.when(tag.isin(*INTEGER_TAGS), int_value),
                "text_value": F.when(tag.isin(*TEXT_TAGS), value),
                "bytes_value": octets,
            }
        )
        .withColumn("problem", case_when(error_cases))
        .drop("parts", "tag", "value")
    )
