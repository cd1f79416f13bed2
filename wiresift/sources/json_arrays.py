"""Parse files that each contain a single JSON array of device records.

Spark's JSON parsers reformat numbers, and values over its variant size limit are reported as
malformed input. To avoid both, a small helper splits each array into the raw JSON text of each
record's fields, which Spark then decodes; see `functions.json_texts`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORDS = (
    "file_id bigint, landed_at timestamp, record_no int, record map<string, string>"
)
_RECORDS_PER_BATCH = 2000
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]+')


def json_array_records(files_df: DataFrame) -> DataFrame:
    """Return one row per object in each file whose ``file_body`` is a single JSON array.

    ``record`` maps each key to its minified JSON text. Duplicate keys keep the last value.
    ``record_no`` is the 1-based position among all array elements.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file["file_id"], file["landed_at"], record_no, record)
            for batch in batches
            for file in batch.to_pylist()
            if not _rejection_reason(file["body"])
            for record_no, record in _iter_records(file["body"])
        )
        for chunk in batched(rows, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    body = F.make_valid_utf8("file_body").alias("body")
    return files_df.select("file_id", "landed_at", body).mapInArrow(
        extract_records, _RECORDS
    )


def unusable_array_files(files_df: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed as a JSON array, with a rejection ``reason``.

    The reason is ``empty``, ``malformed``, ``not_an_array`` or ``too_deep``. The last means JSON
    nested thousands of levels deep, which may be valid but cannot be checked.
    """

    def get_rejection_reasons(bodies: pa.Array) -> pa.Array:
        return pa.array(
            (_rejection_reason(body.as_py()) for body in bodies), pa.string()
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for the filter.
    reason = F.arrow_udf(get_rejection_reasons, "string").asNondeterministic()(
        F.make_valid_utf8("file_body")
    )
    checked_df = files_df.select(
        "file_id", "file_path", "landed_at", reason.alias("reason")
    )
    return checked_df.where("reason IS NOT NULL")


def _strict_decoder() -> json.JSONDecoder:
    """Return a decoder that accepts only standard JSON and skips building dicts and integers."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        object_pairs_hook=len, parse_int=len, parse_constant=reject_constant
    )


def _rejection_reason(body: str | None) -> str | None:
    if not body or not body.strip(" \t\n\v\f\r"):
        return "empty"
    try:
        return (
            None if isinstance(_strict_decoder().decode(body), list) else "not_an_array"
        )
    except ValueError:
        return "malformed"
    except RecursionError:
        return "too_deep"


def _iter_records(body: str) -> Iterator[tuple[int, dict[bytes, str]]]:
    decoder = _strict_decoder()
    for record_no, element in enumerate(
        _iter_children(body, body.index("["), decoder), 1
    ):
        if element.startswith("{"):
            members = batched(_iter_children(element, 0, decoder), 2)
            yield record_no, {
                _parse_member_name(name): _minify_json(value) for name, value in members
            }


def _iter_children(
    text: str, open_bracket_pos: int, decoder: json.JSONDecoder
) -> Iterator[str]:
    """Yield the raw text of a valid array's elements or object's alternating keys and values."""
    end = open_bracket_pos + 1
    while text[start := _SEPARATOR_PATTERN.match(text, end).end()] not in "]}":
        _, end = decoder.raw_decode(text, start)
        yield text[start:end]


def _parse_member_name(quoted: str) -> bytes:
    return (json.loads(quoted) if "\\" in quoted else quoted[1:-1]).encode(
        errors="replace"
    )


def _minify_json(value: str) -> str:
    return _STRING_OR_SPACE.sub(r"\1", value) if value[0] in "[{" else value
