"""Validate and deduplicate NDJSON batches of ``_index``, ``_id``, ``_source`` envelopes."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import let
from wiresift.functions.json_values import allow_duplicate_keys, parse_json_as
from wiresift.functions.text import WHITE_SPACE, strip
from wiresift.functions.times import parse_time, utc_hour
from wiresift.relational import first_per_key

DOCUMENT_KEY = ("doc_index", "doc_id")
POSITION = ("batch_seq", "line_no")

# The schema enforces JSON types: only strings convert to binary, and only objects to structs.
_ENVELOPE = "struct<_index: binary, _id: binary, _source: struct<`@timestamp`: string>>"


def validate_lines(batches: DataFrame) -> DataFrame:
    """Return each non-blank line, marked ``valid``, ``invalid_json`` or ``invalid_envelope``."""
    allow_duplicate_keys(batches)
    return batches.select("batch_seq", F.inline(_validated_lines_expr())).drop(
        "doc_time"
    )


def validate_batches(batches: DataFrame) -> DataFrame:
    """Accept or reject each batch as a whole, validating within its row to avoid a shuffle.

    An accepted batch keeps its ``lines``. One that is empty or has an invalid line gets an
    ``error`` and ``error_line`` instead, and keeps its body as ``rejected_body``.
    """
    allow_duplicate_keys(batches)
    lines = F.col("lines")
    first_invalid = F.col("first_bad")
    is_accepted = F.col("error").isNull()
    return (
        batches.withColumn("lines", _validated_lines_expr())
        .withColumn(
            "first_bad",
            F.get(F.filter(lines, lambda line: line["verdict"] != "valid"), 0),
        )
        .withColumn(
            "error",
            F.when(F.size(lines) == 0, "empty_body").otherwise(first_invalid.verdict),
        )
        .select(
            "batch_seq",
            "received_at",
            utc_hour(F.col("received_at"), "/").alias("folder"),
            F.when(is_accepted, lines).alias("lines"),
            first_invalid["line_no"].alias("error_line"),
            "error",
            F.when(~is_accepted, F.col("batch_body")).alias("rejected_body"),
        )
    )


def explode_accepted_lines(validated: DataFrame) -> DataFrame:
    """Explode the accepted batches into one row per line."""
    # Exploding the column directly would make Spark add a filter that parses every batch again.
    lines = F.when(F.col("error").isNull(), F.col("lines"))
    return validated.select("batch_seq", "received_at", "folder", F.inline(lines)).drop(
        "verdict"
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the earliest line per document key, even if later duplicates differ in content."""
    return first_per_key(lines, DOCUMENT_KEY, POSITION)


def receipts(validated: DataFrame, written_lines: DataFrame) -> DataFrame:
    """Build one receipt per validated batch, with its received, written and skipped line counts."""
    counts = written_lines.groupBy("batch_seq").agg(F.count("*").alias("new_lines"))
    is_accepted = F.col("error").isNull()
    written_count = F.coalesce("new_lines", F.lit(0))
    batches = validated.withColumn(
        "received", F.array_size("lines").cast("bigint")
    ).drop("lines")
    return batches.join(counts, "batch_seq", "left").select(
        "batch_seq",
        is_accepted.alias("ok"),
        "received",
        F.when(is_accepted, written_count).alias("written"),
        (F.col("received") - written_count).alias("skipped"),
        F.when(written_count > 0, F.col("folder")).alias("folder"),
        "error_line",
        "error",
        "rejected_body",
    )


def count_skipped_duplicates(lines: DataFrame) -> DataFrame:
    """Count the skipped lines per duplicated key, and how many differ from the archived line."""
    versions = lines.groupBy(*DOCUMENT_KEY, F.unhex(F.sha2("line", 256))).agg(
        F.min(F.struct(*POSITION)).alias("first"),
        F.count("*").alias("copies"),
        F.max("batch_seq").alias("latest"),
    )
    archived = first_per_key(
        versions.select(*DOCUMENT_KEY, "first.*", "copies", "latest"),
        DOCUMENT_KEY,
        POSITION,
        total=F.sum("copies"),
        last_batch_seq=F.max("latest"),
    )
    return archived.where("total > 1").selectExpr(
        *DOCUMENT_KEY,
        *POSITION,
        "total - 1 AS skipped",
        "total - copies AS differing",
        "last_batch_seq",
    )


def extract_document_timestamps(documents: DataFrame) -> DataFrame:
    """Return each document's index and ``@timestamp`` as ``doc_ts``, null if missing or invalid."""
    return documents.select("doc_index", parse_time(F.col("doc_time")).alias("doc_ts"))


@cache
def _validated_lines_expr() -> Column:
    body = F.ltrim(F.coalesce("batch_body", F.lit("")), F.lit(WHITE_SPACE))
    # Stripping whitespace is slow and rarely needed, so skip it where possible.
    stripped = F.transform(
        F.split(body, "\n"),
        lambda line: F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
            strip(line)
        ),
    )

    def parse_and_validate(line: Column, position: Column) -> Column:
        parsed = parse_json_as(line, _ENVELOPE)
        return F.when(
            line != "",
            let(parsed, lambda json: _validate_line(position + 1, line, json)),
        )

    return F.array_compact(F.transform(stripped, parse_and_validate))


def _validate_line(line_no: Column, line: Column, parsed: Column) -> Column:
    index, doc_id, source = (
        parsed["value"][name] for name in ("_index", "_id", "_source")
    )
    is_valid = index.isNotNull() & doc_id.isNotNull() & source.isNotNull()
    status = F.when(is_valid, "valid").when(parsed.isNull(), "invalid_json")
    return F.struct(
        line_no.alias("line_no"),
        status.otherwise("invalid_envelope").alias("verdict"),
        F.when(is_valid, index.cast("string")).alias("doc_index"),
        F.when(is_valid, doc_id.cast("string")).alias("doc_id"),
        line.alias("line"),
        source["@timestamp"].alias("doc_time"),
    )
