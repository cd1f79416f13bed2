"""Helpers for adding operator results to a DataFrame while preserving its other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.relational import enrich

DeriveColumns = Callable[[Column], dict[str, Column]]


def row_key() -> Column:
    """Return a composite key of document id and text hash, since ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash as two columns. Collisions are unlikely even for trillions of values."""
    return [F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")]


def valid_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def filter_preserving_columns(
    docs: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply ``filter_fn``, exposing only ``input_cols`` by name and preserving all original columns."""
    names = [
        name if name in input_cols else _temp_column_name() for name in docs.columns
    ]
    return filter_fn(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def with_derived_columns(
    df: DataFrame, value: Column, derive: DeriveColumns
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive`` builds from it."""
    temp_col = _temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    names = df.select(struct).schema[0].dataType.names
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in names}
    )


def with_joined_columns(
    df: DataFrame, join_key: Column, results: DataFrame, derive: DeriveColumns
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from each row's match.

    ``derive`` receives a struct that is null for unmatched rows. ``results`` must be unique on its
    ``key`` column. It grows with the corpus, so it is shuffled; adaptive query execution splits
    skewed keys across tasks.
    """
    packed = _pack_results(results)
    key_col, result_col = packed.columns
    joined = df.withColumn(key_col, join_key).join(
        packed.hint("merge"), key_col, "left"
    )
    return joined.withColumns(derive(F.col(result_col))).drop(key_col, result_col)


def with_lookup_columns(
    df: DataFrame, join_key: Column, table: DataFrame, derive: DeriveColumns
) -> DataFrame:
    """Like `with_joined_columns`, but broadcast ``table`` if its measured size is small enough."""
    packed = _pack_results(table)
    key_col, result_col = packed.columns
    joined = enrich(df.withColumn(key_col, join_key), packed, [key_col], "left")
    return joined.withColumns(derive(F.col(result_col))).drop(key_col, result_col)


def _pack_results(results: DataFrame) -> DataFrame:
    payload = F.struct(*results.drop("key").columns)
    return results.select(
        F.col("key").alias(_temp_column_name()), payload.alias(_temp_column_name())
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
