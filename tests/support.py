"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wiresift.relational import local_table
from wiresift.sources import schemas
from wiresift.sources.stored import column_names

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def create_df(spark, schema, rows):
    """Create a DataFrame with three partitions from ``rows``."""
    return local_table(spark, rows, schema).repartition(3)


def table(spark, table_name, rows):
    """Create an input table's DataFrame from dicts. Missing columns default to null."""
    schema = schemas.SCHEMAS_BY_TABLE[table_name]
    columns = column_names(schema)
    return create_df(spark, schema, [tuple(map(row.get, columns)) for row in rows])


def save_tables(spark, data_dir, **tables):
    """Write input tables to ``data_dir`` and return a DuckDB connection with a view of each."""
    connection = duckdb.connect()
    for name, rows in tables.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def crash(*arguments, **options):
    """Raise ``SimulatedCrash``. Patch a method with this to inject a failure."""
    raise SimulatedCrash


def collect_records(data):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    return _as_dicts(data if isinstance(data, pa.Table) else data.toArrow())


def fetch_sql_records(connection, sql):
    """Run ``sql`` in DuckDB and return the rows as dicts."""
    return _as_dicts(connection.sql(sql).to_arrow_table())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns of ``df`` (all by default) as sorted tuples."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def evaluate(spark, data_type, values, column_fn):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = create_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    results = collect_records(
        df.select("position", column_fn(df["value"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def read_table_records(data_dir, table_name):
    """Read the rows of a test table as dicts, without using Spark."""
    return _as_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_data_files(data_dir):
    """Return the contents of each part file under ``data_dir``, keyed by relative path."""
    return {
        path.relative_to(data_dir): path.read_bytes()
        for path in data_dir.rglob("part-*")
        if path.is_file()
    }


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal, ignoring row order and float rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual, connection, sql):
    """Assert that the Arrow table ``actual`` has the columns and rows DuckDB returns for ``sql``."""
    expected = connection.sql(sql).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_nested(field.type)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-12, err_msg=field.name
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert actual_col.equals(
            expected_col
        ), field.name + actual_col.combine_chunks().diff(expected_col.combine_chunks())


def _as_dicts(arrow_table):
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(fields)).to_pylist(maps_as_pydicts="strict")


def _sort_key(row):
    exact_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | dict)
    ]
    return exact_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
