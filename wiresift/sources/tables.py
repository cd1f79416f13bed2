"""Readers for the input tables. Schemas are explicit, so missing columns become typed nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wiresift.sources import schemas


def read_source(
    spark: SparkSession,
    source: str,
    name: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read table ``name`` from any Spark data source, passing ``options`` to its connector."""
    return spark.read.load(
        source, source_format, schemas.SCHEMAS_BY_TABLE[name], **options
    )


def stream_source(
    spark: SparkSession,
    source: str,
    name: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read table ``name`` as a streaming DataFrame. See `read_source`."""
    return spark.readStream.load(
        source, source_format, schemas.SCHEMAS_BY_TABLE[name], **options
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_source(spark, f"{data_dir}/{name}.parquet", name)


def read_landed_files(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    """Read the landed files of the given format, one row per file."""
    files_df = read_table(spark, data_dir, "landed_files")
    return files_df.where(files_df["file_format"] == file_format)
