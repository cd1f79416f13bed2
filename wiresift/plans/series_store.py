"""Time series store, deduplicated by series and timestamp, and its text export."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import utc_hour
from wiresift.operators.series import (
    exposition_lines,
    deduplicate_reports,
    with_series_key,
)
from wiresift.sources import schemas
from wiresift.sources.stored import StoredTable

SAMPLES = """
    metric string, series_key string, ts timestamp, kind string, sample_value double,
    sample_seq bigint
"""

# Up to this many hours, one file per task and hour is cheaper than reshuffling the merged samples.
_HOUR_COUNT_THRESHOLD = 6


def series_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the series store at ``path``, partitioned by UTC sample hour."""
    return StoredTable(spark, path, f"{SAMPLES}, hour string", ("hour",))


def read_reported_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read reported samples from an ingestion table, decoded SNMP sample table or series store."""
    reader = spark.read.schema(
        f"{schemas.METRIC_SAMPLES}, pdu_seq bigint, series_key string"
    )
    samples = with_series_key(
        reader.parquet(path).withColumnRenamed("series_key", "stored_key")
    )
    return samples.withColumns(
        {
            "series_key": F.coalesce("stored_key", "series_key"),
            "sample_seq": F.coalesce("sample_seq", "pdu_seq", F.lit(0)),
        }
    )


def merge_into_store(samples: DataFrame, path: str) -> None:
    """Merge a batch of samples into the store, rewriting only the affected hourly partitions.

    Deduplication keeps the first report of each sample, so batches may overlap, be replayed or
    arrive out of order.
    """
    store = series_store(samples.sparkSession, path)
    hour = utc_hour(F.col("ts"))
    samples = samples.withColumn("hour", hour).select(*store.columns)
    hours = store.partitions_of(samples)
    merged = deduplicate_reports(samples.unionByName(store.read_partitions(hours)))
    store = replace(store, rebalance=len(hours) > _HOUR_COUNT_THRESHOLD)
    store.replace_partitions(merged.withColumn("hour", hour))


def export_text(samples: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one exposition-format line per sample, and return the lines."""
    lines = exposition_lines(samples)
    lines.select("line").write.mode("overwrite").text(path)
    return lines
