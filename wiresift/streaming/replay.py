"""Run streaming jobs, and replay tables through them to backfill or test restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wiresift.session import parallelism, setting

DEFAULT_NUM_BATCHES = 3

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

StreamJob = Callable[[DataFrame], DataStreamWriter]


def run_stream(
    writer: DataStreamWriter, trigger_interval: timedelta | None = None
) -> None:
    """Run a streaming query from its checkpoint.

    Run indefinitely if ``trigger_interval`` is set; otherwise process the available data and stop.
    """
    spark = SparkSession.active()
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    # Limit file listing parallelism: by default, Spark starts one task per file in a micro-batch.
    with setting(spark, _LISTING_TASKS_SETTING, parallelism(spark)):
        writer.start().awaitTermination()


def split_into_batches(
    df: DataFrame, order_column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by ``order_column`` into up to ``num_batches`` similar-sized consecutive ranges."""
    is_timestamp = dict(df.dtypes)[order_column] == "timestamp"
    sort_key = F.unix_micros(order_column) if is_timestamp else F.col(order_column)
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(F.percentile_approx(sort_key, probabilities, 100)).first()[0] or []
    )
    batches = []
    for quantile in sorted(set(quantiles[:-1])):
        upper_bound = (
            F.timestamp_micros(F.lit(quantile)) if is_timestamp else F.lit(quantile)
        )
        batches.append(df.where(F.col(order_column) <= upper_bound))
        df = df.where(F.col(order_column) > upper_bound)
    return [*batches, df]


def replay_batch(batch_df: DataFrame, input_path: str, job: StreamJob) -> None:
    """Append ``batch_df`` to ``input_path`` and restart ``job`` to process it as one micro-batch."""
    batch_df.write.mode("append").parquet(input_path)
    run_stream(
        job(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_path)
        )
    )


def replay_table(
    df: DataFrame,
    order_column: str,
    input_path: str,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` through ``job`` in consecutive ranges of ``order_column``; see `replay_batch`."""
    for batch_df in split_into_batches(df, order_column, num_batches):
        replay_batch(batch_df, input_path, job)
