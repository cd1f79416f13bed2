"""Compute exact quantiles for groups of any size, without collecting or sorting their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiresift.relational import Dimension

_BINS = 1024


def exact_quantiles(
    df: DataFrame, column: str, quantile: float, group_cols: Sequence[str]
) -> DataFrame:
    """Return the exact nearest-rank ``quantile`` of ``column`` for each group.

    Values must be finite. Each iteration builds an equal-width histogram of the remaining
    candidates and keeps the bin containing the target rank, until all values in that bin are equal.
    This usually takes two or three iterations.
    """
    values = df.select(*group_cols, F.col(column).alias("value")).where(
        "value IS NOT NULL"
    )
    min_max_aggs = [F.min("value").alias("low"), F.max("value").alias("high")]
    target_rank = F.expr(
        f"greatest(bigint(ceil({quantile:.15f}BD * count(*))), 1) AS rank"
    )
    bounds = values.groupBy(*group_cols).agg(*min_max_aggs, target_rank)
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols, "rank").orderBy("low")
    )
    while True:
        bounds_lookup = Dimension(
            bounds, group_cols, open=F.count_if(F.col("low") < F.col("high"))
        )
        if not bounds_lookup.totals["open"]:
            return bounds_lookup.rows.select(
                *group_cols, F.col("low").alias("quantile")
            )
        bounds = (
            bounds_lookup.attach_to(values)
            .where("value BETWEEN low AND high")
            .groupBy(
                *group_cols,
                "rank",
                F.expr(f"floor({_BINS} * try_divide(value - low, high - low))"),
            )
            .agg(*min_max_aggs, F.count("*").alias("size"))
            .withColumn("rank", F.col("rank") - cumulative_count + F.col("size"))
            .where("rank BETWEEN 1 AND size")
            .select(*group_cols, "low", "high", "rank")
        )
