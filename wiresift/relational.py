"""Join and aggregation helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from wiresift.functions.times import from_micros
from wiresift.session import parallelism
from wiresift.storage import shared_folder

BROADCAST_LIMIT_SETTING = "spark.wiresift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
ROWS_PER_TASK_SETTING = "spark.wiresift.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint`, but also return ``aggregates`` computed in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed = checkpoint(rows.observe(observation, *agg_exprs))
    return checkpointed, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def config_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a `local_table`, with a broadcast hint if it is within the broadcast limit."""
    table = local_table(spark, rows, schema)
    return F.broadcast(table) if len(repr(rows)) <= _broadcast_limit(spark) else table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. They must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark pushes a regular filter down towards the scan, which evaluates those columns twice.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(1))))
    ).drop("_kept")


def max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in ``column``, or None if there are no rows."""
    return from_micros(rows.agg(F.unix_micros(F.max(column))).first()[0])


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a shuffle partition count that keeps partitions small. Triggers a count of ``rows``.

    Up to the bypass merge threshold, Spark streams rows directly to shuffle files. With more
    partitions, it sorts each input split in memory, uncompressed. The count is therefore capped at
    the threshold unless that would make a shuffle partition larger than the largest input split.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    split_counts = (
        rows.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    total_rows, max_split_rows = (
        n or 0 for n in split_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = ceil(total_rows / rows_per_task)
    if total_rows <= bypass_threshold * max_split_rows:
        num_partitions = min(num_partitions, bypass_threshold)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any per-key ``aggregates``.

    Uses an aggregation rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    return _select_row_per_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row per key by ``order``."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


class Dimension:
    """A dimension table with one row per join key, used to enrich much larger fact tables.

    The table is checkpointed and its size estimated. It is broadcast if within the broadcast limit.
    Otherwise it is shuffled, and each hot key is salted in proportion to its share of fact rows.
    With no join keys, its single row is attached to every fact row.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> None:
        self.keys = list(keys)
        self.rows, self.totals = checkpoint_with_aggregates(
            rows, size=_estimate_size_bytes(rows.columns), **aggregates
        )

    @property
    def is_empty(self) -> bool:
        """Whether the dimension has no rows."""
        return self.totals["size"] == 0

    def attach_to(
        self, facts: DataFrame, how: str = "inner", skew_source: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to this dimension; ``how`` is inner, left, left_semi or left_anti.

        Pass ``skew_source`` to detect hot keys on a cheaper DataFrame with the same key distribution.
        """
        if not self.keys:
            return self._attach_single_row(facts)
        if self._is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        hot_keys = self._hot_keys(
            facts if skew_source is None else skew_source
        ).join_side()
        num_salts = F.coalesce("_ways", F.lit(1))
        atomic_columns = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted_facts = facts.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(*atomic_columns), num_salts)
        )
        replicated_dim = self.rows.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_facts.join(
            replicated_dim.drop("_ways").hint("merge"), [*self.keys, "_salt"], how
        )
        return joined.drop("_ways", "_salt")

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, else a merge hint. For unskewed joins."""
        return self.rows.hint("broadcast" if self._is_small else "merge")

    @property
    def _is_small(self) -> bool:
        return self.totals["size"] <= _broadcast_limit(self.rows.sparkSession)

    def _hot_keys(self, facts: DataFrame) -> Dimension:
        """Find keys exceeding one task's share of ``facts``. There are fewer such keys than tasks."""
        key_counts, totals = checkpoint_with_aggregates(
            facts.groupBy(*self.keys).count(), facts=F.sum("count")
        )
        rows_per_task = (totals["facts"] or 1) / parallelism(facts.sparkSession)
        num_salts = F.ceil(F.col("count") / rows_per_task).alias("_ways")
        return Dimension(
            key_counts.select(*self.keys, num_salts).where("_ways > 1"), self.keys
        )

    def _attach_single_row(self, facts: DataFrame) -> DataFrame:
        enriched = facts.withColumn("_row", self.rows.select(F.struct("*")).scalar())
        return enriched.where(F.lit(not self.is_empty)).select(*facts.columns, "_row.*")


def enrich(
    facts: DataFrame, rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension table with one row per key; see `Dimension`."""
    return Dimension(rows, keys).attach_to(facts, how)


def drop_known(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    ranged: Sequence[str] = (),
) -> DataFrame:
    """Anti-join ``rows`` on ``keys`` against ``existing``, a stored table with a long history.

    The scan of ``existing`` is pruned to the min/max of ``rows`` in each ``ranged`` column. The
    history is not shuffled when the keys of ``rows`` are within the broadcast limit. ``rows`` is
    read more than once, so it should be materialized or cached.
    """
    bound_exprs = [F.array(F.min(name), F.max(name)).alias(name) for name in ranged]
    # Collect via Arrow so timestamps stay timezone-aware and round-trip correctly as literals.
    (stats,) = (
        rows.agg(_estimate_size_bytes(keys).alias("_size"), *bound_exprs)
        .toArrow()
        .to_pylist()
    )
    for name in ranged:
        existing = existing.where(F.col(name).between(*stats[name]))
    existing = existing.select(*keys)
    if stats["_size"] <= _broadcast_limit(rows.sparkSession):
        existing = existing.join(
            F.broadcast(rows.select(*keys)), list(keys), "left_semi"
        )
    return rows.join(existing, list(keys), "left_anti")


def _select_row_per_key(agg_func, rows, keys, order, aggregates) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    # Selecting a whole row uses a sort-based aggregate. A leading hash short-circuits most comparisons.
    aggregated = rows.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return aggregated.select(*columns, *aggregates)


def _estimate_size_bytes(columns: Sequence[str]) -> Column:
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*columns)))), F.lit(0))


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
