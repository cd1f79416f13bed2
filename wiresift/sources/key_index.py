"""Deduplication index of the keys written by a job's earlier runs, compacted into few files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.relational import drop_known, union_all
from wiresift.sources.stored import StoredTable, column_names

_NUM_BUCKETS = 1024


class KeyIndex:
    """A key index over the rows that ``read_run`` returns for each completed run, numbered from 1.

    Runs are compacted into levels that match the bits of the run count: level k holds 2^k runs, so
    n runs occupy at most log2(n) + 1 levels. A merge only overwrites an unused level, so it is safe
    to retry after a failure. Each level is sorted by hash bucket, which lets a small lookup skip
    most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        read_run: Callable[[int], DataFrame],
    ) -> None:
        self._levels = StoredTable(spark, path, f"{keys}, bucket int")
        self._keys = column_names(keys)
        self._rows_of_run = read_run

    def drop_known(self, df: DataFrame, last_run: int) -> DataFrame:
        """Drop rows whose keys appear in any run up to and including ``last_run``.

        All runs before ``last_run`` must already be merged.
        """
        if not last_run:
            return df
        num_merged = last_run - 1
        level_dfs = [
            self._level(k).read()
            for k in range(num_merged.bit_length())
            if num_merged >> k & 1
        ]
        known_keys_df = self._keys_of(self._rows_of_run(last_run))
        if level_dfs:
            buckets = self._keys_of(df).agg(F.collect_set("bucket")).first()[0]
            known_keys_df = union_all([known_keys_df, *level_dfs]).where(
                F.col("bucket").isin(buckets)
            )
        return drop_known(df, known_keys_df, self._keys, ranged=self._keys)

    def merge(self, run: int) -> None:
        """Merge the keys of ``run`` into the index. It must directly follow the last merged run."""
        if run:
            level = (run & -run).bit_length() - 1
            lower_level_dfs = (self._level(k).read() for k in range(level))
            keys_df = union_all(
                [self._keys_of(self._rows_of_run(run)), *lower_level_dfs]
            )
            sorted_df = keys_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            self._level(level).overwrite(sorted_df)

    def _keys_of(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash(*self._keys), F.lit(_NUM_BUCKETS))
        return df.select(*self._keys, bucket.alias("bucket"))

    def _level(self, level: int) -> StoredTable:
        return self._levels.part("level", level)
