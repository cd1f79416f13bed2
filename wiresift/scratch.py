"""Intermediate tables written to the shared folder so that they survive executor loss."""

from __future__ import annotations

from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wiresift.session import setting
from wiresift.storage import TemporaryFolder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Temporary Parquet tables. Unlike checkpoints, they are compressed and support pruning.

    The context manager deletes the tables on exit, so checkpoint any result needed afterwards.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._numbers = spark, count()
        self._folder = TemporaryFolder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` as a Parquet table and clean up the resulting shuffle files."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_with(self, rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Like `store`, but also return ``aggregate`` computed in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, aggregate.alias("total"))),
            observation.get["total"],
        )
