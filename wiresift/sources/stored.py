"""File-based output tables with idempotent write modes that make jobs safe to rerun."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import compress
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiresift.relational import checkpoint, drop_known
from wiresift.session import setting
from wiresift.storage import exists

# The values of a table's leading partition columns.
Partition = tuple[str, ...]

_PARALLEL_LOOKUPS = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_LOCK = Lock()
_FORMAT_OPTIONS = {
    # By default, JSON truncates timestamps to milliseconds and text treats CR as a line separator.
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "text": {"lineSep": "\n"},
}


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema."""
    return StructType.fromDDL(schema).names


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class StoredTable:
    """A directory of files with an explicit schema. Concurrent writers are not supported.

    With ``rebalance``, a write shuffles so that a small partition gets one file and a large one is
    split across tasks. Disable it when each task already holds only a few partitions.
    A task writes up to ``open_files`` partitions concurrently before falling back to sorting.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True
    open_files: int = 0

    @property
    def columns(self) -> list[str]:
        """The table's column names. Any other columns are dropped on write."""
        return column_names(self.schema)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return exists(self.spark, self.path)

    def part(self, name: str, value: object) -> StoredTable:
        """Return subdirectory ``name=value`` as its own table. Reading the parent includes it."""
        return replace(self, path=f"{self.path}/{name}={value}")

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._load([self.path] if self.exists() else [])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read ``partitions`` without listing any other partition directories."""
        existing_partitions = self._stored(partitions)
        # For a streaming sink, only the metadata log identifies the committed files.
        if existing_partitions and exists(self.spark, f"{self.path}/_spark_metadata"):
            partition_key = F.concat_ws(
                "/", *self.partition_by[: len(existing_partitions[0])]
            )
            return self.read().where(
                partition_key.isin(["/".join(part) for part in existing_partitions])
            )
        return self._load(list(map(self._folder_of, existing_partitions)))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return sorted(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def holds_only(self, keys_df: DataFrame) -> bool:
        """Return whether every existing row in the partitions of ``keys_df`` has a match in it.

        Only the distinct keys are shuffled, which is far cheaper than joining the full rows.
        """
        existing_keys_df = (
            self.read_partitions(self.partitions_of(keys_df))
            .select(*keys_df.columns)
            .distinct()
        )
        return existing_keys_df.join(keys_df, keys_df.columns, "left_anti").count() == 0

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._save(self._writer(self._arranged(df)).mode("append"))

    def append_new(
        self, df: DataFrame, keys: Sequence[str], ranged: Sequence[str] = ()
    ) -> None:
        """Append only rows whose ``keys`` are not in the table yet, making reruns idempotent.

        The lookup prunes existing rows outside the value range of ``df`` in any partition or
        ``ranged`` column.
        """
        if self.exists():
            df = drop_known(
                checkpoint(df), self.read(), keys, [*self.partition_by, *ranged]
            )
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        writer = self._writer(self._arranged(df)).option(
            "partitionOverwriteMode", "static"
        )
        self._save(writer.mode("overwrite"))

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``covering``."""
        existing_partitions = self._stored(covering)
        observation = Observation()
        df = self._arranged(df)
        empty_df = df.drop(*self.partition_by).limit(0)
        if existing_partitions:
            df = df.observe(
                observation, F.collect_set(F.array(*self.partition_by)).alias("parts")
            )
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        self._save(writer.mode("overwrite"))
        if existing_partitions:
            for part in set(existing_partitions) - set(
                map(tuple, observation.get["parts"])
            ):
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    self._folder_of(part)
                )

    def replace_rows(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``.

        ``keys_df`` has a subset of the table's columns, including the partition columns. Only its
        partitions are rewritten, and all rows of ``df`` must belong to them.
        """
        partitions = self.partitions_of(keys_df)
        unmatched_df = self.read_partitions(partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.replace_partitions(
            unmatched_df.unionByName(df.select(*self.columns)), covering=partitions
        )

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.file_format, {})

    def _folder_of(self, partition: Partition) -> str:
        segments = (
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )
        return "/".join([self.path, *segments])

    def _stored(self, partitions: Iterable[Partition]) -> list[Partition]:
        partitions = list(partitions) if self.exists() else []
        with ThreadPoolExecutor(_PARALLEL_LOOKUPS) as pool:
            exists_mask = pool.map(
                lambda part: exists(self.spark, self._folder_of(part)), partitions
            )
            return list(compress(partitions, exists_mask))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        df = reader.options(basePath=self.path, **self._options).load(paths)
        return df.select(*self.columns)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        if self.partition_by and self.rebalance:
            return df.hint("rebalance", *self.partition_by)
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(**self._options)
        return writer.partitionBy(*self.partition_by)

    def _save(self, writer: DataFrameWriter) -> None:
        if not self.open_files:
            writer.save(self.path)
            return
        # The setting is session-wide, so lock to stop one write from resetting it during another.
        with _OPEN_FILES_LOCK, setting(
            self.spark, _OPEN_FILES_SETTING, self.open_files
        ):
            writer.save(self.path)
