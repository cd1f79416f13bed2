"""Tail log files as they are created, appended to, renamed, compressed or replaced.

Spark's file source reads each path only once. This job instead tracks each file's read offset in a
table. A changed file is identified by a content fingerprint: it resumes a tracked file if it has
the same first line and the same bytes just before the saved offset.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wiresift.relational import checkpoint, checkpoint_with_aggregates
from wiresift.session import parallelism
from wiresift.sources import landing
from wiresift.sources.landing import Folder, Row
from wiresift.sources.steps import Step, next_step
from wiresift.sources.stored import StoredTable
from wiresift.sources.text_file import TextFile

POSITIONS = """
    file_id bigint, file_path string, size bigint, modified_ns bigint, first_line binary,
    last_bytes binary, bytes_read bigint, lines_read bigint
"""
_PLANNED_READS = (
    f"{POSITIONS}, landed_at timestamp, source_host string, cuts array<bigint>"
)
_FILE_VERSION_COLUMNS = ["file_path", "size", "modified_ns"]
_RESUME_COLUMNS = ("file_id", "bytes_read", "lines_read")
_FINGERPRINT_BYTES = 64 << 10


class FileFollower:
    """Decodes new lines from the files in ``folder`` and appends them to ``output`` exactly once.

    ``decode`` receives the output of `landing.read_range_lines`. A line is read only once it is
    terminated, unless ``whole_files`` indicates that files arrive complete. Progress is stored
    under the output folder.
    """

    def __init__(
        self,
        folder: str,
        output: StoredTable,
        decode: Callable[[DataFrame], DataFrame],
        whole_files: bool = False,
    ) -> None:
        self.spark = output.spark
        self.folder = folder
        self.output = output
        self._decode = decode
        self._whole_files = whole_files
        self._positions = StoredTable(
            self.spark, f"{output.path}/_progress/files", POSITIONS
        )

    def positions(self) -> DataFrame:
        """Return the id, current path and read offset of each file seen by the last poll."""
        return self._next_step().carried(self._positions)

    def poll(self) -> None:
        """Ingest the data written since the last poll. A failed poll is safe to retry."""
        step = self._next_step()
        folder = Folder.at(self.spark, self.folder)
        tracked_files = step.carried(self._positions)
        listed_files, totals = checkpoint_with_aggregates(
            landing.list_files(self.spark, self.folder).join(
                tracked_files.select(
                    *_FILE_VERSION_COLUMNS, F.lit(True).alias("unchanged")
                ),
                _FILE_VERSION_COLUMNS,
                "left",
            ),
            changed=F.count_if(F.isnull("unchanged")),
        )
        if not totals["changed"]:
            return
        changed_files = listed_files.where("unchanged IS NULL")
        planned_reads = self._plan(
            folder,
            changed_files,
            tracked_files.join(listed_files, _FILE_VERSION_COLUMNS, "left_anti"),
            step,
        )
        ranges = landing.numbered_ranges(folder, planned_reads)
        step.emit(self.output, self._decode(landing.read_range_lines(folder, ranges)))

        new_line_counts = ranges.groupBy("file_path").agg(
            F.sum("n_lines").alias("n_lines")
        )
        updated_positions = planned_reads.join(
            new_line_counts, "file_path", "left"
        ).withColumn("lines_read", F.expr("lines_read + coalesce(n_lines, 0)"))
        unchanged_positions = tracked_files.join(
            listed_files, _FILE_VERSION_COLUMNS, "left_semi"
        )
        step.carry(
            self._positions,
            unchanged_positions.unionByName(
                updated_positions.select(*unchanged_positions.columns)
            ),
        )
        step.commit()

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that polls on each trigger."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda *_: self.poll())
        return writer.option(
            "checkpointLocation", f"{self.output.path}/_progress/ticks"
        )

    def _plan(
        self,
        folder: Folder,
        changed_files: DataFrame,
        stale_positions: DataFrame,
        step: Step,
    ) -> DataFrame:
        """Match ``changed_files`` to ``stale_positions`` and compute the unread byte ranges."""
        range_bytes = landing.range_bytes(self.spark)
        complete_lines_only = not self._whole_files
        schema = to_arrow_schema(StructType.fromDDL(_PLANNED_READS))

        def plan_reads(files: pa.Table, positions: pa.Table) -> pa.Table:
            rows = []
            for row in _with_positions(
                folder, files.to_pylist(), positions.to_pylist()
            ):
                file = folder.open(row)
                split_offsets = file.cuts(
                    row["bytes_read"], range_bytes, complete_lines_only
                )
                end_position = {
                    "bytes_read": split_offsets[-1],
                    "last_bytes": _hash_bytes_before(file, split_offsets[-1]),
                }
                rows.append(row | end_position | {"cuts": split_offsets})
            return pa.Table.from_pylist(rows, schema)

        num_partitions = parallelism(self.spark)
        repartitioned_files = changed_files.repartition(num_partitions, "file_path")
        fingerprinted_files = folder.visit(
            repartitioned_files, _hash_first_line, "first_line binary"
        )
        grouped_files, grouped_positions = (
            df.repartition(num_partitions, "first_line").groupBy("first_line")
            for df in (fingerprinted_files, stale_positions)
        )
        file_id = F.coalesce(
            "file_id", F.xxhash64("file_path", "first_line", F.lit(step.number))
        )
        planned_reads = grouped_files.cogroup(grouped_positions).applyInArrow(
            plan_reads, _PLANNED_READS
        )
        return checkpoint(planned_reads.withColumn("file_id", file_id))

    def _next_step(self) -> Step:
        return next_step(self.spark, f"{self.output.path}/_progress/steps")


def _with_positions(
    folder: Folder, files: list[Row], positions: list[Row]
) -> Iterator[Row]:
    """Yield each file with the id and offset of the tracked file it resumes, or offset 0 if new.

    The largest saved offset is matched first because it has the fewest candidates. If several
    files match, they are identical up to that offset, so any choice reads each line exactly once.
    """
    files = sorted(files, key=lambda row: row["file_path"])
    for position in sorted(
        positions, key=lambda row: (-row["bytes_read"], row["file_path"])
    ):
        # A rotated file's name sorts next to its old one, so start the search there.
        start_index = bisect_left(
            files, position["file_path"], key=lambda row: row["file_path"]
        )
        allowed_ids = (None, position["file_id"])
        for index in range(start_index - len(files), start_index):
            file = folder.open(files[index])
            is_candidate = files[index]["file_id"] in allowed_ids
            if (
                is_candidate
                and _hash_bytes_before(file, position["bytes_read"])
                == position["last_bytes"]
            ):
                yield files.pop(index) | {
                    name: position[name] for name in _RESUME_COLUMNS
                }
                break
    yield from (row | {"bytes_read": 0, "lines_read": 0} for row in files)


def _hash_first_line(file: TextFile, _: Row) -> Iterator[Row]:
    line, *_ = file.read(0, _FINGERPRINT_BYTES).partition(b"\n")
    yield {"first_line": hashlib.sha256(line.removesuffix(b"\r")).digest()}


def _hash_bytes_before(file: TextFile, offset: int) -> bytes:
    return hashlib.sha256(
        file.read(max(offset - _FINGERPRINT_BYTES, 0), offset)
    ).digest()
