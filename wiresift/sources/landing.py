"""Read and write landing directories of plain or compressed UTF-8 files of any name and size.

No metadata is inferred from file names. A file's ID is derived from its path, size and modification
time, and its landing time is the modification time. The directory's manifest can override both and
supply the source host. Spark's text source cannot number lines and skips empty and hidden files, so
tasks read the bytes directly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiresift.relational import checkpoint
from wiresift.session import parallelism
from wiresift.sources.stored import StoredTable
from wiresift.sources.text_file import TextFile
from wiresift.storage import arrow_location, make_folder

# Large files are split across tasks in ranges of about this many bytes.
RANGE_BYTES_SETTING = "spark.wiresift.fileRangeBytes"
DEFAULT_RANGE_BYTES = 64 << 20
FILE_COLUMNS = ("file_id", "landed_at", "file_path", "source_host")
MANIFEST = "file_path string, file_id bigint, landed_at timestamp, source_host string"

_LISTING = "file_path string, size bigint, modified_ns bigint"
_METADATA_FILE_PATTERN = re.compile(
    r"_manifest/.*|(.*/)?(_SUCCESS|\.[^/]*\.crc)", re.DOTALL
)

Row = dict[str, Any]


@dataclass(frozen=True)
class Folder:
    """A directory handle for use on executors. Each ``file_path`` is relative to ``root``."""

    file_system: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve the Spark path ``path`` to a `Folder`."""
        return cls(*arrow_location(spark, path))

    def open(self, row: Row) -> TextFile:
        """Return the `TextFile` for a row from `list_files`."""
        return TextFile(
            self.file_system, f"{self.root}/{row['file_path']}", row["size"]
        )

    def visit(
        self,
        files_df: DataFrame,
        func: Callable[[TextFile, Row], Iterable[Row]],
        result_schema: str,
    ) -> DataFrame:
        """Flat-map ``func`` over the files, adding the ``result_schema`` columns to each row."""
        output_schema = StructType(
            [*files_df.schema, *StructType.fromDDL(result_schema)]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for result in func(self.open(row), row):
                        yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

        return files_df.mapInArrow(process_batches, output_schema)


def manifest_table(spark: SparkSession, landing_dir: str) -> StoredTable:
    """Return the file metadata table of ``landing_dir``. Null values fall back to the defaults."""
    return StoredTable(spark, f"{landing_dir}/_manifest/files", MANIFEST)


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each file's path, ``size`` and ``modified_ns``, joined with its manifest entry."""
    folder = Folder.at(spark, landing_dir)
    schema = to_arrow_schema(StructType.fromDDL(_LISTING))

    def scan_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = folder.file_system.get_file_info(
            FileSelector(folder.root, recursive=True)
        )
        files = [
            {"file_path": path, "size": entry.size, "modified_ns": entry.mtime_ns}
            for entry in entries
            for path in [entry.path[len(folder.root) + 1 :]]
            if entry.is_file and not _METADATA_FILE_PATTERN.fullmatch(path)
        ]
        yield pa.RecordBatch.from_pylist(files, schema)

    manifest_df = (
        manifest_table(spark, landing_dir).read().dropDuplicates(["file_path"])
    )
    listing_df = spark.range(1, numPartitions=1).mapInArrow(scan_directory, _LISTING)
    modified_at = F.expr("timestamp_micros(modified_ns div 1000)")
    return listing_df.join(manifest_df, "file_path", "left").withColumn(
        "landed_at", F.coalesce("landed_at", modified_at)
    )


def read_whole_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each file as `FILE_COLUMNS` and ``file_body``, for formats validated as a whole."""
    contents_df = Folder.at(spark, landing_dir).visit(
        _list_files_with_ids(spark, landing_dir),
        lambda file, _: [{"body": file.read()}],
        "body binary",
    )
    return contents_df.select(
        *FILE_COLUMNS, F.col("body").cast("string").alias("file_body")
    )


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files in ``landing_dir`` with `read_range_lines`. A trailing newline is optional."""
    folder = Folder.at(spark, landing_dir)
    split_size = range_bytes(spark)
    files_df = folder.visit(
        _list_files_with_ids(spark, landing_dir),
        lambda file, _: [
            {"cuts": file.cuts(0, split_size, finished_only=False), "lines_read": 0}
        ],
        "cuts array<bigint>, lines_read bigint",
    )
    return read_range_lines(folder, numbered_ranges(folder, files_df))


def range_bytes(spark: SparkSession) -> int:
    """Return the target size in bytes of the file range that a task reads at a time."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def numbered_ranges(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Split files into byte ranges at their ``cuts``, adding ``n_lines`` and ``lines_before``.

    ``lines_read`` is the number of lines before a file's first range. The result is checkpointed.
    """

    def count_lines(file: TextFile, row: Row) -> Iterator[Row]:
        blocks = file.line_blocks(row["start"], row["stop"])
        yield {"n_lines": sum(block.count(b"\n", 0, -1) + 1 for block in blocks)}

    bounds = F.expr("inline(arrays_zip(cuts, slice(cuts, 2, size(cuts))))").alias(
        "start", "stop"
    )
    ranges_df = files_df.select(*FILE_COLUMNS, "size", "lines_read", bounds).where(
        "stop IS NOT NULL"
    )
    line_counts_df = folder.visit(
        _repartition_ranges(ranges_df), count_lines, "n_lines bigint"
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    lines_before = F.col("lines_read") + running_total - F.col("n_lines")
    return checkpoint(
        _repartition_ranges(line_counts_df.withColumn("lines_before", lines_before))
    )


def read_range_lines(folder: Folder, ranges_df: DataFrame) -> DataFrame:
    """Read each non-empty line as `FILE_COLUMNS`, ``line_no``, ``byte_offset`` and ``line``.

    Lines end with LF or CRLF. ``line_no`` is 1-based and also counts empty lines.
    """

    def read_blocks(file: TextFile, row: Row) -> Iterator[Row]:
        line_no = row["lines_before"] + 1
        offset = row["start"]
        for block in file.line_blocks(row["start"], row["stop"]):
            raw_lines = block.removesuffix(b"\n").split(b"\n")
            yield {
                "first_no": line_no,
                "offsets": list(
                    accumulate((len(line) + 1 for line in raw_lines), initial=offset)
                ),
                "text": block,
            }
            line_no = line_no + len(raw_lines)
            offset = offset + len(block)
        if (line_no - 1, offset) != (row["lines_before"] + row["n_lines"], row["stop"]):
            raise OSError(f"{row['file_path']} was replaced while it was being read")

    blocks_df = folder.visit(
        ranges_df, read_blocks, "first_no bigint, offsets array<bigint>, text binary"
    )
    line_array = F.split(
        F.replace(F.col("text").cast("string"), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    lines_df = blocks_df.select(
        "*", F.posexplode(line_array).alias("index", "line")
    ).where("line != ''")
    return lines_df.selectExpr(
        *FILE_COLUMNS,
        "first_no + index AS line_no",
        "offsets[index] AS byte_offset",
        "line",
    )


def write_landing_folder(files_df: DataFrame, landing_dir: str) -> None:
    """Restore a table of landed files to a directory: write the manifest, then one file per row.

    Each task writes its own rows. Names and contents are deterministic, so retries are idempotent.
    """
    spark = files_df.sparkSession
    with_paths_df = files_df.withColumn(
        "file_path", F.format_string("%d.txt", "file_id")
    )
    make_folder(spark, landing_dir)
    manifest_table(spark, landing_dir).append(with_paths_df)
    folder = Folder.at(spark, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["body"]):
                with folder.file_system.open_output_stream(
                    f"{folder.root}/{path}"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    body = F.coalesce("file_body", F.lit("")).cast("binary").alias("body")
    written_df = with_paths_df.select("file_path", body).mapInArrow(
        write_files, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()


def _list_files_with_ids(spark: SparkSession, landing_dir: str) -> DataFrame:
    file_id = F.coalesce("file_id", F.xxhash64("file_path", "size", "modified_ns"))
    files_df = checkpoint(list_files(spark, landing_dir).withColumn("file_id", file_id))
    return files_df.repartitionByRange(parallelism(spark), "file_path")


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    """Repartition the small but expensive range rows, which Spark would otherwise run as one task."""
    return ranges_df.repartition(
        parallelism(ranges_df.sparkSession), "file_path", "start"
    )
