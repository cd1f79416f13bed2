"""Helpers for folders and small marker files on Spark's configured file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wiresift-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A temporary subfolder of the shared folder, owned by the instance that created it."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.path = unique_folder_path(spark, name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def arrow_location(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(full_uri(spark, path).replace("s3a://", "s3://", 1))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write ``content`` to a JSON marker file using `create_file`."""
    create_file(spark, path, json.dumps(content))


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists; is another run writing here?")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
