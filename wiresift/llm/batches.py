"""Apply vectorised Python functions to a column in batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiresift.llm.arrays import lengths_to_offsets

BATCH_BYTES = 2 << 20
BATCH_ROWS = 2048


class WorkerCache:
    """A value built lazily once per Python worker and reused across the tasks of a job.

    ``build`` is broadcast along with its closure, so the closure must be bounded in size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]) -> None:
        self._state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        """Return this worker's cached value, building it on first access."""
        state = self._state.value
        if "value" not in state:
            state["value"] = pickle.loads(state["build"])()
        return state["value"]


def bounded_slices(sizes: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as ``"id long, name string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named NumPy or Arrow arrays and cast it to ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def map_batches_to_struct(
    func: Callable[[pa.Array], Mapping[str, Any]], values: Column, ddl: str
) -> Column:
    """Apply ``func`` to batches of ``values``, returning one struct per row with schema ``ddl``."""
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch)):
                yield record_batch(func(batch[row_slice]), schema).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(values)
