"""Stateful streaming jobs that store their state in tables.

Spark's keyed state sends all rows for a key to one task, and here a single device, alert name or
document id may account for a third of the traffic. These jobs therefore run the skew-safe batch
operators on each micro-batch together with the state saved by the previous one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wiresift.sources.steps import StepMetadata, Step, next_step
from wiresift.sources.stored import StoredTable, empty_dataframe
from wiresift.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    replay_batch,
    run_stream,
    split_into_batches,
)


class SteppedJob(ABC):
    """A streaming job that stores its output, state and checkpoint under one root folder."""

    input_schema: str
    # Input must arrive ordered by this column.
    input_order: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @property
    def facts(self) -> StepMetadata:
        """The job's committed metadata, such as its clock and counters."""
        return self._next_step().before

    def writer(self, stream: DataFrame, end_of_input: bool = False) -> DataStreamWriter:
        """Return a writer for ``stream``, ready for a trigger and ``start()``; see `process`."""
        writer = stream.writeStream.foreachBatch(
            partial(self.process, end_of_input=end_of_input)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint")

    def run(
        self,
        stream: DataFrame,
        trigger_interval: timedelta | None = None,
        end_of_input: bool = False,
    ) -> None:
        """Run the job with `run_stream`. Set ``end_of_input`` if no more input will ever arrive."""
        run_stream(self.writer(stream), trigger_interval)
        if end_of_input:
            self.finish()

    def replay(self, df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES) -> None:
        """Replay a stored table in up to ``deliveries`` batches, restarting the job for each."""
        batches = split_into_batches(df, self.input_order, deliveries)
        for batch_df in batches:
            job = partial(self.writer, end_of_input=batch_df is batches[-1])
            replay_batch(batch_df, f"{self.root}/inbox", job)
        self.finish()

    def process(
        self, batch_df: DataFrame, batch_id: int, end_of_input: bool = False
    ) -> None:
        """Process a micro-batch unless already committed. ``end_of_input`` marks the last batch."""
        step = self._next_step()
        if batch_id > step.before.get("batch_id", -1):
            step.commit(batch_id=batch_id, **self.advance(step, batch_df, end_of_input))

    def finish(self) -> None:
        """Flush buffered output once the job has stopped and its input has ended."""
        step = self._next_step()
        if self.holds_back(step.before):
            empty_df = empty_dataframe(self.spark, self.input_schema)
            step.commit(**self.advance(step, empty_df, end_of_input=True))

    def held(self, state_table: StoredTable) -> DataFrame:
        """Return the current rows of ``state_table``."""
        return self._next_step().carried(state_table)

    @abstractmethod
    def advance(
        self, step: Step, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        """Process ``batch_df`` and return the metadata to commit with the step."""

    def holds_back(self, metadata: StepMetadata) -> bool:
        """Return whether there is buffered output to flush at the end of input."""
        return False

    def _state_table(self, name: str, schema: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/state/{name}", schema)

    def _next_step(self) -> Step:
        return next_step(self.spark, f"{self.root}/steps")
