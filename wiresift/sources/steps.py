"""Numbered, atomically committed steps for stateful jobs that write multiple tables."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.sources.stored import StoredTable
from wiresift.storage import create_marker, exists, read_text

StepMetadata = dict[str, Any]


@dataclass(frozen=True)
class Step:
    """A job's current, uncommitted step. ``before`` holds the metadata from earlier steps.

    State alternates between two slots, and each step writes output to its own directory. A failed
    step therefore leaves its input intact, and a retry overwrites any partial output.
    """

    spark: SparkSession
    log_folder: str
    number: int
    before: StepMetadata

    def carried(self, state_table: StoredTable) -> DataFrame:
        """Read the state saved by the last committed step."""
        return state_table.part("slot", (self.number - 1) % 2).read()

    def carry(self, state_table: StoredTable, df: DataFrame) -> None:
        """Save ``df`` as the state for the next step. Every step must call this."""
        state_table.part("slot", self.number % 2).overwrite(df)

    def emit(self, output_table: StoredTable, df: DataFrame) -> None:
        """Add ``df`` to ``output_table`` exactly once by overwriting this step's partition."""
        output_table.part("step", self.number).overwrite(df)

    def commit(self, **facts: Any) -> None:
        """Write the step's commit marker, merging ``facts`` into the earlier metadata."""
        create_marker(
            self.spark,
            _commit_marker_path(self.log_folder, self.number),
            self.before | facts,
        )


def next_step(spark: SparkSession, commit_log_dir: str) -> Step:
    """Return the step after the last one committed in ``commit_log_dir``. Steps start at 1."""
    # Step numbers are contiguous, so binary search finds the last without listing a long history.
    committed, uncommitted = 0, 1
    while exists(spark, _commit_marker_path(commit_log_dir, uncommitted)):
        committed = uncommitted
        uncommitted = uncommitted * 2
    while uncommitted - committed > 1:
        mid = (committed + uncommitted) // 2
        if exists(spark, _commit_marker_path(commit_log_dir, mid)):
            committed = mid
        else:
            uncommitted = mid
    metadata = (
        json.loads(read_text(spark, _commit_marker_path(commit_log_dir, committed)))
        if committed
        else {}
    )
    return Step(spark, commit_log_dir, uncommitted, metadata)


def _commit_marker_path(commit_log_dir: str, step_number: int) -> str:
    return f"{commit_log_dir}/{step_number}.json"
