"""Streaming decoding of SNMP readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import from_micros, in_range
from wiresift.operators.snmp.catalog import Catalog
from wiresift.operators.snmp.samples import decode_scrapes
from wiresift.operators.snmp.selection import find_scrape_failures
from wiresift.operators.snmp.targets import get_current_targets
from wiresift.plans.snmp_samples import SampleTables, with_day
from wiresift.scratch import ScratchTables
from wiresift.sources import schemas
from wiresift.sources.steps import StepMetadata, Step
from wiresift.streaming.stepped_job import SteppedJob


class SampleStream(SteppedJob):
    """Decodes readings that arrive in poll time order.

    Filters and lookups need a complete scrape, but a scrape may span micro-batches. Readings with
    the latest poll time are therefore buffered until a later poll time shows they are complete.
    Scrape outcomes and targets are reloaded for each micro-batch.
    """

    input_schema = schemas.SNMP_PDUS
    input_order = "ts"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: Catalog,
        read_scrapes: Callable[[], DataFrame],
        read_targets: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, root)
        self.catalog = catalog
        self.tables = SampleTables(spark, root)
        self.open_scrapes = self._state_table("readings", schemas.SNMP_PDUS)
        self._read_scrapes = read_scrapes
        self._read_targets = read_targets

    def advance(
        self, step: Step, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        readings = batch_df.unionByName(step.carried(self.open_scrapes))
        first_ts, last_ts = readings.agg(
            *(F.unix_micros(f("ts")) for f in (F.min, F.max))
        ).first()
        buffered_ts = None if end_of_input else last_ts
        is_complete = in_range(
            F.col("ts"), from_micros(first_ts), from_micros(buffered_ts)
        )
        failures = find_scrape_failures(self._read_scrapes().where(is_complete))
        targets = get_current_targets(self._read_targets())
        with ScratchTables(self.spark) as scratch:
            complete_readings = readings.where(is_complete)
            samples, rejects = decode_scrapes(
                complete_readings, self.catalog, scratch, failures, targets
            )
            step.emit(self.tables.samples, with_day(samples))
            step.emit(self.tables.rejects, with_day(rejects))
        step.carry(self.open_scrapes, readings.where(~is_complete))
        return {"held_ts": buffered_ts}

    def holds_back(self, metadata: StepMetadata) -> bool:
        return metadata.get("held_ts") is not None
