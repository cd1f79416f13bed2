"""Jobs that decode SNMP readings into sample tables and evaluate alert rules on them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import utc_day
from wiresift.operators.rules import STANDARD_RULES, Rule
from wiresift.operators.series import SAMPLE_COLUMNS
from wiresift.operators.snmp.catalog import Catalog
from wiresift.operators.snmp.samples import (
    SAMPLE_KEY,
    diff_samples,
    decode_scrapes,
    find_invalid_readings,
)
from wiresift.operators.snmp.selection import (
    SCRAPE_KEY,
    fan_out_to_modules,
    find_scrape_failures,
)
from wiresift.operators.snmp.targets import get_current_targets, build_up_samples
from wiresift.plans.alerting import run_alert_rules
from wiresift.relational import Dimension, checkpoint
from wiresift.scratch import ScratchTables
from wiresift.sources import schemas
from wiresift.sources.landing import read_lines
from wiresift.sources.stored import StoredTable
from wiresift.sources.walks import parse_walk_lines

SNMP_SAMPLES = """
    pdu_seq bigint, instance string, module_name string, ts timestamp, metric string, kind string,
    labels map<string, string>, series_key string, sample_value double, day string
"""
UP_SAMPLES = """
    instance string, ts timestamp, metric string, series_key string, sample_value double, day string
"""
REJECTED_READINGS = f"{schemas.SNMP_PDUS}, metric string, reason string, day string"
MALFORMED_LINES = "file_id bigint, line_no int, line string, problem string"

_READING_KEY = (*SCRAPE_KEY, "pdu_seq")


class SampleTables:
    """Tables of samples and rejected readings under one root, partitioned by UTC scrape day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.samples = StoredTable(
            spark,
            f"{root}/samples",
            SNMP_SAMPLES,
            ("day",),
            rebalance=False,
            open_files=3,
        )
        self.rejects = StoredTable(
            spark, f"{root}/rejects", REJECTED_READINGS, ("day",)
        )

    def add_samples(self, samples: DataFrame) -> None:
        """Append the samples that are not already stored."""
        keys = [*_READING_KEY, "metric", "series_key"]
        self.samples.append_new(with_day(samples), keys, ranged=["pdu_seq"])

    def add_rejects(self, rejects: DataFrame) -> None:
        """Append the rejected readings that are not already stored."""
        self.rejects.append_new(with_day(rejects), _READING_KEY)

    def replace_samples(
        self, samples: DataFrame, scrapes: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Replace the stored samples for ``scrapes`` and return the changes; see `diff_samples`.

        Both inputs require a ``day`` column, and the result is backed by ``scratch``. The
        semi-join to ``scrapes`` is skipped if the affected partitions contain no other scrapes.
        """
        days = self.samples.partitions_of(scrapes)
        covers_partitions = self.samples.holds_only(scrapes)

        def read_stored_values() -> DataFrame:
            stored = self.samples.read_partitions(days).dropna(subset=SCRAPE_KEY)
            if not covers_partitions:
                stored = stored.join(scrapes, list(SCRAPE_KEY), "left_semi")
            return stored.select(*SAMPLE_KEY, "sample_value")

        # Snapshotting the old values is much cheaper than writing the new samples twice.
        old_values = scratch.store(read_stored_values())
        if covers_partitions:
            self.samples.replace_partitions(samples, covering=days)
        else:
            self.samples.replace_rows(samples, scrapes)
        return diff_samples(old_values, read_stored_values())


def with_day(rows: DataFrame) -> DataFrame:
    """Add the ``day`` partition column used by the sample tables."""
    return rows.withColumn("day", utc_day(F.col("ts")))


def decode_fleet(
    readings: DataFrame,
    catalog: Catalog,
    scrapes: DataFrame,
    targets: DataFrame,
    root: str,
    modules: Collection[str] | None = None,
    wrap_counters: bool = True,
) -> SampleTables:
    """Decode the readings for ``modules`` (default: all) into the tables under ``root``."""
    target_labels = get_current_targets(targets)
    return _decode(
        readings, catalog.only(modules), root, scrapes, target_labels, wrap_counters
    )


def reprocess_readings(
    readings: DataFrame,
    catalog: Catalog,
    scrapes: DataFrame,
    targets: DataFrame,
    root: str,
) -> DataFrame:
    """Backfill the tables under ``root`` using an updated catalogue.

    Replaces the samples and rejects of every scrape in ``readings``, leaving other scrapes
    unchanged. Returns the changed samples; see `diff_samples`.
    """
    tables = SampleTables(readings.sparkSession, root)
    with ScratchTables(readings.sparkSession) as scratch:
        scrape_keys = scratch.store(with_day(readings.select(*SCRAPE_KEY).distinct()))
        dimensions = find_scrape_failures(scrapes), get_current_targets(targets)
        samples, rejects = map(
            with_day, decode_scrapes(readings, catalog, scratch, *dimensions)
        )
        changes = tables.replace_samples(samples, scrape_keys, scratch)
        tables.rejects.replace_rows(rejects, scrape_keys)
        return checkpoint(changes)


def quarantine_readings(
    readings: DataFrame, catalog: Catalog, root: str
) -> StoredTable:
    """Store catalogued readings that fail decoding, with their raw values and rejection reason."""
    tables = SampleTables(readings.sparkSession, root)
    tables.add_rejects(find_invalid_readings(readings, catalog.matchable()))
    return tables.rejects


def load_walks(spark: SparkSession, walks_dir: str, quarantine_path: str) -> DataFrame:
    """Load readings from SNMP walk files, writing malformed lines to ``quarantine_path``."""
    lines = checkpoint(parse_walk_lines(read_lines(spark, walks_dir)))
    StoredTable(spark, quarantine_path, MALFORMED_LINES).append_new(
        lines.where("problem IS NOT NULL").hint("rebalance"),
        keys=["file_id", "line_no"],
    )
    return lines.where("problem IS NULL").drop("line", "problem")


def decode_walks(
    spark: SparkSession, walks_dir: str, catalog: Catalog, root: str
) -> SampleTables:
    """Decode each SNMP walk file as one successful scrape of every module.

    The file ID is used as the instance and the line number as the reading's sequence number.
    """
    readings = load_walks(spark, walks_dir, f"{root}/unreadable").selectExpr(
        "bigint(line_no) AS pdu_seq",
        "string(file_id) AS instance",
        "landed_at AS ts",
        "oid",
        "wire_type",
        "int_value",
        "double(NULL) AS float_value",
        "text_value",
        "bytes_value",
    )
    return _decode(fan_out_to_modules(readings, catalog.modules), catalog, root)


def run_alert_pipeline(
    readings: DataFrame,
    catalog: Catalog,
    scrapes: DataFrame,
    targets: DataFrame,
    root: str,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> StoredTable:
    """Decode the readings, add each poll's ``up`` sample, and evaluate ``rules`` on all samples.

    Samples, rejects and the returned alert history are all written under ``root``.
    """
    target_labels = get_current_targets(targets)
    tables = _decode(readings, catalog, root, scrapes, target_labels)
    up_table = StoredTable(
        readings.sparkSession, f"{root}/up", UP_SAMPLES, ("day",), rebalance=False
    )
    up_table.append_new(
        with_day(build_up_samples(scrapes, target_labels)), keys=["instance", "ts"]
    )
    decoded = tables.samples.read().withColumnRenamed("pdu_seq", "sample_seq")
    up_samples = up_table.read().withColumns(
        {"kind": F.lit("gauge"), "sample_seq": F.lit(0)}
    )
    samples = decoded.select(*SAMPLE_COLUMNS).unionByName(
        up_samples.select(*SAMPLE_COLUMNS)
    )
    return run_alert_rules(samples, f"{root}/history", rules=rules)


def _decode(
    readings: DataFrame,
    catalog: Catalog,
    root: str,
    scrapes: DataFrame | None = None,
    targets: Dimension | None = None,
    wrap_counters: bool = True,
) -> SampleTables:
    scrape_failures = None if scrapes is None else find_scrape_failures(scrapes)
    tables = SampleTables(readings.sparkSession, root)
    with ScratchTables(readings.sparkSession) as scratch:
        samples, rejects = decode_scrapes(
            readings, catalog, scratch, scrape_failures, targets, wrap_counters
        )
        tables.add_samples(samples)
        tables.add_rejects(rejects)
    return tables
