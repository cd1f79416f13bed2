"""Store each successful poll as a metrics page for scraping and debugging."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import utc_hour
from wiresift.operators.snmp.catalog import Catalog
from wiresift.operators.snmp.pages import POLL_KEY, render_page_lines, render_page_texts
from wiresift.operators.snmp.samples import decode_scrapes
from wiresift.operators.snmp.selection import find_scrape_failures
from wiresift.relational import checkpoint, enrich
from wiresift.scratch import ScratchTables
from wiresift.sources.stored import StoredTable

PAGES = "instance string, ts timestamp, part int, text string, hour string"


class PollPages:
    """Table of metrics pages, partitioned by UTC poll hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, PAGES, ("hour",))

    def export(
        self, readings: DataFrame, catalog: Catalog, scrapes: DataFrame
    ) -> DataFrame:
        """Overwrite the pages for the polls in ``readings``, and return the rendered lines.

        No page is written for a poll that has a failed scrape or produces no samples.
        """
        scrape_failures = find_scrape_failures(scrapes)
        failed_polls = scrape_failures.rows.where("NOT ok").select(*POLL_KEY).distinct()
        with ScratchTables(readings.sparkSession) as scratch:
            successful_readings = enrich(readings, failed_polls, POLL_KEY, "left_anti")
            samples, _ = decode_scrapes(
                successful_readings, catalog, scratch, scrape_failures
            )
            lines = checkpoint(render_page_lines(samples))
        hour = utc_hour(F.col("ts"))
        poll_keys = readings.select(*POLL_KEY).distinct().withColumn("hour", hour)
        self.table.replace_rows(
            render_page_texts(lines).withColumn("hour", hour), poll_keys
        )
        return lines

    def fetch(self, instance: str, ts: datetime) -> str:
        """Return the page text for a poll, or an empty string if it has no page."""
        pages = self.table.read_partitions([(f"{ts.astimezone(UTC):%Y-%m-%d-%H}",)])
        parts = pages.where((F.col("instance") == instance) & (F.col("ts") == ts))
        return "".join(
            text for _, text in sorted(parts.select("part", "text").collect())
        )
