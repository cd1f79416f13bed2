"""Queries that decode SNMP readings, covering the end-to-end pipeline and its individual steps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.operators.alerts import EPISODE_COLUMNS
from wiresift.operators.snmp import matching, selection, targets
from wiresift.operators.snmp.catalog import (
    METRIC_TYPES,
    SIBLING_TYPES,
    TEXT_TYPES,
    Catalog,
)
from wiresift.operators.snmp.indexes import decode_indexes, index_labels
from wiresift.operators.snmp.lookups import StagedReadings
from wiresift.operators.snmp.samples import decode_value_samples
from wiresift.operators.snmp.selection import SCRAPE_KEY
from wiresift.operators.snmp.values import get_decoder_name, with_numeric_value
from wiresift.plans import snmp_samples
from wiresift.plans.poll_pages import PollPages
from wiresift.scratch import ScratchTables
from wiresift.sources.catalog import load_catalog, read_catalog
from wiresift.sources.landing import write_landing_folder
from wiresift.sources.tables import read_landed_files, read_table
from wiresift.storage import unique_folder_path
from wiresift.streaming.snmp import SampleStream

_READING_COLUMNS = ("pdu_seq", *SCRAPE_KEY, "oid")
_LABEL_COLUMNS = ("label_name", "label_value")
_SAMPLE_COLUMNS = ("ts", "metric", "kind", "series_key", "sample_value")


def snmp_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the fleet's readings into labelled samples, quarantining those that fail to decode."""
    tables = snmp_samples.decode_fleet(
        *_load_fleet_inputs(spark, data_dir), unique_folder_path(spark, "snmp")
    )
    return tables.samples.read().select("pdu_seq", *_SAMPLE_COLUMNS)


def stream_snmp_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `snmp_to_samples` as a stream that is stopped and restarted between batches."""
    readings, catalog, scrapes, scrape_targets = _load_fleet_inputs(spark, data_dir)
    root = unique_folder_path(spark, "snmp-stream")
    job = SampleStream(spark, root, catalog, lambda: scrapes, lambda: scrape_targets)
    job.replay(readings)
    return job.tables.samples.read().select("pdu_seq", *_SAMPLE_COLUMNS)


def snmp_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert episodes from the raw readings and scrape results."""
    root = unique_folder_path(spark, "snmp-alerts")
    history = snmp_samples.run_alert_pipeline(
        *_load_fleet_inputs(spark, data_dir), root
    )
    return history.read().select(*EPISODE_COLUMNS)


def export_poll_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each successful poll as a metrics page and return the exported lines."""
    readings, catalog, scrapes, _ = _load_fleet_inputs(spark, data_dir)
    return PollPages(spark, unique_folder_path(spark, "poll-pages")).export(
        readings, catalog, scrapes
    )


def read_snmp_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed walk files to a folder and load them as typed readings."""
    root = _restore_walk_files(spark, data_dir)
    return snmp_samples.load_walks(spark, f"{root}/landing", f"{root}/unreadable").drop(
        "landed_at"
    )


def walks_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode recorded walks into the samples that a live poll would produce for every module."""
    root = _restore_walk_files(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    tables = snmp_samples.decode_walks(spark, f"{root}/landing", catalog, root)
    return tables.samples.read().selectExpr(
        "bigint(instance) AS file_id",
        "module_name",
        "int(pdu_seq) AS line_no",
        *_SAMPLE_COLUMNS,
    )


def attach_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ``up`` sample for each poll, with labels from the current target list."""
    labels = targets.get_current_targets(read_table(spark, data_dir, "snmp_targets"))
    return targets.build_up_samples(read_table(spark, data_dir, "snmp_scrapes"), labels)


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, reading count, packet counts and durations of each scrape."""
    scrapes = read_table(spark, data_dir, "snmp_scrapes")
    return targets.compute_scrape_health(scrapes, _load_readings(spark, data_dir))


def scrape_health_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health metrics of each successful scrape as labelled samples for graphing."""
    labels = targets.get_current_targets(read_table(spark, data_dir, "snmp_targets"))
    return targets.build_health_samples(scrape_health(spark, data_dir), labels)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine catalogued readings that fail to decode and return them with a rejection reason."""
    quarantine_table = snmp_samples.quarantine_readings(
        _load_readings(spark, data_dir),
        _metrics(spark, data_dir),
        unique_folder_path(spark, "quarantine"),
    )
    return quarantine_table.read().select(*_READING_COLUMNS, "metric", "reason")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which catalog metrics the fleet reports and count the unmatched readings."""
    return matching.compute_catalog_coverage(
        _load_readings(spark, data_dir), _metrics(spark, data_dir)
    )


def select_module_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the readings requested by each module, excluding failed scrapes."""
    modules = load_catalog(modules=read_table(spark, data_dir, "snmp_modules")).modules
    selected = selection.select_module_readings(
        _readings_with_outcomes(spark, data_dir), modules
    )
    return selected.select(*_READING_COLUMNS, "wire_type")


def filter_static_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply static filters, which restrict SNMP table columns to the configured row indexes."""
    catalog = read_catalog(spark, data_dir)
    return selection.filter_static_indexes(
        _load_readings(spark, data_dir), catalog
    ).select(*_READING_COLUMNS)


def filter_dynamic_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply dynamic filters, which restrict SNMP table columns to rows that match a regex."""
    modules = load_catalog(modules=read_table(spark, data_dir, "snmp_modules")).modules
    filtered = selection.filter_dynamic_indexes(
        _readings_with_outcomes(spark, data_dir),
        _load_readings(spark, data_dir),
        modules,
    )
    return filtered.select(*_READING_COLUMNS)


def match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the latest reading per scrape and OID to its catalog metric."""
    metrics = _metrics(spark, data_dir).matchable()
    matched = matching.match_metrics(_load_readings(spark, data_dir), metrics)
    return matched.select(*_READING_COLUMNS, "metric", "metric_type", "index_arcs")


def label_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the index suffix of each reading's OID into labels."""
    metrics = [
        metric for metric in _metrics(spark, data_dir).matchable() if metric.index_defs
    ]
    matched = matching.match_metrics(_load_readings(spark, data_dir), metrics)
    return index_labels(decode_indexes(matched, metrics), metrics)


def join_lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's labels after lookups against other SNMP columns in the same scrape."""
    metrics = _metrics(spark, data_dir).matchable()
    labelled = StagedReadings(
        _load_readings(spark, data_dir), metrics, ScratchTables(spark)
    ).labelled()
    labels = labelled.select(
        "pdu_seq", "metric", F.explode_outer("labels").alias(*_LABEL_COLUMNS)
    )
    return labels.where("label_name IS NOT NULL")


def apply_metric_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match readings after applying overrides that drop, rename, retype or rescale metrics."""
    metrics = read_catalog(spark, data_dir).with_overrides().matchable()
    matched = matching.match_metrics(_load_readings(spark, data_dir), metrics)
    help_text = matching.lookup_by_column_no(
        [metric.help_text for metric in metrics], "string"
    )
    return with_numeric_value(
        matched.withColumn("help_text", help_text), metrics
    ).select(
        "pdu_seq",
        "instance",
        "ts",
        "metric",
        "metric_type",
        "help_text",
        "sample_value",
    )


def numeric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode counter, gauge and floating-point readings into scaled values."""
    return _decode_samples(spark, data_dir, "number", "index_arcs", "kind")


def timestamp_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary dates, formatted date strings and NTP timestamps into epoch seconds."""
    return _decode_samples(spark, data_dir, "time")


def text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode text, byte and address readings into samples with the formatted value as a label."""
    return _decode_samples(spark, data_dir, "text", *_LABEL_COLUMNS, types=TEXT_TYPES)


def resolve_sibling_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format addresses and port IDs using the type given by the preceding SNMP column."""
    resolved_type = "typed_value.type AS resolved_type"
    return _decode_samples(
        spark, data_dir, "text", resolved_type, *_LABEL_COLUMNS, types=SIBLING_TYPES
    )


def regex_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric samples from text readings using the catalog's regex rules."""
    return _decode_samples(spark, data_dir, "regex")


def enum_info_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode enum readings into info samples labelled with the state name."""
    return _decode_samples(spark, data_dir, "EnumAsInfo", *_LABEL_COLUMNS)


def enum_state_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand enum readings into one 0/1 sample per possible state."""
    return _decode_samples(spark, data_dir, "EnumAsStateSet", *_LABEL_COLUMNS)


def bit_flag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand bit sets into one 0/1 sample per named flag."""
    return _decode_samples(spark, data_dir, "Bits", "bit_no", *_LABEL_COLUMNS)


def _decode_samples(
    spark: SparkSession,
    data_dir: str,
    decoder: str,
    *extra_columns: str,
    types: Collection[str] = METRIC_TYPES,
) -> DataFrame:
    metrics = [
        m
        for m in _metrics(spark, data_dir).matchable(types)
        if get_decoder_name(m) == decoder
    ]
    samples = decode_value_samples(_load_readings(spark, data_dir), metrics)
    return samples.selectExpr(
        "pdu_seq", "instance", "ts", "metric", *extra_columns, "sample_value"
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snmp_pdus")


def _readings_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    failures = selection.find_scrape_failures(
        read_table(spark, data_dir, "snmp_scrapes")
    )
    return selection.with_scrape_status(_load_readings(spark, data_dir), failures)


def _metrics(spark: SparkSession, data_dir: str) -> Catalog:
    return load_catalog(read_table(spark, data_dir, "snmp_metrics"))


def _load_fleet_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog, DataFrame, DataFrame]:
    return (
        _load_readings(spark, data_dir),
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "snmp_scrapes"),
        read_table(spark, data_dir, "snmp_targets"),
    )


def _restore_walk_files(spark: SparkSession, data_dir: str) -> str:
    root = unique_folder_path(spark, "walks")
    write_landing_folder(
        read_landed_files(spark, data_dir, "snmprec"), f"{root}/landing"
    )
    return root
