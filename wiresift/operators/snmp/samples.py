"""The decoding pipeline that turns SNMP readings into samples and rejected readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.functions.labels import drop_empty_labels, with_label, with_label_key
from wiresift.operators.snmp.catalog import Catalog, Metric
from wiresift.operators.snmp.indexes import decode_indexes, has_unreadable_index
from wiresift.operators.snmp.lookups import StagedReadings
from wiresift.operators.snmp.matching import (
    with_metric_metadata,
    match_metrics,
    lookup_by_column_no,
)
from wiresift.operators.snmp.selection import SCRAPE_KEY, apply_reading_filters
from wiresift.operators.snmp.targets import merge_labels, with_target_labels
from wiresift.operators.snmp.values import (
    can_fail,
    decode_values,
    get_decoder_name,
    help_of,
    sample_kind,
    with_reject_reason,
    with_numeric_value,
)
from wiresift.relational import Dimension, filter_without_pushdown, union_all
from wiresift.scratch import ScratchTables

# Join key for comparing samples from two decoding runs over the same readings.
SAMPLE_KEY = ("pdu_seq", "metric", "series_key", "ts")


def decode_value_samples(readings: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Decode the readings of ``metrics`` into one row per sample, with only its value label.

    Readings are joined to other SNMP columns only if their values can depend on those columns.
    """
    if any(get_decoder_name(metric) in ("text", "regex") for metric in metrics):
        staged = StagedReadings(readings, metrics, ScratchTables(readings.sparkSession))
        return decode_values(staged.labelled(), metrics)
    return decode_values(match_metrics(readings, metrics), metrics)


def find_invalid_readings(readings: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return the readings of ``metrics`` that cannot be decoded, each with its ``reason``."""
    metrics_to_check = list(filter(can_fail, metrics))
    return _filter_rejected_readings(
        decode_indexes(match_metrics(readings, metrics_to_check), metrics_to_check),
        metrics_to_check,
    )


def decode_scrapes(
    readings: DataFrame,
    catalog: Catalog,
    scratch: ScratchTables,
    failures: Dimension | None = None,
    targets: Dimension | None = None,
    wrap_counters: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Decode complete scrapes and return the labelled samples and the rejected readings.

    ``failures`` comes from `find_scrape_failures` and ``targets`` from `get_current_targets`. If
    they are omitted, every scrape is treated as successful and samples get no target labels. Both
    returned DataFrames read from ``scratch``.
    """
    metrics = catalog.with_overrides().matchable()
    staged = StagedReadings(
        apply_reading_filters(readings, catalog, failures), metrics, scratch
    )
    samples = _decode_labelled_samples(staged, metrics, wrap_counters)
    if targets:
        merged_labels = merge_labels(F.col("labels"), F.col("target_labels"))
        samples = with_target_labels(samples, targets, staged.rows).withColumn(
            "labels", merged_labels
        )
    help_text = lookup_by_column_no(map(help_of, metrics), "string").alias("help_text")
    samples = with_label_key(samples, "series_key").select(
        "pdu_seq",
        *SCRAPE_KEY,
        "metric",
        "kind",
        "labels",
        "series_key",
        "sample_value",
        help_text,
    )
    return samples, _filter_rejected_readings(
        with_metric_metadata(staged.rows.where("can_fail"), metrics), metrics
    )


def diff_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the samples ``added``, ``removed`` or ``changed`` between two decoding runs."""
    join_keys = list(SAMPLE_KEY)
    before, after = (
        df.select(*join_keys, F.col("sample_value").alias(name))
        for df, name in ((old, "old_value"), (new, "new_value"))
    )
    change_type = F.expr(
        """CASE WHEN old_value IS NULL THEN 'added'
                            WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change"""
    )
    diff = before.join(after, join_keys, "full").where("NOT old_value <=> new_value")
    return diff.select(*join_keys, change_type, "old_value", "new_value")


def _filter_rejected_readings(
    indexed: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    return filter_without_pushdown(
        with_reject_reason(indexed, metrics), F.isnotnull("reason")
    )


def _decode_labelled_samples(
    staged: StagedReadings, metrics: Sequence[Metric], wrap_counters: bool
) -> DataFrame:
    """Decode staged readings. Numeric ones, the majority, bypass the decoders that lack codegen."""
    has_valid_index = ~has_unreadable_index()
    is_number = F.col("is_number")
    numeric = with_numeric_value(
        staged.labelled(has_valid_index & is_number), metrics, wrap_counters
    )
    non_numeric = decode_values(
        staged.labelled(has_valid_index & ~is_number), metrics, wrap_counters
    )
    columns = [
        "pdu_seq",
        *SCRAPE_KEY,
        "column_no",
        "metric",
        "kind",
        "labels",
        "sample_value",
    ]
    sample_dfs = numeric.withColumn("kind", sample_kind()), _with_sample_label(
        non_numeric
    )
    samples = union_all(df.select(*columns) for df in sample_dfs)
    return samples.withColumn("labels", drop_empty_labels(F.col("labels")))


def _with_sample_label(samples: DataFrame) -> DataFrame:
    labels = F.col("labels")
    name = F.col("label_name")
    updated_labels = F.nvl2(
        name, with_label(labels, name, F.col("label_value")), labels
    )
    return samples.withColumn("labels", updated_labels)
