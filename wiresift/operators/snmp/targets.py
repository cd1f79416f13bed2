"""Target labels and scrape health metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.labels import drop_empty_labels, with_label, with_label_key
from wiresift.operators.snmp.selection import SCRAPE_KEY, is_answer
from wiresift.relational import Dimension, last_per_key

DEFAULT_JOB = "snmp"
LABEL_CONFLICT_PREFIX = "exported_"
# Maps each scrape health column to the metric name that dashboards expect.
HEALTH_METRICS = {
    "walk_seconds": "snmp_scrape_walk_duration_seconds",
    "packets_sent": "snmp_scrape_packets_sent",
    "packets_retried": "snmp_scrape_packets_retried",
    "pdus_returned": "snmp_scrape_pdus_returned",
    "total_seconds": "snmp_scrape_duration_seconds",
}


def get_current_targets(targets: DataFrame) -> Dimension:
    """Return the labels of each instance's latest target entry, with job and instance set."""
    latest = last_per_key(targets, ["instance"], order=["target_seq"])
    labels = F.col("labels")
    job = F.coalesce(F.try_element_at(labels, F.lit("job")), F.lit(DEFAULT_JOB))
    with_job = with_label(labels, F.lit("job"), job)
    target_labels = with_label(with_job, F.lit("instance"), F.col("instance"))
    cleaned = latest.withColumn("labels", drop_empty_labels(labels))
    return Dimension(
        cleaned.select("instance", target_labels.alias("target_labels")), ["instance"]
    )


def with_target_labels(
    df: DataFrame, targets: Dimension, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``target_labels``. Unmatched instances get only the default job and an instance label."""
    default_labels = F.create_map(
        F.lit("job"), F.lit(DEFAULT_JOB), F.lit("instance"), "instance"
    )
    return targets.attach_to(df, "left", reference_df).withColumn(
        "target_labels", F.coalesce("target_labels", default_labels)
    )


def merge_labels(sample_labels: Column, target: Column) -> Column:
    """Merge sample and target labels, resolving name conflicts by prefixing the sample's label."""

    def add_prefixed_label(merged: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(merged)),
            lambda n: F.concat(F.repeat(F.lit(LABEL_CONFLICT_PREFIX), n), name),
        )
        unique_name = F.array_except(candidates, F.map_keys(merged))[0]
        return F.map_concat(
            merged, F.create_map(unique_name, F.element_at(sample_labels, name))
        )

    def is_conflicting(name: Column) -> Column:
        return F.array_contains(F.map_keys(target), name)

    base_labels = F.map_concat(
        F.map_filter(sample_labels, lambda name, _: ~is_conflicting(name)), target
    )
    resolved_labels = F.aggregate(
        F.filter(F.map_keys(sample_labels), is_conflicting),
        base_labels,
        add_prefixed_label,
    )
    has_conflicts = F.arrays_overlap(F.map_keys(sample_labels), F.map_keys(target))
    return F.when(has_conflicts, resolved_labels).otherwise(
        F.map_concat(sample_labels, target)
    )


def build_up_samples(scrapes: DataFrame, targets: Dimension) -> DataFrame:
    """Build one ``up`` sample per device poll: 1 if every module's scrape succeeded, else 0."""
    polls = scrapes.groupBy("instance", "ts").agg(F.bool_and("ok").alias("ok"))
    labelled = with_target_labels(polls, targets).withColumnRenamed(
        "target_labels", "labels"
    )
    return with_label_key(labelled, "series_key").select(
        "instance",
        "ts",
        F.lit("up").alias("metric"),
        "series_key",
        F.col("ok").cast("double").alias("sample_value"),
    )


def compute_scrape_health(scrapes: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each scrape's status, PDU count (if successful), packet counts and durations."""
    pdu_counts = (
        readings.where(is_answer())
        .groupBy(*SCRAPE_KEY)
        .agg(F.count("*").alias("answers"))
    )
    return scrapes.join(pdu_counts, list(SCRAPE_KEY), "left").select(
        *SCRAPE_KEY,
        F.col("ok").cast("int").alias("up"),
        F.when(F.col("ok"), F.coalesce("answers", F.lit(0))).alias("pdus_returned"),
        "packets_sent",
        "packets_retried",
        "walk_seconds",
        "total_seconds",
    )


def build_health_samples(health: DataFrame, targets: Dimension) -> DataFrame:
    """Unpivot successful scrapes' non-null metrics into samples with module and target labels."""
    module_label = drop_empty_labels(F.create_map(F.lit("module"), "module_name"))
    labelled = with_target_labels(health.where("up = 1"), targets).withColumn(
        "labels", merge_labels(module_label, F.col("target_labels"))
    )
    metric_columns = [
        F.col(name).cast("double").alias(metric)
        for name, metric in HEALTH_METRICS.items()
    ]
    return (
        with_label_key(labelled, "series_key")
        .unpivot(["series_key", "ts"], metric_columns, "metric", "sample_value")
        .where("sample_value IS NOT NULL")
    )
