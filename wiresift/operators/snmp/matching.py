"""Match readings to catalogue metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import any_of, constant
from wiresift.functions.oids import arcs_after, enclosing_subtree
from wiresift.functions.snmp_text import VALUE_COLUMNS
from wiresift.operators.snmp.catalog import Catalog, Metric
from wiresift.operators.snmp.selection import SCRAPE_KEY, is_answer
from wiresift.relational import config_table, local_table

# (module name, OID of a table column or scalar that the module reads)
ColumnId = tuple[str, str]

_READING_KEY = ("instance", "ts", "column_no", "index_arcs")
# Maximum number of prefix filters worth pushing down individually so the scan can skip data.
_MAX_PUSHED_PREFIXES = 16


def get_latest_readings(readings: DataFrame, columns: Sequence[ColumnId]) -> DataFrame:
    """Return the latest response per scrape for every OID at or under one of ``columns``.

    Other readings are filtered out first, and the rest are shuffled with ``column_no`` and
    ``index_arcs`` instead of module and OID. Each value column is aggregated separately, so Spark
    can prune unused ones and, if only numbers remain, use hash rather than sort aggregation.
    """
    value_exprs = {name: name for name in VALUE_COLUMNS}
    value_exprs["is_counter64"] = F.expr("wire_type = 'Counter64'")
    return (
        _join_on_oid_prefix(readings.where(is_answer()), columns)
        .groupBy(hash_by_poll(_READING_KEY).alias("key_hash"), *_READING_KEY)
        .agg(
            F.max("pdu_seq").alias("pdu_seq"),
            *(
                F.max_by(value, "pdu_seq").alias(name)
                for name, value in value_exprs.items()
            ),
        )
        .drop("key_hash")
    )


def hash_by_poll(key_columns: Sequence[str]) -> Column:
    """Hash ``key_columns`` so that rows from one poll sort together, which improves compression."""
    poll_hash = F.shiftleft(F.xxhash64("instance", "ts"), 32)
    return poll_hash.bitwiseOR(F.shiftrightunsigned(F.xxhash64(*key_columns), 32))


def get_metric_columns(metrics: Sequence[Metric]) -> list[ColumnId]:
    """Return the source column of each metric, in order."""
    return [(metric.module_name, metric.oid) for metric in metrics]


def with_metric_metadata(latest: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Keep the readings of ``metrics`` and add metadata. Metric columns must be numbered first."""

    def get_attribute(name: str) -> Column:
        return lookup_by_column_no(
            [getattr(metric, name) for metric in metrics], "string"
        )

    return latest.where(F.col("column_no") < len(metrics)).withColumns(
        {
            "module_name": get_attribute("module_name"),
            "oid": F.concat_ws(
                ".", get_attribute("oid"), F.nullif("index_arcs", F.lit(""))
            ),
            "metric": get_attribute("metric"),
            "metric_type": get_attribute("metric_type"),
        }
    )


def match_metrics(readings: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return the latest readings that match one of ``metrics``, with the metric's name and type."""
    return with_metric_metadata(
        get_latest_readings(readings, get_metric_columns(metrics)), metrics
    )


def lookup_by_column_no(values: Iterable[Any], data_type: str) -> Column:
    """Index a literal array of ``values`` by ``column_no``, avoiding a join and a shuffle."""
    return F.get(constant(list(values), f"array<{data_type}>"), "column_no")


def compute_catalog_coverage(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the reading count, device count and latest timestamp for each catalogue metric.

    A module's unmatched readings are counted in a row with an empty ``metric_oid``.
    """
    join_keys = ["module_name", "metric_oid"]
    matched_oid = enclosing_subtree(
        F.col("module_name"), F.col("oid"), get_metric_columns(catalog.metrics)
    )
    reading_stats = (
        readings.where(is_answer())
        .select(*SCRAPE_KEY, "oid")
        .distinct()
        .withColumn("metric_oid", F.coalesce(matched_oid, F.lit("")))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("instance").alias("devices"),
            F.max("ts").alias("last_ts"),
        )
    )
    catalog_metrics = local_table(
        readings.sparkSession,
        [(metric.module_name, metric.oid, metric.metric) for metric in catalog.metrics],
        "module_name string, metric_oid string, metric string",
    )
    return catalog_metrics.join(reading_stats, join_keys, "full").fillna(
        0, ["readings", "devices"]
    )


def _join_on_oid_prefix(readings: DataFrame, columns: Sequence[ColumnId]) -> DataFrame:
    """Match OID prefixes with an equi-join by exploding the few prefix lengths each module uses."""
    depths = defaultdict(set)
    for module_name, oid in columns:
        depths[module_name].add(oid.count(".") + 1)
    depths_by_module = constant(
        {name: sorted(depths[name]) for name in depths}, "map<string, array<int>>"
    )
    column_lookup = config_table(
        readings.sparkSession,
        [(*column, column_no) for column_no, column in enumerate(columns)],
        "module_name string, column_oid string, column_no int",
    )
    if len(columns) <= _MAX_PUSHED_PREFIXES:
        readings = readings.where(
            any_of(F.startswith("oid", F.lit(oid)) for _, oid in columns)
        )
    return (
        readings.where(F.col("module_name").isin(list(depths)))
        .withColumn(
            "depth", F.explode(F.try_element_at(depths_by_module, "module_name"))
        )
        # The trailing dot prevents a short OID from matching itself at multiple depths.
        .withColumn("column_oid", F.expr("substring_index(oid || '.', '.', depth)"))
        .join(column_lookup, ["module_name", "column_oid"])
        .withColumn("index_arcs", arcs_after(F.col("oid"), F.col("column_oid")))
    )
