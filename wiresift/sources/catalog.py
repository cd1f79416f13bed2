"""Load the metric catalog and the target list from tables or from a poller's YAML files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.snmp.catalog import (
    Catalog,
    CatalogError,
    DynamicFilter,
    Index,
    Lookup,
    Metric,
    Module,
    Override,
    RegexRule,
    StaticFilter,
)
from wiresift.relational import local_table
from wiresift.sources import schemas
from wiresift.sources.catalog_yaml import parse_catalog, parse_yaml
from wiresift.sources.tables import read_source, read_table
from wiresift.storage import read_text

MAX_ROWS_SETTING = "spark.wiresift.maxCatalogRows"
DEFAULT_MAX_ROWS = 100_000

_YAML_SUFFIXES = (".yml", ".yaml")
_ENTRY_TYPES = {
    "index_defs": Index,
    "lookups": Lookup,
    "regex_extracts": RegexRule,
    "static_filters": StaticFilter,
    "dynamic_filters": DynamicFilter,
    "overrides": Override,
}


def read_catalog(spark: SparkSession, path: str, *extra_paths: str) -> Catalog:
    """Read and validate the catalog from YAML ``modules`` files or a directory of its two tables."""
    if not path.endswith(_YAML_SUFFIXES):
        return load_catalog(
            read_table(spark, path, "snmp_metrics"),
            read_table(spark, path, "snmp_modules"),
        )
    return parse_catalog(
        *(read_text(spark, yaml_path) for yaml_path in (path, *extra_paths))
    )


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read targets from a table, or from a YAML list of groups with ``targets`` and ``labels``."""
    if not path.endswith(_YAML_SUFFIXES):
        return read_source(spark, path, "snmp_targets")
    groups = parse_yaml(read_text(spark, path)) or ()
    entries = [
        (name, group.get("labels") or {})
        for group in groups
        for name in group["targets"]
    ]
    rows = [(target_seq, *entry) for target_seq, entry in enumerate(entries)]
    return local_table(spark, rows, schemas.SNMP_TARGETS)


def load_catalog(
    metrics: DataFrame | None = None, modules: DataFrame | None = None
) -> Catalog:
    """Build a validated catalog from its two tables. Omit either if the job does not need it."""
    return Catalog(
        _build_entries(Metric, _collect_with_limit(metrics)),
        _build_entries(Module, _collect_with_limit(modules)),
    )


def _collect_with_limit(table: DataFrame | None) -> list[dict[str, Any]]:
    if table is None:
        return []
    max_rows = int(table.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise CatalogError(
            f"over {max_rows} catalogue rows; raise {MAX_ROWS_SETTING} to load them"
        )
    return [row.asDict(recursive=True) for row in rows]


def _build_entries(entry_type: type, rows: Iterable[Mapping[str, Any]]) -> list:
    """Build one ``entry_type`` per row, recursing into nested lists. Null fields use defaults."""
    return [
        entry_type(
            **{
                name: (
                    _build_entries(_ENTRY_TYPES[name], value)
                    if name in _ENTRY_TYPES
                    else value
                )
                for name, value in row.items()
                if value is not None
            }
        )
        for row in rows
    ]
