"""Resolve labels and types from other SNMP columns of the same scrape.

Referenced columns are aggregated into *lookup rows*: one per scrape and index, with one rendered
cell per column. A reading goes through exactly one join, called a *hop*, per lookup row it
references, regardless of how many labels come from that row. The join key includes both scrape and
index, which avoids skew when a single device produces a large share of the readings.

Each lookup appends one element, or *part*, to the ``texts`` and ``arcs`` from index decoding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import constant, let, transform_unrolled
from wiresift.functions.oids import preceding_column
from wiresift.functions.snmp_text import VALUE_COLUMNS, render_reading, resolve_type
from wiresift.operators.snmp.catalog import SIBLING_TYPES, Metric
from wiresift.operators.snmp.indexes import decode_indexes
from wiresift.operators.snmp.matching import (
    ColumnId,
    with_metric_metadata,
    get_metric_columns,
    hash_by_poll,
    get_latest_readings,
    lookup_by_column_no,
)
from wiresift.operators.snmp.values import can_fail, get_decoder_name
from wiresift.scratch import ScratchTables

# (module name, column OID, type used to render the column's values)
Cell = tuple[str, str, str]

_NO_PART = -1
_ROW_KEY = ("instance", "ts", "module_name", "row")
_PARTITION_ATTRS_SCHEMA = (
    "array<struct<hops: int, referred: boolean, can_fail: boolean, is_number: boolean>>"
)
_CELL_SCHEMA = "struct<type: string, text: string, arcs: string>"
_HOP_SCHEMA = "struct<sources: array<int>, takes: array<struct<cell: int, replaces: int>>, own_cell: int>"


@dataclass
class _Hop:
    """A join to the lookup row keyed by the parts in ``sources``, or by the reading's own index."""

    sources: list[int] | None = None
    takes: list[dict[str, int | None]] = field(default_factory=list)
    own_cell: int | None = None


@dataclass
class _LabelPlan:
    """A metric's hops and the mapping from each output label to the part that holds its value."""

    hops: list[_Hop]
    shown: dict[str, int]


class StagedReadings:
    """The latest readings of ``metrics`` and of the columns they reference, with decoded indexes.

    Readings are materialised in ``scratch``, partitioned by hop count and by whether they are
    referenced by lookups, `can_fail`, or are plain numbers. Partition pruning then lets each
    downstream step read only the ``rows`` it needs.
    """

    def __init__(
        self, readings: DataFrame, metrics: Sequence[Metric], scratch: ScratchTables
    ) -> None:
        self._metrics, self._scratch = metrics, scratch
        self._plans, self._cells, self._columns = _plan(metrics)
        referenced_columns = {cell[:2] for cell in self._cells}
        column_attrs = [
            {"referred": column in referenced_columns} for column in self._columns
        ]
        for attrs, metric, plan in zip(column_attrs, metrics, self._plans):
            is_number = get_decoder_name(metric) == "number"
            attrs.update(
                hops=len(plan.hops), can_fail=can_fail(metric), is_number=is_number
            )
        # The writer sorts by the partition columns, which is much faster with a single integer key.
        partition_ids: dict[tuple, int] = {}
        partition_id = lookup_by_column_no(
            [
                partition_ids.setdefault(tuple(a.items()), len(partition_ids))
                for a in column_attrs
            ],
            "int",
        )
        latest = decode_indexes(get_latest_readings(readings, self._columns), metrics)
        staged = scratch.store(latest.withColumn("share", partition_id), "share")
        attrs = F.get(
            constant(list(map(dict, partition_ids)), _PARTITION_ATTRS_SCHEMA), "share"
        )
        self.rows = staged.withColumn("use", attrs).select(*latest.columns, "use.*")

    def labelled(self, condition: Column | None = None) -> DataFrame:
        """Return the metrics' readings with ``labels`` resolved from their indexes and lookups.

        Lookups run in order, so they can be chained; a lookup with no match yields an empty label.
        A reading whose type comes from the preceding column also gets ``typed_value``: its resolved
        ``type`` and its ``text``. ``condition`` filters the ``rows`` to label, not the lookup rows.
        """
        plans = self._plans
        df = self.rows if condition is None else self.rows.where(condition)
        df = df.withColumn("typed_value", F.lit(None).cast(_CELL_SCHEMA))
        if self._cells:
            df = _join_lookup_hops(df, plans, self._columns, self._stored_table_rows)

        label_names = lookup_by_column_no(
            [list(plan.shown) for plan in plans], "array<string>"
        )
        label_parts = lookup_by_column_no(
            [list(plan.shown.values()) for plan in plans], "array<int>"
        )
        max_labels = max((len(plan.shown) for plan in plans), default=0)
        label_values = transform_unrolled(
            label_parts, max_labels, lambda part: F.get("texts", part)
        )
        labels = F.map_from_arrays(label_names, label_values)
        return with_metric_metadata(df, self._metrics).withColumn("labels", labels)

    @cached_property
    def _stored_table_rows(self) -> DataFrame:
        lookup_rows = _build_lookup_rows(
            self.rows.where("referred"), self._columns, self._cells
        )
        return self._scratch.store(lookup_rows)


def _plan(
    metrics: Sequence[Metric],
) -> tuple[list[_LabelPlan], dict[Cell, int], list[ColumnId]]:
    """Return each metric's label plan, the IDs of the required cells, and all columns to read."""
    cell_ids: dict[Cell, int] = {}
    plans = [_plan_labels(metric, cell_ids) for metric in metrics]
    return (
        plans,
        cell_ids,
        list(
            dict.fromkeys(
                [*get_metric_columns(metrics), *(cell[:2] for cell in cell_ids)]
            )
        ),
    )


def _plan_labels(metric: Metric, cell_ids: dict[Cell, int]) -> _LabelPlan:
    """Build a label plan, numbering indexes before lookups. Adds required cells to ``cell_ids``."""

    def register_cell(column: str, value_type: str) -> int:
        if value_type in SIBLING_TYPES:
            register_cell(preceding_column(column), "gauge")
        return cell_ids.setdefault(
            (metric.module_name, column, value_type), len(cell_ids)
        )

    part_by_label = {
        index.label_name: part for part, index in enumerate(metric.index_defs)
    }
    plan = _LabelPlan(hops=[], shown=dict(part_by_label))
    next_part = len(metric.index_defs)
    for lookup in metric.lookups:
        if not lookup.source_labels:
            plan.shown.pop(lookup.label_name, None)
            continue
        sources = [part_by_label.get(label, _NO_PART) for label in lookup.source_labels]
        if not plan.hops or plan.hops[-1].sources != sources:
            plan.hops.append(_Hop(sources))
        cell_id = register_cell(lookup.oid, lookup.lookup_type)
        replaced_part = part_by_label.get(lookup.label_name)
        plan.hops[-1].takes.append({"cell": cell_id, "replaces": replaced_part})
        part_by_label[lookup.label_name] = plan.shown[lookup.label_name] = next_part
        next_part += 1
    if metric.metric_type in SIBLING_TYPES:
        plan.hops.append(_Hop(own_cell=register_cell(metric.oid, metric.metric_type)))
    return plan


def _build_lookup_rows(
    latest: DataFrame, columns: list[ColumnId], cell_ids: dict[Cell, int]
) -> DataFrame:
    """Build a map of cells per scrape and ``row`` index. Map size is bounded by the catalogue."""
    specs_by_column = defaultdict(list)
    for (module, column, value_type), cell_id in cell_ids.items():
        code_cell_id = cell_ids.get((module, preceding_column(column), "gauge"))
        specs_by_column[module, column].append(
            {
                "module_name": module,
                "cell": cell_id,
                "type": value_type,
                "code_cell": code_cell_id,
            }
        )
    cell_specs = lookup_by_column_no(
        [specs_by_column[column] for column in columns],
        "array<struct<module_name: string, cell: int, type: string, code_cell: int>>",
    )
    aggregated = (
        latest.select("*", F.col("index_arcs").alias("row"), F.inline(cell_specs))
        .groupBy(_row_hash(), *_ROW_KEY)
        .agg(
            F.collect_list(F.struct("cell", "type", "code_cell", *VALUE_COLUMNS)).alias(
                "entries"
            )
        )
    )
    return aggregated.select("row_hash", *_ROW_KEY, _render_cells().alias("cells"))


@cache
def _render_cells() -> Column:
    def render(entry: Column) -> Column:
        code_entries = F.filter(
            "entries", lambda other: other["cell"] == entry["code_cell"]
        )
        return let(
            resolve_type(entry["type"], F.get(code_entries, 0)["int_value"]),
            lambda value_type: F.struct(
                value_type.alias("type"),
                render_reading(entry, value_type).alias("text"),
                F.coalesce(entry["int_value"].cast("string"), F.lit("0")).alias("arcs"),
            ),
        )

    return F.map_from_arrays("entries.cell", F.transform("entries", render))


def _join_lookup_hops(
    latest: DataFrame,
    plans: list[_LabelPlan],
    columns: list[ColumnId],
    lookup_rows: DataFrame,
) -> DataFrame:
    """Chain the lookup joins so that a reading with n hops only goes through the last n joins."""
    hop_count = F.col("hops")
    module_name = lookup_by_column_no([module for module, _ in columns], "string")
    max_hops = max(len(plan.hops) for plan in plans)
    df = latest.where(hop_count == max_hops)
    for remaining in range(max_hops, 0, -1):
        hops = [
            plan.hops[-remaining] if len(plan.hops) >= remaining else _Hop()
            for plan in plans
        ]
        df = _join_lookup_hop(
            df.withColumn("module_name", module_name), hops, lookup_rows
        )
        df = df.unionByName(latest.where(hop_count == remaining - 1))
    return df


def _join_lookup_hop(
    df: DataFrame, hops: Sequence[_Hop], lookup_rows: DataFrame
) -> DataFrame:
    """Apply a single lookup join for all metrics; ``hops`` holds each metric's join spec."""
    sources = F.col("hop.sources")
    lookups = F.col("hop.takes")
    max_sources = max(len(hop.sources or ()) for hop in hops)
    max_lookups = max(len(hop.takes) for hop in hops)

    def get_source_arcs(part: Column) -> Column:
        # A source without arcs puts "?" in the join key, which never matches a lookup row.
        return F.coalesce(F.nullif(F.get("arcs", part), F.lit("")), F.lit("?"))

    def get_lookup_text(lookup: Column) -> Column:
        return F.coalesce(F.try_element_at("cells", lookup["cell"])["text"], F.lit(""))

    def get_lookup_arcs(lookup: Column) -> Column:
        matched_arcs = F.try_element_at("cells", lookup["cell"])["arcs"]
        return F.coalesce(matched_arcs, F.get("arcs", lookup["replaces"]))

    hop = lookup_by_column_no([asdict(hop) for hop in hops], _HOP_SCHEMA)
    row_index = F.array_join(
        transform_unrolled(sources, max_sources, get_source_arcs), "."
    )
    return (
        df.withColumn("hop", hop)
        .withColumn("row", F.coalesce(row_index, "index_arcs"))
        .select("*", _row_hash())
        .join(lookup_rows, ["row_hash", *_ROW_KEY], "left")
        .withColumn("hop", hop)
        .withColumns(
            {
                "texts": F.concat(
                    "texts", transform_unrolled(lookups, max_lookups, get_lookup_text)
                ),
                "arcs": F.concat(
                    "arcs", transform_unrolled(lookups, max_lookups, get_lookup_arcs)
                ),
                "typed_value": F.coalesce(
                    F.try_element_at("cells", "hop.own_cell"), "typed_value"
                ),
            }
        )
        .drop("hop", "module_name", "row", "row_hash", "cells")
    )


def _row_hash() -> Column:
    """Hash the row key for use as the leading sort key, which avoids most string comparisons."""
    return hash_by_poll(_ROW_KEY).alias("row_hash")
