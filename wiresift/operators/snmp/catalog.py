"""The metric catalogue: which readings each module requests and how to decode them.

The catalogue is small configuration that does not grow with the fleet, so it uses plain objects.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from wiresift.functions.patterns import regex_fault
from wiresift.functions.snmp_text import ADDRESS_WIDTHS, CODED_TYPES
from wiresift.functions.snmp_times import compile_date_pattern

NUMERIC_TYPES = frozenset({"counter", "gauge", "Float", "Double"})
TIME_TYPES = frozenset({"DateAndTime", "ParseDateAndTime", "NTPTimeStamp"})
TEXT_TYPES = frozenset({"OctetString", "DisplayString", *ADDRESS_WIDTHS})
SIBLING_TYPES = frozenset(CODED_TYPES)
ENUM_TYPES = frozenset({"EnumAsInfo", "EnumAsStateSet", "Bits"})
METRIC_TYPES = NUMERIC_TYPES | TIME_TYPES | TEXT_TYPES | SIBLING_TYPES | ENUM_TYPES
INTEGER_INDEX_TYPES = frozenset({"gauge", "counter", "Integer", "Integer32"})
INDEX_TYPES = INTEGER_INDEX_TYPES | TEXT_TYPES | SIBLING_TYPES | {"EnumAsInfo"}


class CatalogError(ValueError):
    """Raised when the catalogue is invalid or a requested module is unknown."""


@dataclass(frozen=True)
class Index:
    """One component of an SNMP table's row index, decoded into a label."""

    label_name: str
    index_type: str
    fixed_size: int = 0
    implied: bool = False
    enum_values: Mapping[int, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Lookup:
    """Sets a label from column ``oid``, using ``source_labels`` as the row key.

    If there are no source labels, the label is dropped instead.
    """

    source_labels: Sequence[str]
    label_name: str
    oid: str | None = None
    lookup_type: str | None = None


@dataclass(frozen=True)
class RegexRule:
    """Extracts a sample, named with ``suffix``, from text that fully matches ``regex``."""

    suffix: str
    regex: str
    value_template: str = "$1"


@dataclass(frozen=True)
class Metric:
    """Defines how readings at or under ``oid`` become samples. A scale of 0 disables scaling."""

    module_name: str
    oid: str
    metric: str
    metric_type: str
    help_text: str | None = None
    index_defs: Sequence[Index] = ()
    lookups: Sequence[Lookup] = ()
    regex_extracts: Sequence[RegexRule] = ()
    datetime_pattern: str | None = None
    enum_values: Mapping[int, str] = field(default_factory=dict)
    value_scale: float = 0.0
    value_offset: float = 0.0


@dataclass(frozen=True)
class StaticFilter:
    """Restricts the ``targets`` columns to the rows listed in ``indices``."""

    targets: Sequence[str]
    indices: Sequence[str]


@dataclass(frozen=True)
class DynamicFilter:
    """Restricts ``targets`` to the rows whose value in column ``oid`` contains a regex match."""

    oid: str
    targets: Sequence[str]
    regexes: Sequence[str]


@dataclass(frozen=True)
class Override:
    """Drops or changes the metric whose name or OID is ``metric``."""

    metric: str
    ignored: bool = False
    new_name: str | None = None
    new_type: str | None = None
    new_help: str | None = None
    value_scale: float = 0.0
    value_offset: float = 0.0
    regex_extracts: Sequence[RegexRule] | None = None
    datetime_pattern: str | None = None


@dataclass(frozen=True)
class Module:
    """The OIDs requested in one poll of a device, with their filters and overrides."""

    module_name: str
    walk_oids: Sequence[str] = ()
    get_oids: Sequence[str] = ()
    static_filters: Sequence[StaticFilter] = ()
    dynamic_filters: Sequence[DynamicFilter] = ()
    overrides: Sequence[Override] = ()


@dataclass(frozen=True)
class Catalog:
    """Metrics and modules. Unknown types and invalid patterns are rejected on construction."""

    metrics: Sequence[Metric] = ()
    modules: Sequence[Module] = ()

    def __post_init__(self) -> None:
        errors = [
            *(
                f"{m.module_name}/{m.metric}: {e}"
                for m in self.metrics
                for e in _metric_errors(m)
            ),
            *(f"{m.module_name}: {e}" for m in self.modules for e in _module_errors(m)),
        ]
        if len({(m.module_name, m.oid) for m in self.metrics}) < len(self.metrics):
            errors.append("an OID is listed twice within a module")
        if errors:
            raise CatalogError("invalid catalogue: " + "; ".join(errors))

    def only(self, module_names: Collection[str] | None) -> Catalog:
        """Return the catalogue filtered to ``module_names``, or the full catalogue if None."""
        if module_names is None:
            return self
        if unknown := set(module_names) - {
            module.module_name for module in self.modules
        }:
            raise CatalogError(f"unknown modules: {', '.join(sorted(unknown))}")
        return Catalog(
            [metric for metric in self.metrics if metric.module_name in module_names],
            [module for module in self.modules if module.module_name in module_names],
        )

    def with_overrides(self) -> Catalog:
        """Return a copy with module overrides applied and metric names sanitised for export."""
        overrides = {module.module_name: module.overrides for module in self.modules}
        overridden = (
            _apply_overrides(m, overrides.get(m.module_name, ())) for m in self.metrics
        )
        return Catalog(
            [
                replace(m, metric=re.sub(r"[^A-Za-z0-9_]", "_", m.metric))
                for m in overridden
                if m
            ],
            [replace(module, overrides=()) for module in self.modules],
        )

    def matchable(self, types: Collection[str] = METRIC_TYPES) -> list[Metric]:
        """Return the metrics of ``types`` not shadowed by an ancestor OID in the same module."""
        metric_keys = {(metric.module_name, metric.oid) for metric in self.metrics}

        def is_shadowed(metric: Metric) -> bool:
            prefixes = (
                metric.oid[: dot.start()] for dot in re.finditer(r"\.", metric.oid)
            )
            return any(
                (metric.module_name, prefix) in metric_keys for prefix in prefixes
            )

        return [
            m for m in self.metrics if m.metric_type in types and not is_shadowed(m)
        ]


def _apply_overrides(metric: Metric, overrides: Sequence[Override]) -> Metric | None:
    override = next(
        (o for o in reversed(overrides) if o.metric in (metric.metric, metric.oid)),
        None,
    )
    if override is None:
        return metric
    if override.ignored:
        return None
    return replace(
        metric,
        metric=override.new_name or metric.metric,
        metric_type=override.new_type or metric.metric_type,
        help_text=override.new_help or metric.help_text,
        value_scale=override.value_scale,
        value_offset=override.value_offset,
        regex_extracts=(
            metric if override.regex_extracts is None else override
        ).regex_extracts,
        datetime_pattern=override.datetime_pattern or metric.datetime_pattern,
    )


def _metric_errors(metric: Metric) -> Iterator[str]:
    keyed_lookups = [lookup for lookup in metric.lookups if lookup.source_labels]
    yield from _unknown_name_errors("type", [metric.metric_type], METRIC_TYPES)
    yield from _unknown_name_errors(
        "index type", [i.index_type for i in metric.index_defs], INDEX_TYPES
    )
    yield from _unknown_name_errors(
        "lookup type",
        [lookup.lookup_type for lookup in keyed_lookups],
        METRIC_TYPES | INDEX_TYPES,
    )
    yield from _oid_errors([metric.oid, *(lookup.oid for lookup in keyed_lookups)])
    yield from _pattern_errors(metric)


def _module_errors(module: Module) -> Iterator[str]:
    filters = [*module.static_filters, *module.dynamic_filters]
    yield from _unknown_name_errors(
        "type", [o.new_type for o in module.overrides if o.new_type], METRIC_TYPES
    )
    yield from _oid_errors([target for entry in filters for target in entry.targets])
    yield from _regex_errors(
        [regex for entry in module.dynamic_filters for regex in entry.regexes]
    )
    for override in module.overrides:
        yield from _pattern_errors(override)


def _unknown_name_errors(
    category: str, names: Sequence[str | None], allowed: Collection[str]
) -> Iterator[str]:
    return (f"unknown {category} {name!r}" for name in names if name not in allowed)


def _oid_errors(oids: Sequence[str | None]) -> Iterator[str]:
    return (
        f"malformed OID {oid!r}"
        for oid in oids
        if not re.fullmatch(r"\d+(\.\d+)*", oid or "")
    )


def _pattern_errors(entry: Metric | Override) -> Iterator[str]:
    yield from _regex_errors([rule.regex for rule in entry.regex_extracts or ()])
    try:
        compile_date_pattern(entry.datetime_pattern or "")
    except ValueError as error:
        yield str(error)


def _regex_errors(regexes: Sequence[str]) -> Iterator[str]:
    return (
        f"bad regex {regex!r} ({error})"
        for regex in regexes
        if (error := regex_fault(regex))
    )
