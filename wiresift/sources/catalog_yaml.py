"""Parse and serialize the catalog in a poller's hand-edited YAML format.

Besides ``walk``, ``get`` and ``metrics``, a module may define ``overrides`` and ``filters``.
``filters`` is either a list of dynamic filters or a mapping with ``static`` and ``dynamic`` keys.
A mapping may be written as a list of mappings to allow duplicate keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from types import ModuleType
from typing import Any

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

Entry = Mapping[str, Any]


def parse_yaml(text: str) -> Any:
    """Parse YAML with all scalars as strings, so a state named "on" does not become a boolean."""
    return _import_yaml().load(text, _import_yaml().BaseLoader)


def parse_catalog(*documents: str) -> Catalog:
    """Parse the ``modules`` of one or more YAML documents into a validated catalog."""
    try:
        entries = [
            pair
            for text in documents
            for pair in _iter_named_entries(parse_yaml(text)["modules"])
        ]
        metrics = [
            _parse_metric(name, m)
            for name, entry in entries
            for m in entry.get("metrics", ())
        ]
        modules = [_parse_module(name, entry) for name, entry in entries]
    except (
        KeyError,
        TypeError,
        ValueError,
        AttributeError,
        _import_yaml().YAMLError,
    ) as error:
        raise CatalogError(f"unreadable catalogue: {error!r}") from error
    if len(dict(entries)) < len(entries):
        raise CatalogError("a module is defined twice")
    return Catalog(metrics, modules)


def format_catalog(catalog: Catalog) -> str:
    """Serialize ``catalog`` to YAML that `parse_catalog` can read back, preserving list order."""
    modules = {
        module.module_name: _serialize_module(module) for module in catalog.modules
    }
    for metric in catalog.metrics:
        module = modules.setdefault(metric.module_name, {})
        module.setdefault("metrics", []).append(_serialize_metric(metric))
    return _import_yaml().safe_dump({"modules": modules}, sort_keys=False)


def _import_yaml() -> ModuleType:
    try:
        import yaml
    except ImportError as error:
        raise ImportError("YAML files need PyYAML; install wiresift[yaml]") from error
    return yaml


def _iter_named_entries(entries: Entry | Sequence[Entry]) -> Iterator[tuple[str, Any]]:
    for mapping in [entries] if isinstance(entries, Mapping) else entries:
        yield from mapping.items()


def _parse_module(name: str, entry: Entry) -> Module:
    oid_by_name = {metric["name"]: metric["oid"] for metric in entry.get("metrics", ())}

    def resolve_targets(rule: Entry) -> list[str]:
        return [oid_by_name.get(target, target) for target in rule.get("targets", ())]

    filters = entry.get("filters", ())
    if not isinstance(filters, Mapping):
        filters = {"dynamic": filters}
    static = [
        StaticFilter(resolve_targets(f), f.get("indices", ()))
        for f in filters.get("static", ())
    ]
    dynamic = [
        DynamicFilter(
            oid_by_name.get(f["oid"], f["oid"]), resolve_targets(f), f.get("values", ())
        )
        for f in filters.get("dynamic", ())
    ]
    overrides = [
        _parse_override(*pair)
        for pair in _iter_named_entries(entry.get("overrides", ()))
    ]
    requested_oids = entry.get("walk", ()), entry.get("get", ())
    return Module(name, *requested_oids, static or (), dynamic or (), overrides or ())


def _parse_override(metric: str, entry: Entry) -> Override:
    return Override(
        metric,
        entry.get("ignore") == "true",
        *map(entry.get, ("name", "type", "help")),
        *_parse_scaling(entry),
        regex_extracts=_parse_regex_rules(entry) if "regex_extracts" in entry else None,
        datetime_pattern=entry.get("datetime_pattern"),
    )


def _parse_metric(module_name: str, entry: Entry) -> Metric:
    return Metric(
        module_name,
        entry["oid"],
        entry["name"],
        entry["type"],
        entry.get("help"),
        [_index(index) for index in entry.get("indexes", ())],
        [
            Lookup(
                lookup.get("labels", []),
                lookup["labelname"],
                lookup.get("oid"),
                lookup.get("type"),
            )
            for lookup in entry.get("lookups", ())
        ],
        _parse_regex_rules(entry),
        entry.get("datetime_pattern"),
        _parse_enum_values(entry),
        *_parse_scaling(entry),
    )


def _index(entry: Entry) -> Index:
    size = int(entry.get("fixed_size", 0))
    implied = entry.get("implied") == "true"
    return Index(
        entry["labelname"], entry["type"], size, implied, _parse_enum_values(entry)
    )


def _parse_regex_rules(entry: Entry) -> list[RegexRule]:
    return [
        RegexRule(suffix, rule["regex"], rule.get("value", RegexRule.value_template))
        for suffix, rules in _iter_named_entries(entry.get("regex_extracts", ()))
        for rule in rules
    ]


def _parse_scaling(entry: Entry) -> tuple[float, float]:
    return float(entry.get("scale", 0)), float(entry.get("offset", 0))


def _parse_enum_values(entry: Entry) -> dict[int, str]:
    return {int(code): name for code, name in entry.get("enum_values", {}).items()}


def _drop_empty_fields(**fields: Any) -> dict[str, Any]:
    """Drop fields that are None, false, zero or an empty collection. Empty strings are kept."""
    return {name: value for name, value in fields.items() if value or value == ""}


def _serialize_module(module: Module) -> dict[str, Any]:
    static = [
        {"targets": [*f.targets], "indices": [*f.indices]}
        for f in module.static_filters
    ]
    dynamic = [
        {"oid": f.oid, "targets": [*f.targets], "values": [*f.regexes]}
        for f in module.dynamic_filters
    ]
    return _drop_empty_fields(
        walk=[*module.walk_oids],
        get=[*module.get_oids],
        filters=_drop_empty_fields(static=static, dynamic=dynamic),
        overrides=[
            {override.metric: _serialize_override(override)}
            for override in module.overrides
        ],
    )


def _serialize_override(override: Override) -> dict[str, Any]:
    rules = override.regex_extracts
    return _drop_empty_fields(
        ignore=override.ignored,
        name=override.new_name,
        type=override.new_type,
        help=override.new_help,
        scale=override.value_scale,
        offset=override.value_offset,
        datetime_pattern=override.datetime_pattern,
    ) | ({} if rules is None else {"regex_extracts": _serialize_regex_rules(rules)})


def _serialize_metric(metric: Metric) -> dict[str, Any]:
    return _drop_empty_fields(
        name=metric.metric,
        oid=metric.oid,
        type=metric.metric_type,
        help=metric.help_text,
        indexes=list(map(_serialize_index, metric.index_defs)),
        lookups=[
            _drop_empty_fields(
                labels=[*lookup.source_labels],
                labelname=lookup.label_name,
                oid=lookup.oid,
                type=lookup.lookup_type,
            )
            for lookup in metric.lookups
        ],
        regex_extracts=_serialize_regex_rules(metric.regex_extracts),
        datetime_pattern=metric.datetime_pattern,
        enum_values=dict(metric.enum_values),
        scale=metric.value_scale,
        offset=metric.value_offset,
    )


def _serialize_index(index: Index) -> dict[str, Any]:
    return _drop_empty_fields(
        labelname=index.label_name,
        type=index.index_type,
        fixed_size=index.fixed_size,
        implied=index.implied,
        enum_values=dict(index.enum_values),
    )


def _serialize_regex_rules(rules: Sequence[RegexRule]) -> list[Entry]:
    return [
        {rule.suffix: [{"regex": rule.regex, "value": rule.value_template}]}
        for rule in rules
    ]
