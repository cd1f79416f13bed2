"""Filter readings to the OIDs that a module requests and the table rows that its filters allow.

A *scrape* is one poll of one module on one device.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.oids import enclosing_subtree
from wiresift.functions.patterns import jvm_regex
from wiresift.functions.text import decode_utf8
from wiresift.operators.snmp.catalog import Catalog, DynamicFilter, Module
from wiresift.relational import Dimension, config_table

SCRAPE_KEY = ("instance", "module_name", "ts")
# Response types indicating that the requested OID does not exist on the device.
NO_SUCH_REPLIES = ("NoSuchObject", "NoSuchInstance")

# (module name, dynamic filter) pairs. A filter is identified by its position in the list.
_Filters = list[tuple[str, DynamicFilter]]
# (module name, column OID, filter settings for the readings under that OID).
_Rule = tuple[str, str, Any]
_ROW_INDEX_SQL = "substr(oid, length(rule.prefix) + 1)"


def is_answer() -> Column:
    """Return a predicate that excludes NoSuchObject and NoSuchInstance responses."""
    return ~F.col("wire_type").isin(*NO_SUCH_REPLIES)


def find_scrape_failures(scrapes: DataFrame) -> Dimension:
    """Return the scrapes that failed or had a failed dynamic filter walk, typically a small set."""
    failed = scrapes.where(~F.col("ok") | (F.array_size("failed_filter_oids") > 0))
    return Dimension(failed.select(*SCRAPE_KEY, "ok", "failed_filter_oids"), SCRAPE_KEY)


def with_scrape_status(readings: DataFrame, failures: Dimension | None) -> DataFrame:
    """Add ``ok`` and ``failed_filter_oids``. Scrapes not in ``failures`` default to successful."""
    defaults = {
        "ok": F.lit(True),
        "failed_filter_oids": F.array().cast("array<string>"),
    }
    if failures is None:
        return readings.withColumns(defaults)
    return failures.attach_to(readings, "left").withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def select_module_readings(readings: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Keep the values each module requested, from successful scrapes; see `with_scrape_status`."""
    module_name = F.col("module_name")
    oid = F.col("oid")
    walk_roots = [
        (module.module_name, root) for module in modules for root in module.walk_oids
    ]
    get_keys = [
        f"{module.module_name} {get_oid}"
        for module in modules
        for get_oid in module.get_oids
    ]
    is_walked = enclosing_subtree(module_name, oid, walk_roots).isNotNull()
    is_requested = is_walked | F.concat(module_name, F.lit(" "), oid).isin(get_keys)
    is_known_module = module_name.isin([module.module_name for module in modules])
    return readings.where(is_known_module & is_answer() & is_requested & F.col("ok"))


def filter_static_indexes(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Restrict SNMP columns to the row indexes listed in static filters.

    A filter on a lookup column also restricts the metrics that use the lookup.
    """
    metric_oids_by_lookup = defaultdict(list)
    allowed_indexes = defaultdict(set)
    for metric in catalog.metrics:
        for lookup in metric.lookups:
            metric_oids_by_lookup[metric.module_name, lookup.oid].append(metric.oid)
    for module in catalog.modules:
        for spec in module.static_filters:
            for target in spec.targets:
                for column_oid in (
                    target,
                    *metric_oids_by_lookup[module.module_name, target],
                ):
                    allowed_indexes[module.module_name, column_oid] |= set(spec.indices)
    if not allowed_indexes:
        return readings
    rules = [
        (*column_key, sorted(indexes))
        for column_key, indexes in allowed_indexes.items()
    ]
    is_allowed_sql = (
        f"forall(rules, rule -> array_contains(rule.detail, {_ROW_INDEX_SQL}))"
    )
    with_rules = _with_rules(readings, rules, "array<string>")
    return with_rules.where(f"rules IS NULL OR {is_allowed_sql}").select(
        *readings.columns
    )


def filter_dynamic_indexes(
    readings: DataFrame, source_readings: DataFrame, modules: Sequence[Module]
) -> DataFrame:
    """Restrict target columns, per scrape, to the rows that match in the filter's source column.

    The source column is read from ``source_readings``. A filter whose walk failed is skipped (see
    `with_scrape_status`). If several filters share a target, the last takes precedence. Only the
    readings of target columns are shuffled.
    """
    filters = [
        (module.module_name, spec)
        for module in modules
        for spec in module.dynamic_filters
    ]
    if not filters:
        return readings
    targets = [(name, target) for name, spec in filters for target in spec.targets]
    is_target = _module_pushdown_filter(targets) & _ancestor_column(targets).isNotNull()
    filtered = (
        _with_filter_key(readings.where(is_target), filters)
        .join(
            _find_allowed_rows(source_readings, filters),
            [*SCRAPE_KEY, "filter_no", "row"],
            "left",
        )
        .where(F.col("filter_no").isNull() | F.col("allowed"))
    )
    return readings.where(~is_target).unionByName(filtered.select(*readings.columns))


def apply_reading_filters(
    readings: DataFrame, catalog: Catalog, failures: Dimension | None
) -> DataFrame:
    """Return the readings that pass module selection, static filters and dynamic filters."""
    selected = select_module_readings(
        with_scrape_status(readings, failures), catalog.modules
    )
    filtered = filter_static_indexes(selected, catalog)
    return filter_dynamic_indexes(filtered, readings, catalog.modules).select(
        *readings.columns
    )


def fan_out_to_modules(readings: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Explode unassigned readings into one row per module whose configured OIDs cover them."""
    module_matches = []
    for module in modules:
        name = F.lit(module.module_name)
        roots = [
            *module.walk_oids,
            *module.get_oids,
            *(f.oid for f in module.dynamic_filters),
        ]
        subtree = enclosing_subtree(
            name, F.col("oid"), [(module.module_name, r) for r in roots]
        )
        module_matches.append(F.when(subtree.isNotNull(), name))
    module_names = F.array_compact(F.array(*module_matches).cast("array<string>"))
    return readings.withColumn("module_name", F.explode(module_names))


def _with_filter_key(readings: DataFrame, filters: _Filters) -> DataFrame:
    """Add the join keys ``filter_no`` (the applicable filter, if any) and ``row`` (the row index)."""
    rules = [
        (name, target, {"number": filter_no, "oid": spec.oid})
        for filter_no, (name, spec) in reversed(list(enumerate(filters)))
        for target in spec.targets
    ]
    # When target OIDs are nested, the outermost takes precedence.
    rules.sort(key=lambda rule: len(rule[1]))
    walk_failed_sql = "array_contains(failed_filter_oids, rule.detail.oid) <=> true"
    active_rules_sql = f"filter(rules, rule -> NOT {walk_failed_sql})"
    with_rules = _with_rules(readings, rules, "struct<number: int, oid: string>")
    return with_rules.withColumn(
        "rule", F.expr(f"get({active_rules_sql}, 0)")
    ).selectExpr(
        *readings.columns, "rule.detail.number AS filter_no", f"{_ROW_INDEX_SQL} AS row"
    )


def _find_allowed_rows(source_readings: DataFrame, filters: _Filters) -> DataFrame:
    """Return, per scrape and filter, the row indexes where the filter's source column matches."""
    rules = [
        (
            name,
            spec.oid,
            {"number": filter_no, "regexes": list(map(jvm_regex, spec.regexes))},
        )
        for filter_no, (name, spec) in enumerate(filters)
    ]
    number_text = F.col("int_value").cast("string")
    octet_text = decode_utf8(F.col("bytes_value"))
    text = F.coalesce(number_text, "text_value", octet_text, F.lit(""))
    module_readings = source_readings.where(_module_pushdown_filter(rules))
    return (
        _with_rules(
            module_readings,
            rules,
            "struct<number: int, regexes: array<string>>",
            "inner",
        )
        .select(*SCRAPE_KEY, "oid", text.alias("text"), F.inline("rules.detail"))
        .where("exists(regexes, regex -> text RLIKE regex)")
        .selectExpr(
            *SCRAPE_KEY, "number AS filter_no", "substring_index(oid, '.', -1) AS row"
        )
        .distinct()
        .withColumn("allowed", F.lit(True))
    )


def _with_rules(
    readings: DataFrame, rules: Sequence[_Rule], detail_type: str, how: str = "left"
) -> DataFrame:
    """Add ``rules``: the ``prefix`` and ``detail`` of each rule on an ancestor OID, in order.

    Rules are grouped by their outermost column OID, so one equi-join handles any number of them.
    """
    column_keys = {rule[:2] for rule in rules}
    rules_by_root = defaultdict(list)
    for module_name, column_oid, detail in rules:
        oid_prefixes = accumulate(column_oid.split("."), "{}.{}".format)
        root_oid = next(
            oid for oid in oid_prefixes if (module_name, oid) in column_keys
        )
        rules_by_root[module_name, root_oid].append(
            {"prefix": f"{column_oid}.", "detail": detail}
        )
    rules_df = config_table(
        readings.sparkSession,
        [(*root_key, root_rules) for root_key, root_rules in rules_by_root.items()],
        "module_name string, above string,"
        f" rules array<struct<prefix: string, detail: {detail_type}>>",
    )
    joined = readings.withColumn("above", _ancestor_column(rules_by_root)).join(
        rules_df, rules_df.columns[:2], how
    )
    return joined.withColumn(
        "rules", F.expr("filter(rules, rule -> startswith(oid, rule.prefix))")
    )


def _ancestor_column(column_keys: Iterable[tuple[str, str]]) -> Column:
    return enclosing_subtree(F.col("module_name"), F.col("oid"), column_keys)


def _module_pushdown_filter(entries: Iterable[tuple]) -> Column:
    """Return a module predicate that can be pushed down to the scan, unlike the ancestor check."""
    return F.col("module_name").isin(sorted({entry[0] for entry in entries}))
