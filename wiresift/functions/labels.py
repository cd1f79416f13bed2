"""Label sets and label keys, the canonical strings used to compare series and alerts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import any_of, case_when
from wiresift.functions.text import replace_each

_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n")]
# Use \b as a temporary placeholder for an escaped backslash so it cannot start another escape.
_UNESCAPES = [("\\\\", "\\b"), ('\\"', '"'), ("\\n", "\n"), ("\\b", "\\")]
_ESCAPED_VALUE = r'(?:[^"\\]++|\\.)*+'
# Names are not escaped, so a name ends only at the first equals sign followed by a quote.
_NAME = r'(?:[^=]++|=(?!"))*+'
_MAX_UNROLLED_LABELS = 8
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def empty_labels() -> Column:
    """Return an empty label map."""
    return F.create_map().cast("map<string, string>")


def drop_empty_labels(labels: Column) -> Column:
    """Drop labels with null or empty values. A null map is treated as empty."""
    non_empty = F.map_filter(
        F.coalesce(labels, empty_labels()), lambda _, value: value != ""
    )
    return F.when(~F.array_contains(F.map_values(labels), ""), labels).otherwise(
        non_empty
    )


def with_label(labels: Column, name: Column, value: Column) -> Column:
    """Add or overwrite one label in ``labels``. A null map is treated as empty."""
    filtered = F.map_filter(labels, lambda key, _: key != name)
    other_labels = F.when(
        F.array_contains(F.map_keys(labels), name), filtered
    ).otherwise(labels)
    return F.map_concat(
        F.coalesce(other_labels, empty_labels()), F.create_map(name, value)
    )


def with_label_key(df: DataFrame, key_column: str, *label_columns: str) -> DataFrame:
    """Add a label key built from the ``labels`` map and ``label_columns``, which take precedence.

    The key lists the non-empty labels as ``name="value"``, sorted by name and joined by commas.
    Backslashes, quotes and line feeds in values are escaped.
    """
    names = F.coalesce(F.map_keys("labels"), F.array())
    for column in label_columns:
        names = F.concat(F.array_remove(names, column), F.array(F.lit(column)))
    temp_columns = {
        "_names": F.sort_array(names),
        "_all_values": F.concat_ws("", F.map_values("labels"), *label_columns),
    }
    return df.withColumns(temp_columns).select(
        *df.columns, _build_key(label_columns).alias(key_column)
    )


def build_label_key(labels: Column, names: Iterable[str]) -> Column:
    """Build a label key from the entries of the ``labels`` map that are listed in ``names``."""
    values = {
        name: F.try_element_at(labels, F.lit(name)) for name in sorted(set(names))
    }
    pairs = [
        _format_pair(F.lit(name), replace_each(value, _ESCAPES))
        for name, value in values.items()
    ]
    return F.concat_ws(",", *pairs)


def label_value(key: Column, name: str) -> Column:
    """Extract the unescaped value of label ``name`` from a label key, or ``''`` if it is absent."""
    return replace_each(_extract_escaped_value(key, name), _UNESCAPES)


def keep_labels(key: Column, names: Iterable[str]) -> Column:
    """Filter a label key to the labels in ``names``."""
    pairs = [
        _format_pair(F.lit(name), _extract_escaped_value(key, name))
        for name in sorted(set(names))
    ]
    return F.concat_ws(",", *pairs)


def fill_template(template: str, key: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with that label's value from ``key``."""
    parts = _PLACEHOLDER.split(template)
    return F.concat(
        *(
            label_value(key, part) if i % 2 else F.lit(part)
            for i, part in enumerate(parts)
        )
    )


@cache
def _build_key(label_columns: tuple[str, ...]) -> Column:
    def get_value(name: Column) -> Column:
        overrides = [(name == column, F.col(column)) for column in label_columns]
        return case_when(overrides, default=F.try_element_at("labels", name))

    names, count = F.col("_names"), F.size("_names")
    pairs = F.transform(
        names, lambda name: _format_pair(name, replace_each(get_value(name), _ESCAPES))
    )
    # Fast path: nearly all maps are small and need no escaping, so unroll them to avoid a lambda.
    unrolled = [
        F.when(count > i, _format_pair(names[i], get_value(names[i])))
        for i in range(_MAX_UNROLLED_LABELS)
    ]
    needs_escaping = any_of(F.col("_all_values").contains(char) for char, _ in _ESCAPES)
    use_fast_path = (count <= _MAX_UNROLLED_LABELS) & ~needs_escaping
    return F.when(use_fast_path, F.concat_ws(",", *unrolled)).otherwise(
        F.concat_ws(",", pairs)
    )


def _format_pair(name: Column, escaped_value: Column) -> Column:
    """Format a label as ``name="value"``, or return null if the value is null or empty."""
    return F.concat(name, F.lit('="'), F.nullif(escaped_value, F.lit("")), F.lit('"'))


def _extract_escaped_value(key: Column, name: str) -> Column:
    preceding_pairs = rf'\A(?:{_NAME}="{_ESCAPED_VALUE}",)*?'
    return F.regexp_extract(
        key, rf'{preceding_pairs}\Q{name}\E="({_ESCAPED_VALUE})"', 1
    )
