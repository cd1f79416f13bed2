"""Helpers for object identifiers (OIDs): dot-separated decimal numbers, called arcs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when


def enclosing_subtree(
    scope: Column, oid: Column, subtrees: Iterable[tuple[str, str]]
) -> Column:
    """Return the shortest root among the ``(scope, root)`` pairs that is ``oid`` or its ancestor.

    Uses one set lookup per depth, so the cost does not grow with the number of subtrees.
    """
    roots_by_depth = defaultdict(set)
    for name, root in subtrees:
        roots_by_depth[root.count(".") + 1].add((name, root))
    cases = []
    for depth, roots in sorted(roots_by_depth.items()):
        prefix = F.substring_index(oid, ".", depth)
        in_scope = scope.isin(sorted({name for name, _ in roots}))
        matches_root = F.concat_ws(" ", scope, prefix).isin(
            sorted(map(" ".join, roots))
        )
        cases.append((in_scope & matches_root, prefix))
    return case_when(cases).cast("string")


def arcs_after(oid: Column, prefix: Column) -> Column:
    """Return the suffix of ``oid`` after ``prefix`` and its dot, or ``''`` if there is none."""
    return F.substr(oid, F.length(prefix) + 2)


def preceding_column(oid: str) -> str:
    """Return ``oid`` with its last arc decremented by one."""
    parent, dot, last_arc = oid.rpartition(".")
    return f"{parent}{dot}{int(last_arc) - 1}"
