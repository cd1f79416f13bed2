"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Exact duplicates are merged first. The distinct lines are bucketed with MinHash LSH, and candidate
pairs are verified with exact Jaccard similarity. Union-find then groups them into connected
components, and the first line of each is kept. Only built-in DataFrame functions are used.

To avoid an all-pairs comparison, each line in a bucket is compared with a single pivot, the most
frequent line, which connects a cluster of near-duplicates at linear cost. Only lines left outside
the bucket's largest component are then compared with the rest, using a cheap bitmap filter that
prunes most pairs with no false negatives. No link that could change a component is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import all_of, let
from wiresift.llm.components import find_roots
from wiresift.llm.minhash import MinHash
from wiresift.llm.rows import (
    fingerprint,
    row_key,
    with_struct_fields,
    with_joined_columns,
)
from wiresift.relational import Dimension, checkpoint, enrich, filter_without_pushdown
from wiresift.scratch import ScratchTables
from wiresift.session import setting

_POSITION_COLUMNS = ["id", "hash", "line_no"]
# Storing these 2,048 bits as an array would make the comparison too large for the JVM to compile.
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(32)]


def dedupe_lines(
    docs: DataFrame, min_percent: int = 80, minhash: MinHash = MinHash()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Text is split on line feeds. Two lines are linked if they share a band and the Jaccard
    similarity of their shingles is greater than or equal to ``min_percent`` percent. Each component
    keeps its first line, ordered by ``doc_id`` (nulls first) and then position. Blank lines are
    always kept and are not counted, and null text remains null. Rows with the same id and text are
    treated as one document and get the same result.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        lines = _compute_line_signatures(docs, minhash, scratch)
        pivot_pairs, large_buckets = _build_lsh_buckets(lines, minhash, scratch)
        candidates = scratch.store(
            _lookup_line_texts(docs, _filter_candidate_lines(lines, pivot_pairs))
        )

        def verify(pairs: DataFrame) -> DataFrame:
            return _verify_pairs(pairs, candidates, minhash, min_percent)

        roots = find_roots(verify(pivot_pairs), scratch)
        members = scratch.store(
            _with_bitmaps(
                _unresolved_buckets(large_buckets, roots), candidates, minhash
            )
        )
        remaining_pairs = _unresolved_pairs(members, min_percent)
        new_links, n_new_links = scratch.store_with(
            verify(remaining_pairs), F.count("*")
        )
        if n_new_links:
            roots = find_roots(roots.union(new_links), scratch)
        retained_lines = checkpoint(
            _retained_line_numbers(lines, _duplicate_line_positions(candidates, roots))
        )
    return _rewrite_documents(docs, retained_lines)


def _has_content(line: Column) -> Column:
    """Check whether a line is non-blank. Testing the first character usually avoids the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its first position and count (``copies``)."""
    keyed = docs.select(row_key().alias("key"), "text")
    lines = keyed.select(
        "key.*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(_has_content(F.col("line")))
    distinct = lines.groupBy(*fingerprint(F.col("line"))).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        F.any_value("line").alias("line"),
    )
    return distinct.select("high", "low", "copies", "first.*", "line")


def _compute_line_signatures(
    docs: DataFrame, minhash: MinHash, scratch: ScratchTables
) -> DataFrame:
    """Compute the ``node`` id, first position and band hashes of each distinct non-blank line."""
    signatures = minhash.with_most_bands(_first_occurrences(docs))
    # A bucket's minimum node is its pivot, so give frequent lines (the likely originals) lower ids.
    node = F.monotonically_increasing_id() - F.shiftleft(F.floor(F.log2("copies")), 56)
    missing_bands = F.isnull(minhash.band_columns[0])
    # Disable dictionary encoding: Parquet would build dictionaries of hashes and then discard them.
    with setting(docs.sparkSession, "parquet.enable.dictionary", "false"):
        lines, n_missing = scratch.store_with(
            signatures.select(
                node.alias("node"), *_POSITION_COLUMNS, *minhash.band_columns
            ),
            F.count_if(missing_bands),
        )
    if not n_missing:
        return lines
    pending_lines = _lookup_line_texts(docs, lines.where(missing_bands)).select(
        "node", "place.*", "line"
    )
    return lines.where(~missing_bands).unionByName(
        scratch.store(minhash.with_bands(pending_lines))
    )


def _build_lsh_buckets(
    lines: DataFrame, minhash: MinHash, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the (pivot, line) candidate pairs and the members of buckets with over two lines."""
    bands = F.array(*minhash.band_columns)
    banded = lines.select("node", bands.alias("bands"), F.explode(bands).alias("band"))
    bucket_stats = banded.groupBy("band").agg(
        F.min("node").alias("pivot"),
        F.max("node").alias("last"),
        F.count("*").alias("size"),
    )
    shared_buckets = scratch.store(bucket_stats.where("size > 1"))
    pivots = shared_buckets.where("size > 2").select("band", "pivot")
    large_buckets = scratch.store(enrich(banded, pivots, ["band"]))
    pairs = (
        shared_buckets.select("pivot", "last")
        .union(large_buckets.select("pivot", "node"))
        .toDF("a", "b")
    )
    return pairs.where("a != b"), large_buckets


def _filter_candidate_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return lines.join(Dimension(nodes, ["node"]).join_side(), "node")


def _lookup_line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the text of each line in ``docs`` and return ``(place, node, line)``."""
    by_document = lines.groupBy(F.struct("id", "hash").alias("key")).agg(
        F.collect_list(F.struct("line_no", "node")).alias("wanted")
    )
    keyed = docs.select(row_key().alias("key"), "text")
    return (
        keyed.join(Dimension(by_document, ["key"]).join_side(), "key")
        .select("key.*", "wanted", F.split("text", "\n").alias("lines"))
        .select("*", F.inline("wanted"))
        .select(
            F.struct(*_POSITION_COLUMNS).alias("place"),
            "node",
            F.expr("lines[line_no] AS line"),
        )
        .dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash, min_percent: int
) -> DataFrame:
    candidate_pairs = pairs.distinct()
    for side in ("a", "b"):
        side_texts = texts.select(
            F.col("node").alias(side), F.col("line").alias(f"line_{side}")
        )
        candidate_pairs = candidate_pairs.join(side_texts, side)
    shingled = candidate_pairs.select(
        "a",
        "b",
        *(minhash.shingles(F.col(f"line_{side}")).alias(f"of_{side}") for side in "ab"),
    ).withColumn("either", F.size(F.array_union("of_a", "of_b")).cast("long"))
    # Counting duplicate shingles gives an upper bound on the intersection size.
    upper_bound = "size(of_a) + size(of_b) - either"
    exact_overlap = "size(array_intersect(of_a, of_b))"
    is_similar = all_of(
        F.expr(f"100L * ({n}) >= {min_percent} * either")
        for n in (upper_bound, exact_overlap)
    )
    return filter_without_pushdown(shingled, is_similar).select("a", "b")


def _unresolved_buckets(large_buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot lines of buckets that still span multiple components."""
    members = _with_roots(large_buckets.where("node != pivot"), roots)
    component_sizes = members.groupBy("band", "root").count()
    buckets = component_sizes.groupBy("band").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.count("*").alias("parts"),
    )
    return enrich(
        members.drop("pivot"), buckets.where("parts > 1").drop("parts"), ["band"]
    )


def _with_bitmaps(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Add each line's shingle count and an XOR bitmap in which each shingle toggles one bit."""
    lines = texts.join(members, "node", "left_semi")
    distinct_shingles = F.array_distinct(minhash.shingles(F.col("line")))
    shingle_sets = lines.select("node", distinct_shingles.alias("shingles"))
    shingles = shingle_sets.select("node", F.explode_outer("shingles").alias("shingle"))
    word_idx = F.expr(f"shiftright(shingle, 6) & {len(_BITMAP_COLUMNS) - 1} AS word")
    bitmap_words = shingles.groupBy("node", word_idx).agg(
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
        F.count("*").alias("size"),
    )
    bitmap = (
        F.expr(f"bit_or(if(word = {n}, bits, 0)) {name}")
        for n, name in enumerate(_BITMAP_COLUMNS)
    )
    return members.join(
        bitmap_words.groupBy("node").agg(F.sum("size").alias("size"), *bitmap), "node"
    )


def _unresolved_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Return same-bucket pairs that are in different components and pass the bitmap filter.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference
    (Sandes et al., 2020). Coalescing nulls first keeps the generated comparison code small.
    """
    members = members.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in _BITMAP_COLUMNS}
    )
    hamming_terms = (f"bit_count(x.{name} ^ y.{name})" for name in _BITMAP_COLUMNS)
    max_distance = f"(x.size + y.size) * {100 - min_percent} div {100 + min_percent}"
    # Pairs with both lines outside the largest component appear in both orders; keep only one.
    cross_component = "x.root != y.root AND (x.root = x.largest OR x.node < y.node)"
    is_candidate = f"x.band = y.band AND {cross_component} AND {' + '.join(hamming_terms)} <= {max_distance}"
    # Emit each pair only once, even if its lines share multiple buckets.
    is_min_shared_band = "x.band = array_min(array_intersect(x.bands, y.bands))"
    outside_largest = members.where("root != largest").alias("y")
    pairs = members.alias("x").join(
        outside_largest, F.expr(f"{is_candidate} AND {is_min_shared_band}")
    )
    return pairs.selectExpr(
        "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _duplicate_line_positions(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the positions of all lines except the first in each component."""
    members = _with_roots(candidates.select("node", "place"), roots)
    first_positions = members.groupBy("root").agg(F.min("place").alias("place"))
    return members.join(first_positions, "place", "left_anti").select("place.*")


def _retained_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``(key, kept)``, where ``kept`` lists the line numbers to retain in each document."""
    positions = lines.select(*_POSITION_COLUMNS).unionByName(
        duplicates.withColumnRenamed("line_no", "lost"), allowMissingColumns=True
    )
    retained = F.array_except(F.collect_list("line_no"), F.collect_list("lost")).alias(
        "kept"
    )
    by_document = positions.groupBy("id", "hash").agg(retained)
    return by_document.select(F.struct("id", "hash").alias("key"), "kept")


def _rewrite_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    # Temporarily store the retained line numbers in n_lines, which the result overwrites anyway.
    joined = with_joined_columns(
        docs,
        row_key(),
        retained_lines,
        lambda row: {"n_lines": F.coalesce(row["kept"], F.array())},
    )

    def rewrite(lines: Column) -> Column:
        other_idx = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "n_lines"
        )
        blank_idx_expr = F.filter(other_idx, lambda i: ~_has_content(lines[i]))
        return let(
            blank_idx_expr,
            lambda blank_idx: _join_lines(lines, F.col("n_lines"), blank_idx),
        )

    return with_struct_fields(joined, let(F.split("text", "\n"), rewrite))


def _join_lines(lines: Column, retained_idx: Column, blank_idx: Column) -> Column:
    output_lines = F.transform(
        F.sort_array(F.concat(retained_idx, blank_idx)), lambda i: lines[i]
    )
    n_lines = F.coalesce(F.array_size(lines) - F.size(blank_idx), F.lit(0)).cast("long")
    return F.struct(
        F.array_join(output_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(retained_idx)).alias("n_removed_lines"),
    )
