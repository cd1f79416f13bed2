"""Character shingling and MinHash LSH banding for lines, using only built-in Spark functions."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import let

_SHINGLES_PER_ROW = 32
# Few lines need the fallback without a threshold, so favour a small plan that compiles quickly.
_SHINGLES_PER_ROW_WITHOUT_THRESHOLD = 8
_MAX_SHIFT_BITS = 40
# Expected count. Without repeated shingles, a minimum misses the threshold with probability e^-12.
_SHINGLES_BELOW_THRESHOLD = 12
_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class MinHash:
    """MinHash over ``width``-character shingles, with signatures of ``bands`` * ``rows`` values.

    Two lines with Jaccard similarity s share a band with probability 1 - (1 - s^rows)^bands. The
    defaults give 0.995 at 0.8 and 0.99998 at 0.9. A line shorter than ``width`` is one shingle.
    Characters are UTF-16 code units, which can be sliced in constant time.
    """

    width: int = 8
    bands: int = 10
    rows: int = 4

    @property
    def band_columns(self) -> list[str]:
        """Names of the columns added by `with_bands`."""
        return [f"band_{i}" for i in range(self.bands)]

    def shingles(self, line: Column) -> Column:
        """Return the 64-bit hash of the shingle at each position of ``line``."""

        def hash_shingles(code_units: Column) -> Column:
            starts = F.sequence(F.lit(1), self._last_start(code_units), F.lit(2))
            return F.transform(starts, lambda start: self._hash_at(code_units, start))

        return let(_encode_utf16(line), hash_shingles)

    def with_bands(self, lines: DataFrame) -> DataFrame:
        """Replace the ``line`` column with `band_columns`, which hold LSH bucket keys.

        The remaining columns must form a unique key. No shuffle is needed if ``lines`` is
        partitioned by a subset of them. Spark generates code for explodes and aggregates but
        interprets lambdas, so shingles are exploded into rows, several per row to amortise the
        group lookup.
        """
        return self._bands_below(
            lines, F.lit(_MAX_HASH), _SHINGLES_PER_ROW_WITHOUT_THRESHOLD
        )

    def with_most_bands(self, lines: DataFrame) -> DataFrame:
        """Compute bands faster, returning nulls for the few lines that need `with_bands`.

        Updating the running minimum is the main cost, so the search starts from a threshold, based
        on line length, that few hashes fall below. If none does, which is likely only for
        repetitive lines, all bands are null. Non-null bands are exact.
        """
        half_range = f"{_MAX_HASH} div (last div {2 * _SHINGLES_BELOW_THRESHOLD})"
        scaled_threshold = F.expr(f"{half_range} - {_MAX_HASH} + {half_range}")
        is_long = F.col("last") >= 2 * _SHINGLES_BELOW_THRESHOLD
        threshold = F.coalesce(F.when(is_long, scaled_threshold), F.lit(_MAX_HASH))
        return self._bands_below(lines, threshold, _SHINGLES_PER_ROW)

    def _bands_below(
        self, lines: DataFrame, threshold: Column, shingles_per_row: int
    ) -> DataFrame:
        key_cols = lines.drop("line").columns
        encoded = lines.select(*key_cols, _encode_utf16(F.col("line")).alias("units"))
        code_units = F.col("units")
        chunk_start = F.col("first")
        last_start = F.col("last")
        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(2 * shingles_per_row))
        chunks = (
            encoded.withColumn("last", self._last_start(code_units))
            .withColumn("ceiling", threshold)
            .withColumn("first", F.explode(chunk_starts))
            .withColumn(
                "piece",
                F.substring(
                    code_units, chunk_start, 2 * (shingles_per_row + self.width)
                ),
            )
            .withColumn("room", last_start - chunk_start + 1)
        )
        # Spark evaluates these once for all aggregates. As columns they would be inlined into each.
        hash_exprs = [
            f"xxhash64(substring(piece, least({2 * offset + 1}, room), {2 * self.width}))"
            for offset in range(shingles_per_row)
        ]
        min_hashes = {
            f"min_{seed}": _min_permuted_hash(hash_exprs, seed)
            for seed in range(self.bands * self.rows)
        }
        signatures = chunks.groupBy(*key_cols, "ceiling").agg(
            *(min_hash.alias(name) for name, min_hash in min_hashes.items())
        )
        is_exact = F.expr(
            f"ceiling = {_MAX_HASH} OR ceiling NOT IN ({', '.join(min_hashes)})"
        )
        bands = [
            F.when(is_exact, F.xxhash64(F.lit(b), *list(min_hashes)[b :: self.bands]))
            for b in range(self.bands)
        ]
        return signatures.select(*key_cols, *bands).toDF(*key_cols, *self.band_columns)

    def _last_start(self, code_units: Column) -> Column:
        return F.greatest(F.length(code_units) - (2 * self.width - 1), F.lit(1))

    def _hash_at(self, code_units: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(code_units, start, 2 * self.width))


def _encode_utf16(line: Column) -> Column:
    # A non-nullable result avoids a null check per shingle and minimum in the generated code.
    return F.coalesce(F.encode(line, "UTF-16LE"), F.lit(b""))


def _min_permuted_hash(hash_exprs: list[str], seed: int) -> Column:
    """Return the minimum hash after a seeded shift and XOR, capped by the ``ceiling`` column."""
    shift = seed % _MAX_SHIFT_BITS
    mask = random.Random(seed).getrandbits(64) - (1 << 63)
    permuted = ", ".join(f"shiftleft({expr}, {shift}) ^ {mask}L" for expr in hash_exprs)
    return F.expr(f"min(least(ceiling, {permuted}))")
