"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when
from wiresift.llm.rows import valid_text
from wiresift.relational import checkpoint

MAX_LABELS = 256
_HASH_RANGE = 1 << 53


def sample_labelled_docs(
    labelled: DataFrame, size: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``size`` rows of ``(doc_id, text, label)`` by hashing the id.

    Returns ``(label, rank, text)``, unique on label and rank. Rows with a null id or label are
    dropped, and ids are deduplicated within each label. With ``balanced``, the sample is stratified
    with an equal quota of at least one row per label, and more than `MAX_LABELS` labels raise
    ``ValueError``.
    """
    candidates = labelled.dropna(subset=["doc_id", "label"]).select(
        (F.col("label") if balanced else F.lit("")).alias("stratum"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE).alias("draw"),
        "label",
        valid_text().alias("text"),
    )
    strata = candidates.groupBy("stratum").count().take(MAX_LABELS + 1)
    if len(strata) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} different labels")
    quota = max(size // max(len(strata), 1), 1)
    # Downsample to just over the quota at scan time so the window stays small for any corpus size.
    fractions = [
        (F.col("stratum") == name, (1.25 * quota + 50) / count)
        for name, count in strata
    ]
    downsampled = candidates.where(F.col("draw") < case_when(fractions, 0.0))
    deduplicated = downsampled.groupBy("stratum", "draw", "label").agg(
        F.min("text").alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw", "label"))
    sample = deduplicated.select("label", rank.alias("rank"), "text").where(
        F.col("rank") <= quota
    )
    return checkpoint(sample)
