"""Prepare training data by filtering, deduplicating, decontaminating and tokenizing documents.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is written as Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.llm import byte_bpe
from wiresift.llm.decontamination import remove_contaminated
from wiresift.llm.jaccard_join import remove_near_duplicates
from wiresift.llm.line_dedup import dedupe_lines
from wiresift.llm.quality_rules import remove_low_quality
from wiresift.llm.queries import BYTE_RANKS_FILE, read_corpus_table, tokenizer_file
from wiresift.llm.rows import filter_preserving_columns
from wiresift.storage import unique_folder_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents by language- and source-specific quality rules; null and empty texts fail."""
    return remove_low_quality(docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents whose lines were all removed, and recompute ``n_chars``."""
    keep_condition = "n_removed_lines = 0 or n_removed_lines < n_lines"
    deduped_df = filter_preserving_columns(
        docs, lambda df: dedupe_lines(df).where(keep_condition)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster, plus all documents with no words."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; null and empty texts are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with tokens and flag lossless round trips, treating null text as empty."""
    encoded_df = byte_bpe.round_trip(docs, tokenizer_file(BYTE_RANKS_FILE))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``data_dir``, writing each output to shared storage."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = unique_folder_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
