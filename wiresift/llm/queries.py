"""Queries that run each corpus operator on a data directory, hashing long outputs for comparison."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.llm import byte_bpe, language_id, quality_classifier, quality_rules
from wiresift.llm.decontamination import find_contamination
from wiresift.llm.jaccard_join import jaccard_join
from wiresift.llm.line_dedup import dedupe_lines
from wiresift.llm.pii import find_pii
from wiresift.llm.token_files import read_token_files, write_token_files
from wiresift.llm.url_filter import filter_urls
from wiresift.relational import checkpoint
from wiresift.storage import unique_folder_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the URI of a file in ``TOKENIZER_DIR``, which is local unless it has a URI scheme."""
    folder = os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir)
    return dedupe_lines(docs).select("doc_id", "text", "n_lines", "n_removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the ids and score every document."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", _is_held_out(1, of=3)
    )
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    training = docs.where("not held_out").join(labels.toDF("doc_id", "label"), "doc_id")
    scored = quality_classifier.classify(docs, quality_classifier.fit(training))
    return scored.select("doc_id", "held_out", "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its group's thresholds."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    metrics = checkpoint(quality_rules.compute_quality_metrics(docs).drop("text"))
    results = quality_rules.apply_thresholds(
        metrics, quality_rules.fit_thresholds(metrics)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenized = byte_bpe.round_trip(
        read_corpus_table(spark, data_dir), tokenizer_file(BYTE_RANKS_FILE)
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on ``lang`` for three quarters of the ids."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(2, of=4)
    )
    model = language_id.fit(
        docs.where("not held_out").withColumnRenamed("lang", "label")
    )
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES` and the models they train."""
    classified = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a hash of its base spans."""
    pii_results = find_pii(read_corpus_table(spark, data_dir))
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return pii_results.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a hash of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    item_ids = F.sort_array(F.array_distinct("passages.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("passages.longest"), F.lit(0)).alias("longest_match"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    components = jaccard_join(read_corpus_table(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir)
    folder = unique_folder_path(spark, "tokens")
    write_token_files(
        docs, folder, tokenizer_file(WORD_TOKENIZER_FILE), end_id=1, word_by_word=True
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _is_held_out(fold: int, of: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")
