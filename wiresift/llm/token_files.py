"""Read and write a corpus as one ordered stream of token ids in compressed shards.

The output folder contains ``shards/`` and a Parquet ``manifest/`` that lists them in order. Each
task attempt writes uniquely named shards, and only committed attempts appear in the manifest, so
orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import (
    WorkerCache,
    arrow_schema,
    bounded_slices,
    byte_lengths,
    record_batch,
)
from wiresift.llm.rows import valid_text
from wiresift.llm.text_encoder import TextEncoder
from wiresift.llm.token_shard import ShardReader, ShardWriter
from wiresift.session import parallelism
from wiresift.storage import arrow_location, make_folder, read_text

_MANIFEST_SCHEMA = "part int, number int, shard string, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_TOKENS_PER_READ = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
    percentile: float = 0.9,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize ``docs`` with a ``tokenizers`` file and write the tokens in ascending ``doc_id`` order.

    Each document ends with ``end_id``; null or empty text produces only that token. Null ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. A shard is
    closed once it reaches ``shard_tokens`` tokens. Fails if ``folder`` has already been written.

    ``word_by_word`` tokenizes each distinct word once, which is several times faster. Enable it only
    if the tokenizer splits on whitespace and discards it; otherwise the token ids will differ.
    """
    spark = docs.sparkSession
    tokenizer_json = read_text(spark, tokenizer_path)
    encoder = WorkerCache(
        spark, lambda: TextEncoder(tokenizer_json, end_id, word_by_word)
    )
    make_folder(spark, f"{folder}/shards")
    file_system, root = arrow_location(spark, f"{folder}/shards")
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = (
            b[rows] for b in batches for rows in bounded_slices(byte_lengths(b["text"]))
        )
        for shard_idx, first_slice in enumerate(slices):
            file_name = f"{partition_id:06}-{shard_idx:04}-{uuid.uuid4().hex}.pfor"
            with file_system.open_output_stream(f"{root}/{file_name}") as sink:
                writer = ShardWriter(sink, percentile)
                for rows in chain([first_slice], slices):
                    writer.add(rows["doc_id"], encoder.get().encode(rows["text"]))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                [[partition_id], [shard_idx], [file_name], [writer.n_tokens]],
                schema=schema,
            )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("hash"),
        valid_text().alias("text"),
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "hash").sortWithinPartitions(
        "doc_id", "hash"
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for each document in ``folder``.

    ``start`` is the document's global token offset. ``token_ids`` is a binary column of
    little-endian unsigned 32-bit integers, including the end token.
    """
    file_system, root = arrow_location(spark, f"{folder}/shards")
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['shard']}") as source:
                for documents in _read_shard(ShardReader(source), entry["start"]):
                    yield record_batch(documents, schema)

    # An unpartitioned window is safe here: the manifest has one row per shard, not per document.
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col(
        "n_tokens"
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.select("shard", start_offset.alias("start"))
    return shards.repartition(parallelism(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _read_shard(reader: ShardReader, start_offset: int) -> Iterator[dict]:
    for rows in bounded_slices(np.diff(reader.offsets), _TOKENS_PER_READ):
        offsets = reader.offsets[rows.start : rows.stop + 1]
        yield {
            "doc_id": reader.doc_ids[rows],
            "start": start_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": arrays.to_binary(
                reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            ),
        }
