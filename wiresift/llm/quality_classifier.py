"""Document quality classification using k-nearest neighbours and latent semantic analysis (LSA).

Features are hashed words, word shapes, phrase repetition and document length. The latent space
comes from a truncated SVD of the labelled sample's TF-IDF matrix. The neighbour search is exact:
each document is compared with every labelled vector, one block of documents at a time.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import WorkerCache, map_batches_to_struct
from wiresift.llm.rows import with_struct_fields
from wiresift.llm.sampling import sample_labelled_docs
from wiresift.llm.words import Words

_WORD_TERMS = 768
_SHAPE_TERMS = 256
_LENGTH_TERMS = 8
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + 2
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the LSA projection and the labelled unit vectors in latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        embeddings = _normalize_rows(term_matrix(texts) @ self.projection)
        blocks = np.split(embeddings, range(_BLOCK_ROWS, len(embeddings), _BLOCK_ROWS))
        return np.concatenate([self._vote(block, neighbours) for block in blocks])

    def _vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        similarities = embeddings @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], 0
        )
        query_ids, neighbour_ids = np.nonzero(similarities >= min_similarity)
        weights = similarities[query_ids, neighbour_ids]
        total_weight = np.bincount(query_ids, weights, len(embeddings))
        positive_weight = np.bincount(
            query_ids, weights * self.labels[neighbour_ids], len(embeddings)
        )
        base_rate = np.full(len(embeddings), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=base_rate, where=total_weight > 0
        )


def fit(
    labelled_docs: DataFrame, sample_size: int = 8192, n_components: int = 64
) -> NeighbourModel:
    """Fit on at most ``sample_size`` rows of ``(doc_id, text, label)``; label 1 is high quality.

    Rows without an id or label are ignored. ``sample_size`` and ``n_components`` bound model size.
    """
    terms = map_batches_to_struct(_pack_terms, F.col("text"), "terms binary")["terms"]
    sample = sample_labelled_docs(labelled_docs, sample_size).select(
        "rank", "label", terms.alias("terms")
    )
    table = sample.toArrow().sort_by("rank")
    matrix = arrays.from_binary(table["terms"].combine_chunks(), np.float32)[0]
    matrix = matrix.reshape(-1, _N_TERMS)
    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    tfidf = _normalize_rows(matrix * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, ::-1][:, : min(n_components, len(matrix))]
    projection = (idf[:, None] * components).astype(np.float32)
    labels = table["label"].to_numpy() == 1
    return NeighbourModel(projection, _normalize_rows(matrix @ projection), labels)


def classify(docs: DataFrame, model: NeighbourModel, neighbours: int = 9) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the full text, and null is treated as empty. Vectors tied with the
    k-th neighbour also vote. A text with no similar labelled vector falls back to the positive
    label rate, and a model without labels returns 0.5.
    """
    model_cache = WorkerCache(docs.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = model_cache.get().scores(texts, neighbours)
        return {"score": scores, "predicted": scores >= 0.5}

    return with_struct_fields(
        docs,
        map_batches_to_struct(
            score_batch, F.col("text"), "score double, predicted int"
        ),
    )


def term_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row per text of square-rooted relative term frequencies and length features."""
    words = Words(texts)
    hashes = words.hashes()
    text_indices = arrays.row_indices(words.counts)

    def compute_frequencies(terms: np.ndarray, n_terms: int) -> np.ndarray:
        flat_indices = text_indices * n_terms + (terms % n_terms).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
            -1, n_terms
        )
        return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])

    log_lengths = np.minimum(np.log2(1 + words.counts), _LENGTH_TERMS - 1)
    feature_groups = [
        0.5 * compute_frequencies(hashes, _WORD_TERMS),
        compute_frequencies(_hash_word_shapes(words), _SHAPE_TERMS),
        compute_frequencies(words.in_repeated_window(hashes, 4), 2),
        0.5 * np.maximum(1 - abs(log_lengths[:, None] - np.arange(_LENGTH_TERMS)), 0),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's length bucket and the classes of its first and last characters."""
    classes = np.arange(256)
    classes[128:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    first = words.data[words.starts]
    last = words.data[words.starts + words.lengths - 1]
    return arrays.mix(
        classes[first] << 16 | classes[last] << 8 | np.minimum(words.lengths // 5, 4)
    )


def _pack_terms(texts: pa.Array) -> dict[str, pa.Array]:
    offsets = np.arange(len(texts) + 1) * _N_TERMS
    return {"terms": arrays.to_binary(term_matrix(texts).ravel(), offsets)}


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-4)
