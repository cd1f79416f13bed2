"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams of length 1 to 4 shared by two lower-cased texts, normalised
so that identical texts score 1. It is approximated with the Nystrom method using a small set of
landmark texts, and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import WorkerCache, map_batches_to_struct
from wiresift.llm.rows import valid_text, with_struct_fields
from wiresift.llm.sampling import sample_labelled_docs
from wiresift.llm.words import code_points

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_NGRAM_HASH_BITS = 17
_N_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_BLOCK_ROWS = 32
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A linear model over hashed n-grams, with one weight column per language.

    Because the kernel is an inner product, the landmarks and their regression coefficients can be
    premultiplied into these weights, so scoring takes one matrix product instead of two.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the top-scoring language and its regression score for each text."""
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        scores = presence_product(*ngram_sets(texts), self.weights)
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
        predicted = np.array(self.languages)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predicted, UNDETERMINED),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0),
        }


def fit(
    labelled: DataFrame,
    sample_size: int = 8192,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on up to ``sample_size`` rows of ``(doc_id, text, label)``, balanced by language.

    Rows with no id, no label or no letters in the text are ignored. The model uses 512 KiB per
    language, and fitting broadcasts 128 KiB per landmark.
    """
    sample = sample_labelled_docs(labelled, sample_size, balanced=True)
    sample = sample.where(F.col("text").rlike(_LETTER))
    ngrams, offsets = _landmark_sets(sample, n_landmarks)
    sizes = np.diff(offsets)
    if not len(sizes):
        return LanguageModel([], np.zeros((_N_NGRAM_BUCKETS, 0), np.float32))
    landmarks = np.zeros((_N_NGRAM_BUCKETS, len(sizes)), bool)
    landmarks[ngrams, arrays.row_indices(sizes)] = True
    scale = sizes**-0.5

    labels, kernel = _sample_products(sample, landmarks)
    languages = sorted(set(labels))
    coefficients = _nystrom_ridge(
        kernel * scale,
        presence_product(ngrams, offsets, landmarks) * scale,
        labels[:, None] == np.array(languages),
        ridge,
    )
    landmark_weights = (scale[:, None] * coefficients).astype(np.float32)
    weights = np.vstack([block @ landmark_weights for block in np.split(landmarks, 32)])
    return LanguageModel(languages, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each document's full text.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first.
    """
    model_cache = WorkerCache(docs.sparkSession, lambda: model)
    prediction = map_batches_to_struct(
        lambda texts: model_cache.get().predict(texts),
        valid_text(),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction)


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array, plus per-text offsets."""
    codepoints, offsets = code_points(pc.utf8_lower(texts))
    text_tags = np.arange(len(offsets), dtype=np.uint32) << _NGRAM_HASH_BITS
    char_tags = np.repeat(text_tags[:-1], np.diff(offsets))
    hashes = np.ones(len(codepoints), np.uint32)
    key_arrays = []
    for lookahead in range(min(MAX_NGRAM_LENGTH, len(codepoints) + 1)):
        count = len(codepoints) - lookahead
        hashes = (hashes[:count] + codepoints[lookahead:]) * np.uint32(0x9E3779B1)
        keys = char_tags[:count] | hashes >> (32 - _NGRAM_HASH_BITS)
        key_arrays.append(
            _sorted_unique(keys[char_tags[:count] == char_tags[lookahead:]])
        )
    keys = _sorted_unique(np.concatenate(key_arrays))
    return keys & (_N_NGRAM_BUCKETS - 1), np.searchsorted(keys, text_tags)


def presence_product(
    ngrams: np.ndarray, offsets: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply L2-normalised binary vectors of `ngram_sets` by ``matrix`` (one row per n-gram)."""
    products = []
    column_index = np.zeros(_N_NGRAM_BUCKETS, np.int32)
    for start in range(0, len(offsets) - 1, _BLOCK_ROWS):
        bounds = offsets[start : start + _BLOCK_ROWS + 1]
        block = ngrams[bounds[0] : bounds[-1]]
        sizes = np.diff(bounds)
        active_buckets = np.flatnonzero(
            np.bincount(block, minlength=_N_NGRAM_BUCKETS) > 0
        )
        column_index[active_buckets] = np.arange(len(active_buckets))
        presence = np.zeros((len(sizes), len(active_buckets)), np.float32)
        presence[arrays.row_indices(sizes), column_index[block]] = 1
        products.append(
            presence @ matrix[active_buckets] / np.sqrt(np.maximum(sizes, 1))[:, None]
        )
    return np.vstack(products)


def _landmark_sets(
    sample: DataFrame, n_landmarks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select landmark texts round-robin across languages and return their `ngram_sets`."""
    ngrams = map_batches_to_struct(
        lambda texts: {"grams": arrays.to_binary(*ngram_sets(texts))},
        F.col("text"),
        "grams binary",
    )
    landmarks = (
        sample.orderBy("rank", "label").limit(n_landmarks).select(ngrams["grams"])
    )
    return arrays.from_binary(landmarks.toArrow().column(0).combine_chunks(), np.uint32)


def _sample_products(
    sample: DataFrame, landmarks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's labels and the `presence_product` of its texts with the landmarks."""
    landmark_cache = WorkerCache(sample.sparkSession, lambda: landmarks)

    def multiply(texts: pa.Array) -> dict[str, list]:
        return {
            "products": list(presence_product(*ngram_sets(texts), landmark_cache.get()))
        }

    products_df = with_struct_fields(
        sample, map_batches_to_struct(multiply, F.col("text"), "products array<double>")
    )
    table = products_df.select("label", "products").toArrow()
    products = pc.list_flatten(table["products"]).to_numpy().reshape(len(table), -1)
    return table["label"].to_numpy(), products


def _nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for landmark coefficients, dropping near-zero eigenvalues from duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    regularised_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[arrays.run_starts(keys)]
