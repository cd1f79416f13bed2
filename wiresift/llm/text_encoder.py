"""Batch encoding of text to token ids with the ``tokenizers`` library. Runs on the executors."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wiresift.llm import arrays
from wiresift.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from wiresift.llm.words import Words

_TEXTS_PER_CALL = 1024
_WORD_SUFFIXES = ("", ".", ",")
_PLAIN_WORD = re.compile("([A-Za-z]+)([.,]?)")


class TextEncoder:
    """Encodes whole texts or, with ``word_by_word``, encodes and caches individual words."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pa.scalar(
            np.array(end_id, TOKEN_ID_DTYPE).tobytes(), pa.large_binary()
        )
        self._tokenize = self._tokenizer.model.tokenize
        self._ending_ids = dict(zip(_WORD_SUFFIXES, self._ids(_WORD_SUFFIXES)))
        encode_fn = (
            self._encode_words if self._takes_plain_words_apart() else self._encode_each
        )
        self._cache = PieceCache(encode_fn) if word_by_word else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value per text, containing its token ids followed by ``end_id``."""
        if self._cache:
            words = Words(texts)
            encoded = self._cache.encode(words.strings(), words.offsets)
        else:
            encoded = self._encode_each(texts)
        return pc.binary_join_element_wise(
            encoded, self._end, pa.scalar(b"", pa.large_binary())
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return _cells(self._ids(_to_string_list(texts)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping preprocessing for plain words because it triples the runtime."""
        strings = _to_string_list(words)
        matches = list(map(_PLAIN_WORD.fullmatch, strings))
        fallback_ids = self._ids(
            word for word, match in zip(strings, matches) if not match
        )
        return _cells(
            self._plain_ids(*match.groups()) if match else next(fallback_ids)
            for match in matches
        )

    def _plain_ids(self, letters: str, suffix: str) -> list[int]:
        return [
            token.id for token in self._tokenize(letters.lower())
        ] + self._ending_ids[suffix]

    def _takes_plain_words_apart(self) -> bool:
        """Check whether preprocessing only lowercases a plain word and splits off its punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = list(
            product([*string.ascii_letters, string.ascii_letters], _WORD_SUFFIXES)
        )
        ids_match = list(starmap(self._plain_ids, probes)) == list(
            self._ids(map("".join, probes))
        )
        return ids_match and not any(
            _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
        )

    def _ids(self, texts: Iterable[str]) -> Iterator[list[int]]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _to_string_list(values: pa.Array) -> list[str]:
    return np.asarray(values.cast(pa.large_string())).tolist()


def _cells(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for token_ids in id_lists:
        ids += token_ids
        offsets.append(len(ids))
    return arrays.to_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))
