r"""Regex-free pre-tokenization: split texts into the pieces that BPE merges are applied within.

The pieces are the matches of the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to an input symbol, and each symbol to a transition function of a small finite
automaton. Function composition is associative, so a parallel prefix scan computes the state at
every position in a batch with a logarithmic number of array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiresift.llm import arrays
from wiresift.llm.words import code_points

# Input symbols. LAST marks the final character of a whitespace run followed by non-whitespace.
# QUOTE marks an apostrophe followed by a one- or two-letter contraction suffix.
_LETTER, _NUMBER, _OTHER, _WHITE, _LAST_SPACE, _LAST_WHITE, _QUOTE_ONE, _QUOTE_TWO = (
    range(8)
)
# Each state shares its id with the symbol that leads to it at the start of a new piece.
_CLOSED, _N_STATES = _LAST_WHITE, 8
# Offset added to the first symbol of each text.
_TEXT_START = 8

# Transitions that continue a piece, keyed by (state, symbol). All others start a new piece.
_CONTINUE = {
    **{(kind, kind): kind for kind in (_LETTER, _NUMBER, _WHITE)},
    **{(_LAST_SPACE, kind): kind for kind in (_LETTER, _NUMBER)},
    **{
        (state, symbol): _OTHER
        for state in (_OTHER, _LAST_SPACE)
        for symbol in (_OTHER, _QUOTE_ONE, _QUOTE_TWO)
    },
    (_QUOTE_TWO, _LETTER): _QUOTE_ONE,
    (_QUOTE_ONE, _LETTER): _CLOSED,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pretokenizer:
    """Splits texts using precomputed character class and state transition tables."""

    def __init__(self) -> None:
        self._classes = _code_point_classes()
        states = range(_N_STATES)
        symbols = range(2 * _TEXT_START)
        transitions = [
            tuple(
                _CONTINUE.get((state, symbol), symbol % _TEXT_START) for state in states
            )
            for symbol in symbols
        ]
        functions, self._composed = _close_under_composition(transitions)
        self._function_of = np.array(
            [functions.index(t) for t in transitions], np.uint16
        )
        self._final_state = np.array(
            [function[_CLOSED] for function in functions], np.uint8
        )
        self._begins = np.array(
            [(s, symbol) not in _CONTINUE for symbol in symbols for s in states]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts, returning the binary pieces and each text's offset into them."""
        data, text_offsets = arrays.from_binary(texts)
        symbols = self._symbols(*code_points(texts))
        states = self._final_state.take(self._scan(self._function_of.take(symbols)))
        is_piece_start = (data & 0xC0) != 0x80
        is_piece_start[is_piece_start] = self._begins.take(
            symbols * _N_STATES + np.roll(states, 1)
        )
        piece_offsets = np.append(np.flatnonzero(is_piece_start), len(data))
        return arrays.to_binary(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _symbols(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each code point to a symbol using its class and lookahead within the same text."""
        symbols = self._classes.take(chars)
        is_text_start = np.zeros(len(chars) + 2, bool)
        is_text_start[offsets] = True

        is_space = symbols == _WHITE
        run_ends = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(chars)]
        )
        symbols[run_ends] = np.where(
            chars[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(chars == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[chars[matches + lookahead] == ord(letter)]
            symbols[matches] = _QUOTE_ONE if len(suffix) == 1 else _QUOTE_TWO

        symbols[is_text_start[:-2]] += _TEXT_START
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of ``functions`` under composition, with O(n) work."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        evens = functions[2::2]
        prefixes[1::2] = odd_prefixes = self._scan(
            self._compose(functions[:-1:2], functions[1::2])
        )
        prefixes[2::2] = self._compose(odd_prefixes[: len(evens)], evens)
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _close_under_composition(
    transitions: list[tuple],
) -> tuple[list[tuple], np.ndarray]:
    """Return the closure of ``transitions`` under composition, and its composition table."""

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    closure = set(transitions)
    while (
        new := {compose(function, t) for function in closure for t in transitions}
        - closure
    ):
        closure |= new
    function_ids = {function: index for index, function in enumerate(sorted(closure))}
    table = [[function_ids[compose(f, g)] for g in function_ids] for f in function_ids]
    return list(function_ids), np.array(table, np.uint16)


def _code_point_classes() -> np.ndarray:
    scalar_values = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(scalar_values.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    characters = arrays.to_binary(data, offsets).cast(pa.large_string())
    classes = np.full(0x110000, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[scalar_values[np.asarray(predicate(characters))]] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes
