r"""Vectorised, regex-free pre-tokenization for byte-level BPE.

The pre-tokens are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead.
Each class defines a transition function on the states of a small finite automaton. Function
composition is associative, so a prefix scan yields the state after every code point without a
sequential loop over the text.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from reelsift.llm.batches import get_data_bytes, get_offsets

# Character classes. LAST_* is whitespace directly before non-whitespace, and QUOTE_n is an
# apostrophe that starts an n-letter contraction.
OTHER, LETTER, NUMBER, BLANK, LAST_BLANK, LAST_SPACE, QUOTE_1, QUOTE_2 = range(8)
_N_CLASSES = 8
# Automaton states. States 0-3 mean being inside a run of the corresponding character class.
_FRESH, _AFTER_SPACE, _OWES_1, _OWES_2 = range(4, 8)
_N_MODES = 8

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added in Unicode 16, for Python versions that ship with Unicode 15.
_NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
    11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
    16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
_NEW_NUMBERS = """10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9
    1E5F1-1E5FA"""


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for character classes and transition functions, whose ids are below 256.

    Function ``k`` is the transition for class ``k``, and ``8 + k`` is its start-of-text variant.
    Two tables are indexed by ``256 * first + second``: ``composed`` holds the id of the composed
    function, and ``opens`` holds whether a code point with function ``second`` starts a pre-token
    after a prefix with function ``first``.
    """

    classes: np.ndarray
    composed: np.ndarray
    opens: np.ndarray

    def slice_starts(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offset of each pre-token in the concatenated texts."""
        data = get_data_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, get_offsets(texts))] = True
        function_ids = self._classify(code_points, is_boundary)
        function_ids[is_boundary[:-1]] += _N_CLASSES
        prefixes = np.roll(self._scan(function_ids), 1)
        return byte_offsets[
            np.flatnonzero(_look_up(self.opens, prefixes, function_ids))
        ]

    def _classify(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        classes = self.classes.take(code_points)
        is_last_blank = (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_boundary[1:-1]
        )
        classes[:-1] += is_last_blank
        classes[:-1] += is_last_blank & (code_points[:-1] == ord(" "))
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 + len(contraction) - 1
        return classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: recurse on composed pairs, then fill the even indices."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            _look_up(self.composed, function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = _look_up(self.composed, prefixes[1:-1:2], function_ids[2::2])
        return prefixes


@cache
def build_pretokenizer() -> Pretokenizer:
    """Precompute the character classes and all compositions of the transition functions."""
    transitions = [
        [_transition(state, char_class) for state in range(_N_MODES)]
        for char_class in range(_N_CLASSES)
    ]
    transitions += [[by_state[_FRESH]] * _N_MODES for by_state in transitions]
    functions = [tuple(state for state, _ in by_state) for by_state in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for prefix in functions:
        extended = dict.fromkeys(
            compose(prefix, last) for last in functions[: len(transitions)]
        )
        functions += [function for function in extended if function not in functions]
    function_ids = {function: index for index, function in enumerate(functions)}
    composed = np.zeros((256, 256), np.uint8)
    opens = np.zeros((256, 256), bool)
    for row, first in enumerate(functions):
        composed[row, : len(functions)] = [
            function_ids[compose(first, second)] for second in functions
        ]
        opens[row, : len(transitions)] = [
            by_state[first[_FRESH]][1] for by_state in transitions
        ]
    return Pretokenizer(_code_point_classes(), composed.ravel(), opens.ravel())


def _look_up(table: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return table.take(first.astype(np.uint16) << 8 | second)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new pre-token."""
    if char_class == LETTER and state in (_OWES_1, _OWES_2):
        return (_FRESH if state == _OWES_1 else _OWES_1), False
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (_FRESH if char_class == LAST_BLANK else _AFTER_SPACE), True
    if char_class in (QUOTE_1, QUOTE_2):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_OWES_1 if char_class == QUOTE_1 else _OWES_2), True
    return char_class, state not in (char_class, _AFTER_SPACE)


def _code_point_classes() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    class_by_category = np.full(128, OTHER, np.uint8)
    class_by_category[list(b"LNZ")] = LETTER, NUMBER, BLANK
    classes = class_by_category[np.frombuffer(categories[::2].encode(), np.uint8)]
    classes[list(b"\t\n\v\f\r\x85")] = BLANK
    for char_class, ranges in ((LETTER, _NEW_LETTERS), (NUMBER, _NEW_NUMBERS)):
        for bounds in (span.split("-") for span in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes
