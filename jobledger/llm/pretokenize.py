r"""Pre-tokenize texts for byte-level BPE, using vectorized array operations instead of a regex.

The resulting pieces are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a symbol: its character class, refined by two code points of lookahead.
Each symbol defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan yields the state before every code point in a logarithmic
number of array operations. The state and symbol together determine whether a piece starts there.
"""

import numpy as np

from jobledger.llm.arrays import Ragged
from jobledger.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    classify_bytes,
    is_char_start,
)

# Symbols beyond the four character classes. The last whitespace before a word is LEAD if it is a
# plain space, which becomes part of that word, and LONE otherwise. An apostrophe is QUOTE_ONE or
# QUOTE_TWO if a contraction suffix of that length follows.
LEAD, LONE, QUOTE_ONE, QUOTE_TWO = range(4, 8)
_NUM_SYMBOLS = 8

# Automaton states. Each character class also serves as the state inside a run of that class.
AFTER_LEAD, BETWEEN, OWES_ONE, OWES_TWO = range(4, 8)
_NUM_STATES = 8

# Contraction suffixes that may follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the automaton's next state and whether the symbol starts a piece."""
    if state in (OWES_ONE, OWES_TWO) and symbol == LETTER:
        return (BETWEEN if state == OWES_ONE else OWES_ONE), False
    if symbol in (QUOTE_ONE, QUOTE_TWO):
        if state in (OTHER, AFTER_LEAD):
            return OTHER, False
        return (OWES_ONE if symbol == QUOTE_ONE else OWES_TWO), True
    if symbol in (LEAD, LONE):
        return (AFTER_LEAD if symbol == LEAD else BETWEEN), True
    has_leading_space = state == AFTER_LEAD and symbol in (LETTER, NUMBER, OTHER)
    return symbol, state != symbol and not has_leading_space


def _build_composition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate all composed transition functions and return the composition and boundary tables.

    Function s is the transition for symbol s, and function `_NUM_SYMBOLS` + s is the same symbol at
    the start of a text, where the state is reset. Both tables are indexed by `first + 256 * second`.
    """
    functions = [
        tuple(_transition(state, s)[0] for state in range(_NUM_STATES))
        for s in range(_NUM_SYMBOLS)
    ]
    functions += [
        (_transition(BETWEEN, s)[0],) * _NUM_STATES for s in range(_NUM_SYMBOLS)
    ]
    for first in functions:
        compositions = (
            tuple(second[state] for state in first)
            for second in functions[: 2 * _NUM_SYMBOLS]
        )
        functions += sorted(set(compositions) - set(functions))
    composed = np.zeros((256, 256), np.uint8)
    is_boundary = np.ones((256, 256), bool)
    for i, first in enumerate(functions):
        for j, second in enumerate(functions):
            composed[j, i] = functions.index(tuple(second[state] for state in first))
        is_boundary[:_NUM_SYMBOLS, i] = [
            _transition(first[BETWEEN], symbol)[1] for symbol in range(_NUM_SYMBOLS)
        ]
    return composed.reshape(-1), is_boundary.reshape(-1)


_COMPOSED, _CUTS = _build_composition_tables()


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return second.astype(np.uint16) << 8 | first


def _scan(functions: np.ndarray) -> np.ndarray:
    """Compose every prefix: recursively scan adjacent pairs, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _scan(_COMPOSED.take(_pairs(functions[:-1:2], functions[1::2])))
    prefixes[2::2] = _COMPOSED.take(_pairs(prefixes[1:-1:2], functions[2::2]))
    return prefixes


def _classes_to_symbols(
    classes: np.ndarray, first_bytes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Map each code point's class to a symbol, using lookahead within the same text."""
    lookahead = np.append(
        np.where(is_text_start, 0, first_bytes), np.zeros(2, np.uint8)
    )
    is_space = classes == SPACE
    is_last_space = np.append(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:], False)
    symbols = classes + is_last_space * np.uint8(LEAD - SPACE)
    symbols[is_last_space & (first_bytes != ord(" "))] = LONE
    apostrophes = np.flatnonzero(first_bytes == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = [
            lookahead[apostrophes + 1 + index] == byte
            for index, byte in enumerate(suffix)
        ]
        symbols[apostrophes[np.all(matches, axis=0)]] = (
            QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
        )
    symbols[is_text_start] += _NUM_SYMBOLS
    return symbols


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which pieces start in concatenated UTF-8 texts."""
    data = texts.values
    if not len(data):
        return np.empty(0, np.int64)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.bounds[texts.bounds < len(data)]] = True
    char_mask = is_char_start(data) | is_boundary
    symbols = _classes_to_symbols(
        classify_bytes(data)[char_mask], data[char_mask], is_boundary[char_mask]
    )
    is_boundary[char_mask] = np.append(
        True, _CUTS.take(_pairs(_scan(symbols)[:-1], symbols[1:]))
    )
    return np.flatnonzero(is_boundary)
