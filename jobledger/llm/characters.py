"""Unicode character classification for arrays of UTF-8 bytes."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobledger.llm.arrays import Ragged, to_binary

LETTER, NUMBER, OTHER, SPACE = range(4)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def _build_class_table() -> np.ndarray:
    """Map each code point to its class using Arrow, whose Unicode data is newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(is_char_start(data)), len(data))
    characters = to_binary(Ragged(data, offsets)).cast(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[_WHITESPACE_CODE_POINTS] = SPACE
    return table


_CHAR_CLASSES = _build_class_table()


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    classes = np.empty(len(data) + 3, np.uint8)
    classes[: len(data)] = _CHAR_CLASSES.take(data)
    lead_indices = np.flatnonzero(data >= 0xC0)
    lengths = (
        2 + (data[lead_indices] >= 0xE0).astype(np.uint8) + (data[lead_indices] >= 0xF0)
    )
    for length in (2, 3, 4):
        starts = lead_indices[lengths == length]
        code_points = data[starts].astype(np.int32) & (0x7F >> length)
        for offset in range(1, length):
            code_points = (
                code_points << 6 | data.take(starts + offset, mode="clip") & 0x3F
            )
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        for offset in range(length):
            classes[starts + offset] = char_classes
    return classes[: len(data)]
