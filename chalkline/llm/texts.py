"""Utilities for processing batches of texts as flat NumPy arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. Limits the size of temporary arrays.
BLOCK_BYTES = 4 << 20

OTHER, LETTER, NUMBER, SPACE = range(4)

_SURROGATES = slice(0xD800, 0xE000)
# Arrow treats these four control characters as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their `len(texts) + 1` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` into the values between consecutive byte offsets; the inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes; several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def batch_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `batch_size` items that cover `length` items."""
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray((max(data.size - 7, 0),), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of its character: LETTER, NUMBER, SPACE or OTHER."""
    table = _build_character_classes()
    ascii_classes = table[:128].tobytes() + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[(widths == width) & (lead_offsets + width <= len(data))]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        classes[starts[:, None] + np.arange(width)] = table.take(
            code_points, mode="clip"
        )[:, None]
    return classes


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, based on Unicode category."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = split_at_offsets(data, bounds).view(pa.large_string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    table[_INFORMATION_SEPARATORS] = OTHER
    return table
