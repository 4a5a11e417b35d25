"""Words of a text: one definition for Spark expressions and for NumPy tasks.

A word is a run of ASCII letters, digits and characters beyond ASCII; the letters A-Z
count as a-z. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """The words of ``text`` as an array column, empty for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def text_slices(column: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, bytes, text bounds); text i of a run is bytes[bounds[i]:bounds[i + 1]].
    A longer text comes alone and whole. Null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a run of texts.

    Returns the lower-cased bytes with a zero at each end, the words' first positions
    in them, their ends, and their 64-bit hashes, in text order. ``bounds`` are those
    of ``text_slices``; no word crosses a text's end.
    """
    code = np.arange(256, dtype=np.uint8)
    code[65:91] += 32
    inside = (code >= 128) | ((code >= 97) & (code <= 122)) | ((code >= 48) & (code <= 57))
    # Each text moves up by its number, which leaves a zero byte between neighbours.
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lowered = np.zeros(len(data) + len(bounds), np.uint8)
    lowered[np.arange(len(data)) + text_of + 1] = np.where(inside, code, 0)[data]
    edges = np.flatnonzero(np.diff(lowered != 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return lowered, starts, ends, np.empty(0, np.uint64)
    # A polynomial in the byte's place within its word, summed with wrap-around.
    lengths = ends - starts
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.full(int(lengths.max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    letters = lowered[lowered != 0].astype(np.uint64) * powers[places]
    return lowered, starts, ends, mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))


def words_per_text(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each text's words begin and end in the arrays of ``hash_words``."""
    return np.searchsorted(starts, bounds + np.arange(len(bounds)) + 1)
