"""Helpers for processing batches of texts as flat NumPy arrays inside Spark tasks.

Each flat array is paired with an offsets array, ``bounds``: text ``i`` is the slice ``bounds[i]:bounds[i + 1]``.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks whose total size, excluding each chunk's first item, is at most ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if start < end
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = 2**20,
    max_rows: int = 10_000,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries so that task memory usage doesn't depend on Spark's batch size."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), max_bytes // max_rows
        )
        yield from (batch[rows] for rows in chunk_by_size(sizes, max_bytes))


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values in a non-empty array."""
    return np.concatenate(
        [
            [0],
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1,
            [len(sorted_values)],
        ]
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, and its bounds. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class TextNormalizer:
    """Lowercases text, keeps letters and optionally digits, and collapses each run of other characters to one space."""

    def __init__(self, digits: bool) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        is_word_char = np.strings.isalnum if digits else np.strings.isalpha
        self._plain = np.where(
            is_word_char(code_points.view("<U1")), code_points, SPACE
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their bounds. Each text starts and ends with a space; empty text is one space."""
        padded = [f" {text} ".lower() for text in texts.to_pylist()]
        starts = lengths_to_bounds([len(text) for text in padded])[:-1]
        code_points = self._plain.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[starts] = True
        return code_points[keep_mask], lengths_to_bounds(
            np.add.reduceat(keep_mask, starts)
        )
