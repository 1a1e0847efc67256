"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one piece exactly.
An Aho-Corasick automaton finds the pieces, and Myers' bit-parallel algorithm (1999) computes the edit distance around
each hit. Most hits are false positives, so a vectorized prefilter first checks a segment of a few pieces that fits in a
machine word: by the same argument, some segment of ``n`` pieces has fewer than ``n`` edits (Navarro and Baeza-Yates
1999). Neither step produces false negatives. The corpus is scanned in place, once per benchmark block.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulark.frames import extend_schema
from tabulark.llm.batches import (
    TextNormalizer,
    lengths_to_bounds,
    chunk_by_size,
    concat_ranges,
    split_batches,
)
from tabulark.llm.corpus import (
    document_key,
    sanitize_text,
    select_texts,
    exclude_documents,
)

ERROR_RATE = 0.1
MIN_CHARS = 20

_WORD_BITS = 64
_PIECES_PER_SEGMENT = 4
# The prefilter compares code points modulo this value, which can underestimate a distance but never overestimate it.
_SYMBOLS = 128
_HITS_PER_BATCH = 2**14
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
_MATCH_COLUMNS = ("item_id", "distance", "max_edits", "item_chars")
_MATCH_FIELDS = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)

Item = tuple[int | None, str]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that occur in documents within a maximum edit distance.

    Texts are normalized to lowercase letters and digits, with other character runs collapsed to one space. An item of
    ``n`` normalized characters allows ``floor(error_rate * n)`` insertions, deletions and substitutions. Items shorter
    than ``min_chars`` would match by chance, so they must match exactly and, in space-delimited scripts, on word
    boundaries. Items without a letter or digit never match. At most ``block_chars`` characters of the
    benchmark, plus one item, are buffered and broadcast at a time.

    Returns one row per matching document and item: ``doc_id``, ``item_id``, the minimum ``distance``, ``max_edits``,
    ``item_chars`` and the ``document`` key. Null ids are preserved. Duplicate document rows produce duplicate
    matches, whereas benchmark items are deduplicated.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "The error rate must be from 0 to below 1, and min_chars at least 1."
        )
    texts = select_texts(docs, document=document_key())
    schema = extend_schema(texts.select("document").schema, _MATCH_FIELDS)
    search = partial(_find_matches, error_rate=error_rate, min_chars=min_chars)
    blocks = map(
        docs.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark, block_chars),
    )
    matches = reduce(
        DataFrame.union,
        [texts.mapInArrow(partial(search, block=block), schema) for block in blocks],
    )
    return matches.select(
        col("document.id").alias("doc_id"), *_MATCH_COLUMNS, "document"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Drop the rows matched by :func:`benchmark_matches`, preserving all columns."""
    return exclude_documents(
        docs, benchmark_matches(docs, benchmark, error_rate, min_chars)
    )


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``."""
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    distances = _myers_distances(
        (masks[character] for character in text), len(pattern), 1 << (len(pattern) - 1)
    )
    return min(distances, default=len(pattern))


def _myers_distances(
    match_masks: Iterable, distance: int | np.ndarray, high_bit: int | np.ndarray
) -> Iterator:
    """Yield the edit distance of the best match ending at each character of a text.

    Each match mask marks the pattern positions equal to that character. ``distance`` starts as the pattern length,
    and ``high_bit`` is the bit of its last position. Supports arbitrary-precision integers and arrays of 64-bit words.
    """
    vert_pos = all_bits = high_bit | (high_bit - 1)
    vert_neg = high_bit ^ high_bit
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos & high_bit != 0) - (horiz_neg & high_bit != 0)
        yield distance
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Item]]:
    """Stream the distinct benchmark items in blocks. Always yields at least one block, which may be empty."""
    block, size = [], 0
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text")
    ).distinct()
    for item_id, text in items.toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _add_word_boundaries(item: str) -> str:
    """Pad each end of an item with a space if the character there belongs to a space-delimited script."""
    char_names = (unicodedata.name(character, "") for character in (item[0], item[-1]))
    prefix, suffix = (
        "" if name.startswith(_UNSPACED_SCRIPTS) else " " for name in char_names
    )
    return prefix + item + suffix


class _PieceIndex:
    """Inverted index of item pieces. Each posting holds a segment index and the piece's end offset in that segment."""

    def __init__(self, items: list[str], edit_limits: list[int]) -> None:
        self._items, self._budgets = items, edit_limits
        postings = defaultdict(list)
        segments = []
        patterns = []
        for item_idx, (item, max_edits) in enumerate(zip(items, edit_limits)):
            pieces = list(
                pairwise(len(item) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            for segment in np.array_split(
                pieces, -(-len(pieces) // _PIECES_PER_SEGMENT)
            ):
                segment_start = segment[0, 0]
                for start, end in segment:
                    postings[item[start:end]].append(
                        (len(segments), end - segment_start)
                    )
                patterns.append(item[segment_start : segment[-1, 1]][:_WORD_BITS])
                segments.append(
                    (item_idx, segment_start, len(patterns[-1]), len(segment) - 1)
                )
        self._item, self._start, self._length, self._edits = np.array(segments).T
        self._use_stretch, self._use_end = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._use_bounds = lengths_to_bounds(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._masks = np.zeros((len(patterns), _SYMBOLS), np.uint64)
        symbols = (
            np.array(patterns, f"U{_WORD_BITS}").view(np.uint32).reshape(-1, _WORD_BITS)
            % _SYMBOLS
        )
        for position in range(_WORD_BITS):
            active_segments = np.flatnonzero(self._length > position)
            self._masks[
                active_segments, symbols[active_segments, position]
            ] |= np.uint64(1 << position)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_idx)
        self._automaton.make_automaton()

    def distances(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each (text index, item index) pair within the item's edit limit."""
        text = _decode_code_points(code_points)
        matches = {}
        for doc_idx, item_idx, start in self._candidates(text, code_points, bounds):
            max_edits = self._budgets[item_idx]
            best = matches.get((doc_idx, item_idx), self._budgets[item_idx] + 1)
            end = min(
                start + len(self._items[item_idx]) + max_edits, bounds[doc_idx + 1]
            )
            window = text[max(start - max_edits, bounds[doc_idx]) : end]
            if (
                best
                and (distance := min_edit_distance(self._items[item_idx], window))
                < best
            ):
                matches[doc_idx, item_idx] = distance
        return matches

    def _candidates(
        self, text: str, code_points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the text index, item index and estimated item start for hits that pass the segment prefilter."""
        hit_ends, pieces = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        n_postings = self._use_bounds[pieces + 1] - self._use_bounds[pieces]
        for chunk in chunk_by_size(n_postings, _HITS_PER_BATCH):
            postings = concat_ranges(self._use_bounds[pieces[chunk]], n_postings[chunk])
            hits = np.repeat(hit_ends[chunk], n_postings[chunk])
            segments = self._use_stretch[postings]
            starts = hits + 1 - self._use_end[postings]
            is_close = self._is_close(code_points, segments, starts)
            doc_indices = np.searchsorted(bounds, hits[is_close], "right") - 1
            segments = segments[is_close]
            candidates = np.column_stack(
                [
                    doc_indices,
                    self._item[segments],
                    starts[is_close] - self._start[segments],
                ]
            )
            yield from np.unique(candidates, axis=0).tolist()

    def _is_close(
        self, code_points: np.ndarray, segments: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[segments]
        edit_limits = self._edits[segments]
        row_offsets = segments * _SYMBOLS
        shifts = range(-edit_limits.max(), (lengths + edit_limits).max())
        match_masks = (
            self._masks.take(
                row_offsets + code_points.take(starts + shift, mode="clip") % _SYMBOLS
            )
            for shift in shifts
        )
        return (
            reduce(
                np.minimum,
                _myers_distances(
                    match_masks,
                    lengths,
                    np.uint64(1) << (lengths - 1).astype(np.uint64),
                ),
            )
            <= edit_limits
        )


def _find_matches(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    error_rate: float,
    min_chars: int,
) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer(digits=True)
    code_points, bounds = normalizer(
        pa.array([text for _, text in block.value], pa.string())
    )
    normalized = [
        _decode_code_points(code_points[start:end]).strip()
        for start, end in pairwise(bounds)
    ]
    non_empty_items = [
        (item_id, item) for (item_id, _), item in zip(block.value, normalized) if item
    ]
    if not non_empty_items:
        return
    item_ids, items = zip(*non_empty_items)
    item_ids = pa.array(item_ids, pa.int64())
    lengths = np.array([len(item) for item in items])
    edit_limits = np.where(lengths < min_chars, 0, error_rate * lengths).astype(
        np.int64
    )
    index = _PieceIndex(
        [
            _add_word_boundaries(item) if len(item) < min_chars else item
            for item in items
        ],
        edit_limits.tolist(),
    )
    for batch in split_batches(batches):
        if matches := index.distances(*normalizer(batch["text"])):
            doc_indices, item_indices = np.array(list(matches)).T
            columns = [
                item_ids.take(item_indices),
                list(matches.values()),
                edit_limits[item_indices],
                lengths[item_indices],
            ]
            yield pa.record_batch(
                [batch["document"].take(doc_indices), *columns],
                ["document", *_MATCH_COLUMNS],
            )
