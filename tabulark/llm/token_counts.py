"""Token counts per field or section, attributed by character offsets.

Tokenizing sections separately gives incorrect counts because tokens can span section boundaries. Instead, each full
document is tokenized once, and the tokens' character spans are interval-joined to the section spans. Both are sorted
and belong to the same row, so the join is a task-local binary search and needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from tabulark.frames import col
from tabulark.llm.batches import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    split_batches,
)
from tabulark.llm.corpus import sanitize_text, select_texts
from tabulark.llm.tokenizer import Encoder, broadcast_encoder

AttributionRule = Literal["first", "last", "majority", "proportional"]

_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, char_start long, char_end long, n_tokens double, "
    "n_crossing long, doc_tokens long"
)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: AttributionRule = "majority",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per section, so that the section counts sum to the document total.

    ``sections`` is an array of ``name`` and ``text`` structs, as returned by :func:`line_sections` and :func:`fields`;
    the document is their concatenation. ``rule`` controls how a token that crosses a boundary is allocated: to the
    section of its ``first`` or ``last`` character, to the section with the ``majority`` of its characters (the earlier
    one on a tie), or in ``proportional`` fractions.

    Returns one row per section: ``doc_id``, ``section_no`` (zero-based), ``section`` (its name), ``char_start``,
    ``char_end``, ``n_tokens``, ``n_crossing`` (tokens only partly inside it) and ``doc_tokens``. Null and empty
    sections have no tokens, and a document without sections gets one empty, unnamed section. Null ids are preserved,
    and duplicate rows are each counted.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"The rule must be one of {get_args(AttributionRule)}, not {rule!r}."
        )
    default_sections = array(_section_struct(lit(None), lit("")))
    sanitized_sections = transform(
        sections,
        lambda section: _section_struct(
            section["name"], sanitize_text(section["text"])
        ),
    )
    with_sections = docs.select("doc_id", sanitized_sections.alias("sections"))
    with_defaults = with_sections.withColumn(
        "sections",
        when(array_size("sections") > 0, F.col("sections")).otherwise(default_sections),
    )
    lengths = transform("sections.text", length)
    with_text = with_defaults.withColumn("text", array_join("sections.text", ""))
    count_section_tokens = partial(
        _count_section_tokens,
        new_encoder=broadcast_encoder(docs.sparkSession, tokenizer_file),
        rule=rule,
    )
    return select_texts(
        with_text, names=F.col("sections.name"), lengths=lengths
    ).mapInArrow(count_section_tokens, _COUNTS_SCHEMA)


def line_sections(text_column: str = "text") -> Column:
    """Split a column into one section per line, keeping line breaks. The first is named ``title``, the rest ``body``."""
    lines = regexp_extract_all(col(text_column), lit(r"[^\n]++\n?|\n"), 0)
    return transform(
        lines,
        lambda line, index: _section_struct(
            when(index == 0, "title").otherwise("body"), line
        ),
    )


def fields(column_names: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column of a multi-column document. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(column_names) - 1) + [""]
    texts = [
        concat_ws("", col(name).cast("string"), lit(suffix))
        for name, suffix in zip(column_names, suffixes)
    ]
    return array(
        *[_section_struct(lit(name), text) for name, text in zip(column_names, texts)]
    )


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.cast("string").alias("name"), text.alias("text"))


def _count_section_tokens(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], Encoder],
    rule: AttributionRule,
) -> Iterator[pa.RecordBatch]:
    encoder = new_encoder()
    for batch in split_batches(batches):
        # Use offsets into the concatenated documents, so a single interval join covers the whole batch.
        char_bounds = lengths_to_bounds(batch["lengths"].flatten().to_numpy())
        section_bounds = lengths_to_bounds(
            pc.list_value_length(batch["lengths"]).to_numpy()
        )
        doc_starts = char_bounds[section_bounds]
        doc_indices = segment_ids(section_bounds)
        spans = encoder.spans(batch["text"])
        base_offsets = doc_starts[segment_ids(spans.bounds)]
        n_tokens, n_crossing = _allocate_tokens(
            spans.starts + base_offsets, spans.ends + base_offsets, char_bounds, rule
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section_no": concat_ranges(0, np.diff(section_bounds)),
                "section": batch["names"].flatten(),
                "char_start": char_bounds[:-1] - doc_starts[doc_indices],
                "char_end": char_bounds[1:] - doc_starts[doc_indices],
                "n_tokens": n_tokens,
                "n_crossing": n_crossing,
                "doc_tokens": np.diff(spans.bounds)[doc_indices],
            }
        )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, char_bounds: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each section delimited by ``char_bounds``."""
    n_sections = len(char_bounds) - 1
    first = np.searchsorted(char_bounds, starts, "right") - 1
    last = np.searchsorted(char_bounds, ends, "left") - 1
    is_crossing = last > first
    contained_counts = np.bincount(first[~is_crossing], minlength=n_sections).astype(
        float
    )
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first = first[is_crossing]
    last = last[is_crossing]
    pair_bounds = lengths_to_bounds(last - first + 1)
    tokens = segment_ids(pair_bounds)
    sections = concat_ranges(first, last - first + 1)
    overlaps = np.minimum(ends[tokens], char_bounds[sections + 1]) - np.maximum(
        starts[tokens], char_bounds[sections]
    )
    if rule == "proportional":
        weights = overlaps / (ends - starts)[tokens]
    else:
        majority = sections[np.lexsort((sections, -overlaps, tokens))[pair_bounds[:-1]]]
        weights = (
            sections
            == {"first": first, "last": last, "majority": majority}[rule][tokens]
        )
    return contained_counts + np.bincount(sections, weights, n_sections), np.bincount(
        sections[overlaps > 0], minlength=n_sections
    )
