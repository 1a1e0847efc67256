"""Main text extraction from web pages using shallow block features (Kohlschütter, Fankhauser and Nejdl 2010).

Each page is flattened into text blocks. A decision tree, trained on a small table of labelled blocks, classifies each
block as main text or boilerplate from the word counts and link densities of the block and its two neighbours, plus a
few markup features.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from tabulark.frames import (
    prevent_udf_duplication,
    collect_bounded,
    create_local_df,
    repartition_if_small,
)
from tabulark.llm.corpus import sanitize_text
from tabulark.llm.html_blocks import FlatPage

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_furniture",
    "marking",
    "in_main_box",
)
# Prefix that identifies each main text block in a labelled page.
MAIN_BLOCK_MARKER = "¶"

# Multiplier on a word's contribution to its container's score, applied once per level of main or article markup.
_MARK_WEIGHT = 4
# Sibling sections, or containers with the same class, are scored together. Unnamed containers get a lower weight
# because they may just be layout columns.
_UNNAMED_SIBLING_WEIGHT = 0.6


@dataclass(frozen=True)
class BlockTree:
    """A decision tree for classifying blocks. Leaves predict ``is_main``; internal nodes branch to ``low`` or ``high``."""

    is_main: bool
    feature: int = 0
    threshold: float = 0.0
    low: Self | None = None
    high: Self | None = None

    @classmethod
    def fit(
        cls, training_data: DataFrame, max_depth: int = 8, max_blocks: int = 100_000
    ) -> Self:
        """Fit a tree using Gini impurity on at most ``max_blocks`` rows of ``FEATURES`` and ``is_main``.

        Rows containing nulls are dropped. With no training rows, every block is classified as main text.
        """
        rows = collect_bounded(
            training_data.select(*FEATURES, "is_main").dropna(),
            max_blocks,
            "labelled blocks",
        )
        matrix = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
        return cls._grown(matrix[:, :-1], matrix[:, -1], max_depth)

    @classmethod
    def _grown(cls, features: np.ndarray, labels: np.ndarray, depth: int) -> Self:
        is_main = bool(2 * labels.sum() >= len(labels))
        splits = (
            list(_best_splits(features, labels))
            if depth and 0 < labels.sum() < len(labels)
            else []
        )
        if not splits:
            return cls(is_main)
        _, feature_index, threshold = min(splits)
        is_low = features[:, feature_index] <= threshold
        low, high = (
            cls._grown(features[mask], labels[mask], depth - 1)
            for mask in (is_low, ~is_low)
        )
        return cls(is_main, feature_index, threshold, low, high)

    def keeps(self, features: tuple[float, ...]) -> bool:
        """Return whether a block with the given ``FEATURES`` values is classified as main text."""
        node = self
        while node.low:
            node = node.low if features[node.feature] <= node.threshold else node.high
        return node.is_main


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in page order. Null
    HTML, or HTML without main blocks, produces an empty string. Null ids and URLs are preserved, and duplicate rows
    are each processed.
    """

    def extract_page_text(html: str) -> str:
        page = FlatPage(html)
        return " ".join(
            block.text
            for block, features in zip(page.blocks, block_features(page))
            if tree.keeps(features)
        )

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py()) for html in htmls), pa.string()
        )

    input_pages = repartition_if_small(pages.select("page_id", "url", "html"))
    extracted = input_pages.select(
        "page_id",
        "url",
        prevent_udf_duplication(extract_text_udf)(sanitize_text("html")).alias("text"),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def labelled_blocks(pages: DataFrame) -> DataFrame:
    """Build a training table from pages whose ``html`` prefixes each main block with ``MAIN_BLOCK_MARKER``."""
    column_names = [*FEATURES, "is_main"]

    def extract_labelled_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*features, block.text.startswith(MAIN_BLOCK_MARKER))
                for page in map(FlatPage, batch["html"].to_pylist())
                for block, features in zip(page.blocks, block_features(page))
            ]
            yield pa.record_batch(
                list(np.array(rows, float).reshape(-1, len(column_names)).T),
                column_names,
            )

    schema = ", ".join(f"{name} double" for name in column_names)
    return pages.select(sanitize_text("html").alias("html")).mapInArrow(
        extract_labelled_features, schema
    )


def example_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages, which cover common layouts."""
    examples = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    return create_local_df(
        spark, [(page,) for page in examples.split("<!doctype html>")], "html string"
    )


def block_features(page: FlatPage) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` values for each block.

    Each container (box), and each group of similar siblings, is scored by the words in its own blocks, excluding links
    and boilerplate. ``marking`` is the article markup level of the top-scoring container, or -1 for blocks with a lower
    level. ``in_main_box`` flags blocks in the article or main element enclosing that container, falling back to the
    container itself.
    """
    shallow_features = [
        (0, 0.0),
        *((block.text.count(" ") + 1, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]
    contexts = [block.setting for block in page.blocks]
    container_scores = Counter({(0, 0): 0})
    for context, (n_words, link_density) in zip(contexts, shallow_features[1:]):
        if not (context.is_furniture or context.is_form):
            weight = n_words * (1 - link_density) * _MARK_WEIGHT**context.mark
            container_scores[context.box, context.mark] += weight
            _, tag, name = sibling_key = page.boxes[context.box].kin
            container_scores[sibling_key, context.mark] += (
                weight if name or tag == "section" else _UNNAMED_SIBLING_WEIGHT * weight
            )
    best_container, markup_level = max(container_scores, key=container_scores.get)
    subtree_ends = (
        box.last_inside if best_container in (index, box.kin) else -1
        for index, box in enumerate(page.boxes)
    )
    max_subtree_ends = list(accumulate(subtree_ends, max))
    return [
        (
            *current,
            *previous,
            *following,
            context.heading == 1,
            context.is_furniture or context.is_form,
            markup_level if context.mark >= markup_level else -1,
            context.box <= max_subtree_ends[context.box]
            or context.mark >= markup_level > 1,
        )
        for context, previous, current, following in zip(
            contexts, shallow_features, shallow_features[1:], shallow_features[2:]
        )
    ]


def _best_splits(
    features: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, int, float]]:
    """Yield the Gini impurity, feature index and threshold of each feature's best split."""
    n_low = np.arange(1, len(labels))
    for feature_index, column in enumerate(features.T):
        sorted_values = np.sort(column)
        n_main_low = np.cumsum(labels[np.argsort(column)])[:-1]
        n_main_high = labels.sum() - n_main_low
        impurity = n_main_low * (1 - n_main_low / n_low) + n_main_high * (
            1 - n_main_high / n_low[::-1]
        )
        if len(candidates := np.flatnonzero(np.diff(sorted_values))):
            best = candidates[impurity[candidates].argmin()]
            yield float(impurity[best]), feature_index, float(
                sorted_values[best : best + 2].mean()
            )
