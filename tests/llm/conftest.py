"""Fixtures for small test corpora. All text in these tests is synthetic."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score fingerprint document kept repeats leader label place size offset start length row _row _salt word count "
    "classes held_out sections names item_id distance predicted keep_id component_id n_tokens chunk payload n_chars"
).split()

LONG_TEXT = " ".join(f"Word{number % 5003} é{number % 97}" for number in range(60_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (6, "ÉCOLE école\u00a0x \u2003 y\x1fz 日本語 🙂 İ <|endoftext|> it's\n\n\nend  "),
    (7, LONG_TEXT),
    (8, "the same row twice over"),
    (8, "the same row twice over"),
    (8, "another text under a used id"),
    (None, "a row without an id"),
    (None, None),
    (-(2**62), "1234 5678 !!!"),
    (2**62, "The same ROW twice over"),
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture
def corpus(table):
    """Build a DataFrame from rows, adding columns whose names collide with the operators' internal columns."""

    def build(rows, schema="doc_id long, text string"):
        return table(rows, schema).withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMNS}
        )

    return build


@pytest.fixture
def small_batches(spark):
    """Lower the Arrow batch size so that groups span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
