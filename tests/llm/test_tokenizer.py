from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.tokenizer import ByteLevelEncoder
from tests.llm.conftest import load_reference_tokenizer, tokenizer_path

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x0c\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000aé1!'日🙂",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def both():
    return (
        ByteLevelEncoder(Path(tokenizer_path()).read_text()),
        load_reference_tokenizer(),
    )


@given(TEXTS_STRATEGY)
@settings(max_examples=400, deadline=None, database=None)
def test_cached_word_encoding_matches_reference_ids_and_spans(both, texts):
    encoder, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    (ids, bounds), spans = encoder.ids(pa.array(texts)), encoder.spans(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encoding.ids for encoding in expected
    ]
    assert list(zip(spans.starts, spans.ends)) == [
        span for encoding in expected for span in encoding.offsets
    ]


def test_fast_path_supports_only_plain_byte_level_tokenizers():
    assert ByteLevelEncoder.suits(Path(tokenizer_path()).read_text())
    assert not ByteLevelEncoder.suits(
        Path(tokenizer_path("word_bpe_49k.json")).read_text()
    )
