import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tabulark.llm import jobs
from tabulark.llm.hilbert import hilbert_keys
from tabulark.llm.packing import assemble_sequences, pack_documents
from tests.llm.conftest import EDGE_CASE_ROWS, load_reference_tokenizer, generate_text


def collect_sorted_pieces(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def assert_contiguous(pieces, sequence_length):
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trips_edge_case_rows(corpus, tiny_blocks):
    rows = [*EDGE_CASE_ROWS, *[(100 + i, "a tie on the curve") for i in range(60)]]
    pieces = collect_sorted_pieces(pack_documents(corpus(rows), sequence_length=100))
    unpacked = []
    assert_contiguous(pieces, 100)
    for piece in pieces:
        if not piece.start:
            unpacked.append([piece.doc_id, piece.doc_tokens])
        assert len(unpacked[-1]) - 2 == piece.start
        unpacked[-1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    tokenizer = load_reference_tokenizer()
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, len(ids) + 1, *ids, 0) for doc_id, ids in encoded
    )
    sort_keys = [
        (piece.curve_key, piece.doc_id is not None, piece.doc_id) for piece in pieces
    ]
    assert sort_keys == sorted(sort_keys)


def test_similar_documents_are_adjacent_regardless_of_partitioning(corpus):
    topics = ["ba de fi", "qua zor wex", "12 345 67", "öl üb äh"]
    docs = corpus(
        [
            (doc_id, generate_text(doc_id, 300, topics[doc_id % 4]))
            for doc_id in range(120)
        ]
    )
    pieces = collect_sorted_pieces(pack_documents(docs))
    adjacent_topics = list(
        pairwise(piece.doc_id % 4 for piece in pieces if not piece.start)
    )
    assert np.mean([a == b for a, b in adjacent_topics]) > 0.8
    assert collect_sorted_pieces(pack_documents(docs.repartition(5))) == pieces


@pytest.mark.parametrize(
    "n_words, last", [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (11, [257, 257, 257, 0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(corpus, n_words, last):
    pieces = pack_documents(corpus([(1, " a" * n_words)]), sequence_length=8)
    sequences = assemble_sequences(pieces, 8, pad_id=9).collect()
    assert [row.ids for row in sorted(sequences)] == [[257] * 8, last]


def test_handles_empty_input(corpus):
    assert pack_documents(corpus([])).isEmpty()


def test_job_checksums_cover_every_token_once(spark, small_dir):
    tokenizer = load_reference_tokenizer()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        for row in docs
    }
    pieces = collect_sorted_pieces(jobs.curve_packing(spark, small_dir))
    assert_contiguous(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids[piece.doc_id][piece.start : piece.start + piece.length])
        for piece in pieces
    )
