import pytest

import corpus_pipeline
from tabulark.cli import main
from tabulark.storage import stage
from tests.llm.conftest import EDGE_CASE_ROWS, load_reference_tokenizer, generate_text
from tests.support import read_published_pandas

# The benchmark item and the insult are synthetic test data.
BENCHMARK_ITEM = (
    "How many wheels do seven bicycles and two tricycles have between them?"
)
INSULT = "blockhead"


@pytest.fixture
def data_dir(table, tmp_path):
    labels = [
        (doc_id, int(doc_id >= 300)) for doc_id in [*range(100, 160), *range(300, 320)]
    ]
    table(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, corpus, data_dir):
    clean = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 180)]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 30)} {INSULT}") for doc_id in range(300, 330)
    ]
    duplicates = [
        (400, generate_text(400, 50)),
        (401, generate_text(400, 50).upper()),
        (500, generate_text(5, 3000)),
        (501, generate_text(5, 3001)),
    ]
    contaminated = (
        600,
        f"{generate_text(600, 20)} {BENCHMARK_ITEM.replace('seven', 'sevn')}",
    )
    docs = source_docs = corpus(
        [*EDGE_CASE_ROWS, *clean, *toxic, *duplicates, contaminated]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    expected_dropped = {
        "toxicity": list(range(300, 330)),
        "exact_dedup": [1, 4, 400, 8, 8, None],
        "simhash_near_dedup": [3, 501],
        "decontamination": [600],
    }
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, stage(stage_fn(spark, docs, data_dir))
        assert (
            docs.dtypes == source_docs.dtypes and docs.exceptAll(stage_input).isEmpty()
        )
        assert (
            sorted(
                (row.doc_id for row in stage_input.exceptAll(docs).collect()), key=str
            )
            == expected_dropped[name]
        )
    pieces = corpus_pipeline.pack(spark, docs, data_dir).collect()
    tokenizer = load_reference_tokenizer()
    assert sum(piece.length for piece in pieces) == sum(
        len(tokenizer.encode(row.text)) + 1 for row in docs.collect()
    )


def test_empty_corpus_produces_empty_output(spark, corpus, data_dir):
    corpus([]).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_cli_writes_full_sequences_and_logs_each_stage(
    spark, small_dir, tmp_path, caplog
):
    dir_args = ["--data-dir", small_dir, "--out-dir", str(tmp_path)]
    main(["corpus", "training_sequences", *dir_args], {"corpus": corpus_pipeline})
    sequences = read_published_pandas(tmp_path, "result").sort_values("sequence_id")
    assert sequences.sequence_id.tolist() == list(range(len(sequences)))
    assert set(sequences.n_tokens[:-1]) == set(sequences.ids[:-1].map(len)) == {1024}
    assert all(
        f"Stage {name} wrote" in caplog.text for name, _ in corpus_pipeline.STAGES
    )
