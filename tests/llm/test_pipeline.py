import hashlib
import random

import pytest

import corpus_pipeline
from shortlist.llm.documents import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents


def generate_synthetic_words(seed, count):
    """Return ``count`` space-separated words in a synthetic test language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "tur", "en"], k=4)) for _ in range(count)
    )


def write_benchmark(spark, data_dir, *texts):
    items_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = generate_synthetic_words("passage", 60)
    benchmark_text = generate_synthetic_words("item", 20)
    original = generate_synthetic_words(0, 200)
    rows = [
        (0, original, None, None),
        (0, original, None, None),
        (1, original),
        (2, f"{original} kalo"),
        (3, f"{generate_synthetic_words(3, 80)} {passage}"),
        (4, f"{passage} {generate_synthetic_words(4, 80)}"),
        (5, f"{generate_synthetic_words(5, 80)} {benchmark_text}"),
        (6, generate_synthetic_words(6, 30_000)),
        (7, "#### 1234 ####"),
        (8, None),
        (9, ""),
        (None, generate_synthetic_words(10, 50)),
    ]
    write_benchmark(spark, tmp_path, benchmark_text, None)
    docs_df = documents(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(collect_by_id(docs_df))
    assert list(map(sorted, stage_outputs)) == [
        [0, 1, 2, 3, 4, 5, 6],
        *[[0, 3, 4, 5, 6]] * 2,
        *[[0, 3, 4, 6]] * 2,
    ]
    expected_texts = {
        0: original,
        3: rows[4][1],
        4: f" {generate_synthetic_words(4, 80)}",
        6: rows[7][1],
    }
    for doc_id, text in expected_texts.items():
        assert stage_outputs[-2][doc_id]["n_chars"] == len(text)
        assert (
            stage_outputs[-1][doc_id]["decoded_sha256"]
            == hashlib.sha256(text.encode()).hexdigest()
        )


@pytest.mark.parametrize(
    "name, gone",
    [
        ("language_id", {0, 1, 2, 4, 5, 6}),
        ("near_dedup", {21}),
        ("substring_dedup", {21}),
        ("decontamination", {22}),
        ("bpe_encoding", set()),
    ],
)
def test_each_stage_handles_raw_edge_case_rows(spark, tmp_path, name, gone):
    long_text = generate_synthetic_words("long", 20_000)
    benchmark_text = generate_synthetic_words("item", 20)
    rows = [
        *EDGE_CASE_TEXTS,
        (20, long_text, None, None),
        (21, long_text),
        *[(22, benchmark_text)] * 2,
        (None, long_text),
    ]
    write_benchmark(spark, tmp_path, benchmark_text, None, "")
    docs_df = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    ids = sorted(result_df.toArrow()["doc_id"].to_pylist(), key=str)
    if name == "bpe_encoding":
        assert ids == sorted(docs_df.toArrow()["doc_id"].to_pylist(), key=str)
    else:
        assert ids == sorted({*range(len(EDGE_CASE_TEXTS)), 20, 21, 22} - gone, key=str)
        assert result_df.dtypes == docs_df.dtypes


def test_pipeline_runs_end_to_end(spark, tmp_path):
    passage = generate_synthetic_words("passage", 60)
    unique_text = generate_synthetic_words("own", 90)
    benchmark_text = generate_synthetic_words("item", 20)
    write_benchmark(spark, tmp_path, benchmark_text)
    texts = [passage, passage, f"{unique_text}\n{passage}", benchmark_text, None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert {doc_id: row["decoded_sha256"] for doc_id, row in actual.items()} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in [(0, passage), (2, f"{unique_text}\n")]
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
