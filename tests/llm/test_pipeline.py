"""End-to-end tests that each pipeline stage is reflected in the packed sequences."""

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.support import documents, library_ids, generate_text
from tests.support import assert_same_rows, create_df

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def write_corpus(spark, data_dir, rows, benchmark_rows):
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    clean_texts = {i: generate_text(80, i) for i in range(20)}
    benchmark_text = generate_text(12, 99)
    texts = clean_texts | {
        **dict(enumerate([None, "", "12 345", "전혀 다른 글자로 쓴 글입니다"], 20)),
        30: clean_texts[3].upper(),
        31: f"{clean_texts[4]} more",
        32: f"{clean_texts[5]} {generate_text(19, 32)}",
        40: f"{generate_text(80, 40)} {benchmark_text}",
        # Fake credential for testing.
        50: f"{generate_text(80, 50)} password=made-up-for-test",
    }
    rows = [
        (i, text, "aa" if i % 20 > 3 else None, None, None) for i, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(80, 60), None, None, None)]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    extra_ids_per_stage = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.dtypes == documents(spark, [], EXTRA_COLUMNS_DDL).dtypes
            extra_ids_per_stage.append(
                {row.doc_id for row in docs.collect()} - clean_texts.keys()
            )
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, data_dir).toPandas()
    assert extra_ids_per_stage[1:] == [{30, 31, 32, 40, 50, None}, {40, 50}, {50}, {50}]

    expected_texts = clean_texts | {50: f"{generate_text(80, 50)} password=[REDACTED]"}
    token_ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in expected_texts.items()
    }
    lengths = chunks.groupby("doc_id").length.sum().items()
    assert_same_rows(lengths, [(doc_id, len(ids)) for doc_id, ids in token_ids.items()])
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
