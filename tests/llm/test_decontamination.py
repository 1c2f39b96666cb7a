"""Test that winnowing finds exactly the same windows as a brute-force search."""

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.llm.decontamination import find_contaminated_spans, contamination_report
from matinee.llm.queries import benchmark_overlap
from matinee.llm.statements import BENCHMARK_OVERLAP
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    read_sample_table,
)
from tests.support import assert_same_rows, create_df, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def test_overlap_matches_brute_force(
    spark, small_data, tmp_path, no_broadcast, no_python
):
    item_words = generate_words(40, 1)
    items = [
        *read_sample_table(small_data, "benchmark")["text"].to_pylist(),
        *[
            " ".join(item_words),
            " ".join(item_words[5:20]),
            "la " * 12,
            None,
            "",
            "?!",
            "Été",
        ],
        *(generate_text(n, n, syllables="x y") for n in range(1, 30)),
    ]
    texts = [
        *read_sample_table(small_data, "documents")["text"].to_pylist(),
        *(
            ", ".join(item_words[start : start + n]).upper()
            for start in range(31)
            for n in (9, 10)
        ),
        *(generate_text(200, seed, syllables="x y") for seed in range(40)),
        *[*EDGE_CASE_TEXTS, "la " * 9, "la " * 500, "ÉTÉ", "ÉTé", "été"],
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "benchmark": pa.table({"item_id": range(len(items)), "text": items}),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = run_sql(small_data, BENCHMARK_OVERLAP, **tables)
    assert sum(expected["contaminated"].to_pylist()) > 70
    assert_same_rows(benchmark_overlap(spark, tmp_path), expected)


def test_finds_spans_in_long_duplicate_and_null_id_rows(spark):
    first_item = generate_text(12, 1)
    second_item = generate_text(10, 2)
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, first_item), (1, first_item), (2, second_item), (None, "no id here")],
    )
    rows = [
        (1, f"{generate_text(300_000, 3)} {first_item}"),
        *[(2, f"{first_item} {second_item} gap {second_item}")] * 2,
        (None, "so, no id here"),
    ]
    spans = find_contaminated_spans(documents(spark, rows), benchmark)
    assert_same_rows(
        spans.select("document.doc_id", "start", "end", "item_ids"),
        [
            (1, 300_000, 300_012, [1]),
            (2, 0, 22, [1, 2]),
            (2, 23, 33, [2]),
            (None, 1, 4, []),
        ],
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report = contamination_report(
        documents(spark, [(1, "some words")]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert_same_rows(report, [(1, 2, 0, [])])
