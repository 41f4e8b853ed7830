"""Test each stage of the corpus pipeline on injected bad documents and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, split

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from courtline.sources.scratch import materialize
from tests.llm.corpora import (
    create_documents,
    edge_case_texts,
    generate_text,
    create_multi_file_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 120, per_line=30), "en", "ab"[doc_id % 2])
    for doc_id in range(60)
]


def _write_data_dir(spark, path, rows) -> str:
    create_documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    create_multi_file_table(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_removes_its_injected_bad_document(spark, tmp_path):
    unique_text = generate_text("own", 60)
    injected_rows = [
        (100, generate_text("junk", 100).replace(" ", "### ")),
        (101, CLEAN_DOCUMENTS[1][1]),
        (102, unique_text + "\n" + CLEAN_DOCUMENTS[2][1]),
        (103, CLEAN_DOCUMENTS[3][1].replace("\n", " ")),
        (104, f"{generate_text('leak', 60)} {BENCHMARK_ITEM}"),
    ]
    data_dir = _write_data_dir(
        spark, tmp_path, CLEAN_DOCUMENTS + [(*row, "en", "a") for row in injected_rows]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {*range(60), *range(100, 105)}
    for (_, stage), removed_id in zip(STAGES, (100, 101, 103, 104)):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        remaining_ids.remove(removed_id)
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
        assert docs.dtypes == input_docs.dtypes
    assert_same_rows(
        docs.filter("doc_id = 102").select("text", "n_chars"),
        [(unique_text, len(unique_text))],
    )

    words_by_source = dict(
        run(spark, data_dir)
        .groupBy("source")
        .agg(F.sum(size(split("text", r"\s"))))
        .collect()
    )
    assert words_by_source == {
        "a": 2 * 3660,
        "b": pytest.approx(1.5 * 7260 - 2 * 3660, abs=60),
    }


@pytest.mark.parametrize(
    "place, rows_out", [(0, {7}), (1, {12}), (2, {8}), (3, {12}), (4, range(12, 25))]
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, place, rows_out
):
    docs = with_conflicting_columns(
        create_documents(spark, [(*row, None, None) for row in edge_case_texts()]),
        "kept",
        "leaks",
        "copies",
    )
    result = STAGES[place][1](spark, docs, _write_data_dir(spark, tmp_path, []))
    assert tuple(result.columns[:5]) == DOCUMENT_COLUMNS
    assert len(result.collect()) in rows_out


@pytest.mark.parametrize("place", [1, 2, 3])
def test_python_worker_stages_preserve_invalid_utf8(spark, tmp_path, place):
    # Deliberately append a byte that is not valid UTF-8.
    corrupted = concat(col("text").cast("binary"), lit(b"\xff")).cast("string")
    docs = create_documents(spark, CLEAN_DOCUMENTS[:1]).withColumn("text", corrupted)
    result = STAGES[place][1](spark, docs, _write_data_dir(spark, tmp_path, []))
    assert_same_rows(
        result.select(col("text").cast("binary")),
        [(CLEAN_DOCUMENTS[0][1].encode() + b"\xff",)],
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert run(spark, _write_data_dir(spark, tmp_path, [])).isEmpty()
