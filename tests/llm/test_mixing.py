"""Test targets against hand-computed values, and Pareto sampling against a full sort and its inclusion probabilities."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from courtline.llm.mixing import (
    assign_cyclic_weights,
    measure_words,
    mix_sources,
    explode_copies,
)
from courtline.llm.queries import source_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents,
    edge_case_texts,
    uses_python_workers,
    create_multi_file_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

SIZED = "doc_id long, source string, size long, preference double"
WEIGHTS = "source string, weight double"


def _totals_by_source(mixed) -> dict:
    totals = mixed.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    )
    return {row.source: row for row in totals.collect()}


def test_weights_cycle_in_code_point_order_with_null_last(spark, as_if_large):
    names = ["", "B", "a", "src10", "src2", "ａ", "😀", None]
    docs = create_documents(spark, [(0, "", "en", name) for name in names * 2])
    assert_same_rows(
        assign_cyclic_weights(docs, (3, 1, 2)), zip(names, [3.0, 1.0, 2.0] * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 100, None: 130, "empty": 0, "unweighted": 100}
    rows = [
        (doc_id, source, 1, 0.5)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    rows.append((0, "empty", 0, None))
    weights = create_multi_file_table(
        spark,
        [
            ("a", 3.0),
            ("b", 1.0),
            ("c", 1.0),
            (None, 2.0),
            ("empty", 5.0),
            ("absent", 9.0),
        ],
        WEIGHTS,
    )
    for budget_ratio, expected in [
        (1.3, [20, 120, 380 / 3, 760 / 3, 0, 0]),
        (9, [20, 120, 200, 260, 0, 0]),
    ]:
        totals = _totals_by_source(
            mix_sources(
                create_multi_file_table(spark, rows, SIZED), weights, budget_ratio, 2
            )
        )
        assert [totals[source].target for source in sizes] == pytest.approx(expected)
        assert [totals[source].taken for source in sizes] == [
            round(target) for target in expected
        ]


def test_sampling_matches_full_pareto_sort_and_inclusion_probabilities(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("courtline.llm.frames.MAX_BROADCAST_KEYS", 0)
    docs = create_multi_file_table(
        spark, [(doc_id, "a", 10, doc_id % 3 / 2) for doc_id in range(9000)], SIZED
    )
    mixed = mix_sources(
        docs, create_multi_file_table(spark, [("a", 1.0)], WEIGHTS), 1.4, 2, seed=5
    )
    row_hash = xxhash64(
        lit(5), "doc_id", "size", (col("preference") * 1000).cast("int")
    )
    pdf = mixed.withColumn(
        "uniform", (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    ).toPandas()
    pdf["quotient"] = (
        pdf.uniform / (1 - pdf.uniform) / (pdf.inclusion / (1 - pdf.inclusion))
    )
    assert pdf.sort_values("quotient").copies.tolist() == [2] * 3600 + [1] * 5400
    means = pdf.groupby("preference")[["inclusion", "copies"]].mean()
    assert means.inclusion.tolist() == pytest.approx([0.2, 0.4, 0.6])
    assert means.copies.tolist() == pytest.approx([1.2, 1.4, 1.6], abs=0.025)
    assert not uses_python_workers(mixed)


def test_mix_of_heavy_tailed_sizes_meets_targets_and_is_deterministic(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice("aaabcd"), int(rng.lognormvariate(5, 1.5)), rng.random())
        for doc_id in range(6000)
    ]
    docs = create_multi_file_table(spark, rows, SIZED)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    mixed = mix_sources(docs, weights, 1.5, 2)
    assert all(
        row.taken == pytest.approx(row.target, rel=0.01)
        for row in _totals_by_source(mixed).values()
    )
    assert_same_rows(mixed, mix_sources(docs.repartition(7, "size"), weights, 1.5, 2))
    assert not mixed.exceptAll(mix_sources(docs, weights, 1.5, 2, seed=1)).isEmpty()


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [(*row, None, None) for row in edge_case_texts()] + [
        (7, "the same row " * 200, "en", "echo")
    ] * 100
    docs = with_conflicting_columns(
        create_documents(spark, rows), "size", "target", "Copies"
    )
    mixed = mix_sources(measure_words(docs), assign_cyclic_weights(docs, (1,)), 1.5, 2)
    assert_same_rows(
        mixed.select("doc_id", "size"), [(row[0], len(words(row[1]))) for row in rows]
    )
    assert mixed.where(
        "copies BETWEEN 1 AND 2 AND taken = copies * size"
    ).count() == len(rows)
    assert all(
        abs(row.taken - row.target) <= row.largest / 2
        for row in _totals_by_source(mixed).values()
    )
    assert_conflicting_columns_preserved(mixed)
    expected_copies = [
        (row.doc_id, copy + 1)
        for row in mixed.select("doc_id", "copies").collect()
        for copy in range(row.copies)
    ]
    assert_same_rows(explode_copies(mixed).select("doc_id", "copy"), expected_copies)
    assert mix_sources(
        measure_words(docs.limit(0)), assign_cyclic_weights(docs.limit(0), (1,)), 1.5, 2
    ).isEmpty()


def test_sample_mix_targets_150_percent_of_corpus_size(spark, larger_dir):
    mixed = source_mix(spark, larger_dir)
    totals = _totals_by_source(mixed).values()
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * mixed.agg(F.sum("size")).first()[0]
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.03) for row in totals)
    assert mixed.where("taken > 2 * size OR target > 2 * source_size").isEmpty()
