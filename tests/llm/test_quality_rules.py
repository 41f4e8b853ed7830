"""Test quality counts against Python and SQL references, and thresholds against injected low-quality text and labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from courtline.llm import quantile_sketch
from courtline.llm.quality_rules import apply_quality_rules, compute_text_stats
from courtline.llm.queries import document_quality, read_corpus_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    run_reference_sql,
    create_documents,
    edge_case_texts,
    generate_text,
    uses_python_workers,
    create_multi_file_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

BASE_COUNTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _expected_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "c#", "😀", " ", " ", "\n", "\r", "\t"]
    rows = [
        *edge_case_texts(),
        *[(size, "".join(rng.choices(fragments, k=size))) for size in range(200)],
        (-1, "a " * 50_000),
    ]
    stats = compute_text_stats(create_documents(spark, rows))
    assert_same_rows(
        stats.select(*BASE_COUNTS), [_expected_counts(*row) for row in rows]
    )
    assert not uses_python_workers(stats)


def test_sketches_merge_exactly_and_preserve_relative_error_bound(spark):
    rng = random.Random(5)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)])
    df = create_multi_file_table(
        spark,
        [("all", rng.randrange(7), value) for value in values],
        "whole string, part int, value double",
    )
    merged = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["whole", "part"], col("value")), ["whole"]
    )
    assert_same_rows(
        merged, quantile_sketch.build_sketches(df, ["whole"], col("value"))
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99, "top": 1.0}
    estimates = quantile_sketch.quantiles(merged, ["whole"], **probabilities).first()
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(probability * len(values)) - 1], rel=0.0101
        )


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_code(seed) -> str:
        return generate_text(seed, 80).replace(" ", " * ", 40)

    def generate_compound_words(seed) -> str:
        return " ".join(
            generate_text((seed, word), 3).replace(" ", "") for word in range(80)
        )

    baseline = [
        *[(seed, generate_text(seed, 80), "en", "web") for seed in range(100)],
        *[(seed, generate_code(seed), "en", None) for seed in range(100, 140)],
        *[
            (seed, generate_compound_words(seed), "de", "web")
            for seed in range(200, 240)
        ],
    ]
    probes = [
        (-1, generate_code("probe"), "en", "web"),
        (-2, generate_code("probe"), "en", None),
        (-3, generate_compound_words("probe"), "en", "web"),
        (-4, generate_compound_words("probe"), "de", "tiny"),
        (-5, generate_text("probe", 80), "de", "tiny"),
        (-6, generate_text("probe", 80), None, "tiny"),
        (-7, generate_text("probe", 80).upper(), None, "tiny"),
    ]
    result = apply_quality_rules(
        compute_text_stats(create_documents(spark, baseline + probes))
    )
    rejected = {
        row.doc_id: row.failed_signals for row in result.filter("NOT kept").collect()
    }
    assert rejected.keys() == {-1, -3, -5, -7}
    assert "symbols" in rejected[-1]
    assert rejected[-3] == rejected[-5] == ["word_length"]
    assert rejected[-7] == ["capitals"]


def test_thresholds_widen_with_group_variance(spark):
    def generate_capitalized_text(seed, n_capitalized: int) -> str:
        return f"{generate_text(seed, n_capitalized).title()} {generate_text((seed, 'rest'), 200 - n_capitalized)}"

    low_variance = [
        (seed, generate_capitalized_text(seed, 38 + seed % 5), "en", "steady")
        for seed in range(300)
    ]
    high_variance = [
        (seed, generate_capitalized_text(seed, 10 + seed % 61), "en", "varied")
        for seed in range(300, 600)
    ]
    probes = [
        (-1, generate_capitalized_text("probe", 150), "en", "steady"),
        (-2, generate_capitalized_text("probe", 150), "en", "varied"),
    ]
    result = apply_quality_rules(
        compute_text_stats(
            create_documents(spark, low_variance + high_variance + probes)
        )
    )
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "failed_signals"),
        [(-1, ["capitals"])],
    )


def test_sparse_signal_threshold_adapts_but_rejects_low_quality_documents(spark):
    def generate_repetitive_text(seed, repeats: int, lines: int = 20) -> str:
        return "\n".join(
            [
                generate_text(seed, 60 * (lines - repeats - 1), per_line=60),
                *["refrain"] * (repeats + 1),
            ]
        )

    news = [
        (seed, generate_repetitive_text(seed, int(seed % 5 == 0)), "en", "news")
        for seed in range(300)
    ]
    songs = [
        (seed, generate_repetitive_text(seed, 6 * (seed % 5 == 0)), "en", "songs")
        for seed in range(300, 600)
    ]
    # Synthetic low-quality documents consisting mostly of repeated lines.
    low_quality = [
        (seed, generate_repetitive_text(seed, 16), "en", "news")
        for seed in range(600, 700)
    ]
    probes = [
        (-1, generate_repetitive_text("half", 10), "en", "news"),
        (-2, generate_repetitive_text("most", 12), "en", "songs"),
        (-3, generate_repetitive_text("once", 1, lines=3), "en", "news"),
    ]
    result = apply_quality_rules(
        compute_text_stats(create_documents(spark, news + songs + low_quality + probes))
    )
    expected = [(doc_id, ["repeated_lines"]) for doc_id in (-1, *range(600, 700))]
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "failed_signals"), expected
    )


def test_handles_edge_cases_base_rule_boundaries_and_conflicting_columns(spark):
    repeated_span = " ".join(
        f"w{first}{second}ra" for first in "abcde" for second in "abcde"
    )
    boundary_rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, f"{repeated_span} {generate_text(3, 50)} {repeated_span}"),
        (4, f"{repeated_span} {generate_text(4, 49)} {repeated_span}"),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, edge_case_texts() + boundary_rows), "kept", "N_Words"
    )
    result = apply_quality_rules(compute_text_stats(docs))
    failing_ids = {1, 4, 900, 901, 902, 903}
    expected = [
        (doc_id, fails, not fails)
        for doc_id, text in edge_case_texts() + boundary_rows
        for fails in [doc_id in failing_ids or not text]
    ]
    assert_same_rows(result.select("doc_id", "base_failed", "kept"), expected)
    assert_conflicting_columns_preserved(result)
    assert apply_quality_rules(compute_text_stats(docs.limit(0))).isEmpty()


def test_sample_matches_reference_sql_and_labels(spark, larger_dir):
    result = document_quality(spark, larger_dir)
    assert_same_rows(
        result.select(*BASE_COUNTS, "base_failed"),
        run_reference_sql(larger_dir, "quality_counts", "documents"),
    )
    labelled = result.filter("NOT base_failed").join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
