"""Check suffix-based deduplication and its components against in-memory sorting and brute-force window counts."""

from __future__ import annotations

import os.path
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm.queries import read_corpus_table, repeated_strings
from courtline.llm.suffix_dedup import SortSizes, remove_repeated_strings, runs
from courtline.llm.suffix_dedup.anchors import AnchorSelector
from courtline.llm.suffix_dedup.runs import Suffix, decode_run, encode_run, merge_runs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def _brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def _select_result_columns(df):
    return df.select("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def _build_sorted_runs(batches: list[list[bytes]]) -> list:
    return [
        decode_run(
            encode_run(Suffix(text, text[:2], -1, 2, 3) for text in sorted(texts))
        )
        for texts in batches
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=7).map(str.encode), max_size=12), max_size=11
    )
)
def test_merge_runs_yields_sorted_suffixes_with_common_prefix_lengths(batches):
    merged = list(merge_runs(_build_sorted_runs(batches)))
    expected = sorted(text for texts in batches for text in texts)
    assert [suffix for _, suffix in merged] == [
        (text, text[:2], -1, 2, 3) for text in expected
    ]
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    batches = [
        [b"x" * 150 + generate_text((run, i), 2).encode() for i in range(200)]
        for run in range(7)
    ]
    decoded = [list(run) for run in _build_sorted_runs(batches)]
    matched_lengths = []
    original_common_prefix = runs.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, known: int) -> int:
        matched_lengths.append(original_common_prefix(left, right) - known)
        return original_common_prefix(left, right, known)

    monkeypatch.setattr(runs, "common_prefix", common_prefix_spy)
    total_lcp = sum(lcp for lcp, _ in merge_runs([iter(run) for run in decoded]))
    assert sum(matched_lengths) == total_lcp - sum(
        lcp for run in decoded for lcp, _ in run
    )


def test_anchors_are_sparse_and_cover_each_window_exactly_once():
    data = generate_text("anchors", 40_000).encode()
    chunks = [
        anchors
        for _, anchors in AnchorSelector(200).scan(
            [("short", b"x" * 199), ("long", data)]
        )
    ]
    window_starts = [
        i
        for chunk in chunks
        for start, end in zip(chunk.starts, chunk.ends)
        for i in range(start, end - 199)
    ]
    assert window_starts == list(range(len(data) - 199))
    assert sum(len(chunk.places) for chunk in chunks) < len(data) / 50


@pytest.mark.parametrize(
    "length, sizes",
    [
        (16, SortSizes()),
        (25, SortSizes(run=300, bucket=50, max_ranges=9, crowd=4)),
        (200, SortSizes(run=64, crowd=6)),
    ],
)
def test_overlapping_repeats_match_brute_force(spark, as_if_large, length, sizes):
    rng = random.Random(length)
    source_text = "".join(rng.choices("abé", k=10 * length))

    def concat_random_substrings() -> str:
        starts = [rng.randrange(len(source_text)) for _ in range(rng.randint(1, 4))]
        return "".join(
            source_text[i : i + rng.randint(length // 3, length)]
            + rng.choice(["", "a", "b", "ab"])
            for i in starts
        )

    exact = generate_text("exact", 99)[:length]
    short = generate_text("short", 99)[: length - 1]
    edge_cases = [
        "q" * length,
        "r" * (length + 1),
        "xyz" * length,
        f"1{exact}2",
        f"3{exact}",
        f"4{short}5",
        f"6{short}7",
    ]
    rows = list(
        enumerate(
            [
                *(concat_random_substrings() for _ in range(250)),
                *edge_cases,
                exact[:9],
                exact[9:],
            ]
        )
    )
    result_df = remove_repeated_strings(create_documents(spark, rows), length, sizes)
    assert_same_rows(
        _select_result_columns(result_df), _brute_force_dedup(rows, length)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = dict(edge_case_texts())[904]
    rows = [
        *edge_case_texts(),
        (1, long_text[65_300:65_900]),
        (2, "à" + "é" * 150),
        (3, "z" * 150_000),
    ]
    result_df = remove_repeated_strings(
        with_conflicting_columns(create_documents(spark, rows), "n_bytes")
    )
    assert_same_rows(_select_result_columns(result_df), _brute_force_dedup(rows, 200))
    assert_conflicting_columns_preserved(result_df)
    assert remove_repeated_strings(create_documents(spark, [])).isEmpty()


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    shared_prefix = generate_text("shared", 60)
    result_df = remove_repeated_strings(
        create_documents(spark, [(1, shared_prefix + "é!"), (2, shared_prefix + "è?")])
    )
    assert_same_rows(
        result_df.select("kept_bytes", "kept_text"),
        [(b"\xa9!", "�!"), (b"\xa8?", "�?")],
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in _brute_force_dedup(rows, 200)
    ]
    assert_same_rows(repeated_strings(spark, sample_dir), expected)
