"""Test patience diff against the longest common subsequence, and line removal against examples and brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtline.llm.line_dedup import patience_diff, remove_copied_lines
from courtline.llm.queries import copied_lines, read_corpus_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def _lcs_length(left: list[int], right: list[int]) -> int:
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for idx, right_line in enumerate(right):
            row.append(
                prev_row[idx] + 1
                if left_line == right_line
                else max(row[-1], prev_row[idx + 1])
            )
    return row[-1]


def _build_text(pattern: str) -> str:
    """Build one line per pattern symbol: 120 characters for uppercase, 40 for lowercase and blank for a space."""
    return "\n".join(
        (
            ""
            if symbol == " "
            else generate_text(symbol, 99)[: 119 if symbol.isupper() else 39] + "."
        )
        for symbol in pattern
    )


@given(
    st.lists(st.integers(0, 6), max_size=25), st.lists(st.integers(0, 6), max_size=25)
)
def test_alignment_matches_equal_lines_in_order(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(left) & set(right))
    assert len(patience_diff(left, left)) == len(left)


@given(*[st.lists(st.integers(0, 30), unique=True)] * 2)
def test_alignment_of_unique_lines_matches_lcs_length(left, right):
    assert len(patience_diff(left, right)) == _lcs_length(left, right)


def test_alignment_prefers_unique_line_over_repeated_lines():
    assert patience_diff([1, 0, 0, 0], [0, 0, 0, 1]) == [(0, 3)]


def test_deduplication_matches_hand_computed_examples(spark):
    cases = {
        "the first holder keeps everything": ("AaB bCc", "AaB bCc"),
        "a whole copy keeps its blank line": ("AaB bCc", " "),
        "an edited copy keeps its edits": ("ADBbEc", "DE"),
        "one shared short line is chance": ("FaG", "FaG"),
        "scattered short lines in order add up": ("aHbIc", "HI"),
        "out of order they do not": ("cJbKa", "cJbKa"),
        "moved and doubled blocks go too": ("CLAMA", "LM"),
        "several partners each take their part": ("FNJ", "N"),
        "repeats within a document stay": ("OPO", "OPO"),
    }
    docs = create_documents(
        spark,
        [
            (doc_id, _build_text(before), None, name)
            for doc_id, (name, (before, _)) in enumerate(cases.items())
        ],
    )
    actual = dict(remove_copied_lines(docs).select("source", "text").collect())
    assert actual == {name: _build_text(after) for name, (_, after) in cases.items()}


def test_removes_frequent_lines_only_when_overlap_is_long_enough(spark, as_if_large):
    def build_unique_line(doc_id: int, idx: int) -> str:
        return generate_text((doc_id, idx), 30)

    def build_page(doc_id: int, shared_lines: list[str]) -> str:
        return "\n".join(
            [
                _build_text("x"),
                build_unique_line(doc_id, 0),
                *shared_lines,
                build_unique_line(doc_id, 1),
            ]
        )

    rows = [
        (doc_id, build_page(doc_id, [_build_text("abc")] if doc_id >= 100 else []))
        for doc_id in range(400)
    ]
    expected = [
        (
            doc_id,
            (
                text
                if doc_id <= 100
                else f"{build_unique_line(doc_id, 0)}\n{build_unique_line(doc_id, 1)}"
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        remove_copied_lines(create_documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("section_lines", [4, 512])
def test_removes_duplicate_runs_and_keeps_first_occurrences(spark, section_lines):
    rng = random.Random(4)
    symbols = "abcdefAghijklBmnopqrCstuvwxyzDEFGH"
    raw_patterns = (
        "".join(
            symbols[pos : pos + rng.randint(1, 6)]
            for pos in rng.sample(range(len(symbols)), 4)
        )
        for _ in range(70)
    )
    patterns = ["".join(dict.fromkeys(raw_pattern)) for raw_pattern in raw_patterns]
    docs = create_documents(
        spark,
        [(doc_id, _build_text(pattern)) for doc_id, pattern in enumerate(patterns)],
    )
    for row in remove_copied_lines(
        docs, max_holders=12, section_lines=section_lines
    ).collect():
        pattern, earlier_patterns = patterns[row.doc_id], " ".join(
            patterns[: row.doc_id]
        )
        assert all(pattern[idx] in earlier_patterns for idx in row.removed_lines)
        assert row.text == _build_text(
            "".join(
                symbol
                for idx, symbol in enumerate(pattern)
                if idx not in row.removed_lines
            )
        )
        for start in range(len(pattern)):
            ends = [
                end
                for end in range(start + 1, len(pattern) + 1)
                if end - start >= 3 or not pattern[start:end].islower()
            ]
            if ends and pattern[start : ends[0]] in earlier_patterns:
                assert set(range(start, ends[0])) <= set(row.removed_lines)


def test_removes_non_contiguous_duplicates_regardless_of_source_frequency(spark):
    exact_copies = [_build_text("AaBbCc")] * 60
    edited_copies = [
        f"{_build_text('dDeEf')}\n{generate_text(copy, 30)}" for copy in range(60)
    ]
    cases = {
        "aHbIc": "HI",
        "dJeKf": "JK",
        "gL": "gL",
        "hM": "hM",
        "iN": "iN",
        "gOhPi": "gOhPi",
        "gQhRi": "QR",
    }
    deduped = remove_copied_lines(
        create_documents(
            spark,
            enumerate([*exact_copies, *edited_copies, *map(_build_text, cases)], -120),
        )
    )
    assert_same_rows(
        deduped.filter("doc_id >= 0").select("doc_id", "text"),
        list(enumerate(map(_build_text, cases.values()))),
    )


@pytest.mark.parametrize("max_holders", [1, 50, 1000])
def test_removed_lines_match_brute_force_search(spark, max_holders):
    rng = random.Random(9)
    lines = [
        char * rng.choice([9, 14, 22, 35, 60, 110]) for char in "abcdefghijklmnopqrst"
    ]
    texts = [rng.sample(lines, rng.choice([2, 3, 4, 6, 13])) for _ in range(170)]
    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(texts):
        subsequences = {
            subsequence
            for count in range(len(doc_lines))
            for subsequence in combinations(doc_lines, count + 1)
        }
        duplicates = {
            line
            for subsequence in subsequences & seen
            if sum(map(len, subsequence)) >= 100
            for line in subsequence
        }
        expected.append((doc_id, sorted(map(doc_lines.index, duplicates))))
        seen |= subsequences
    deduped = remove_copied_lines(
        create_documents(spark, enumerate(map("\n".join, texts))),
        max_holders=max_holders,
    )
    assert_same_rows(deduped.select("doc_id", "removed_lines"), expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = dict(edge_case_texts())[904]
    copies = [
        (1000, "new\n" + long_text.replace("\n", " \r\n")),
        *[(None, "mine\n" + dict(edge_case_texts())[905])] * 2,
    ]
    docs = with_conflicting_columns(
        create_documents(spark, edge_case_texts() + copies), "removed_lines"
    )
    deduped = remove_copied_lines(docs)
    expected_copies = [
        (doc_id, first_line, len(text) - len(first_line))
        for doc_id, text in copies
        for first_line in text.split("\n")[:1]
    ]
    assert_same_rows(
        deduped.select("doc_id", "text", "removed_chars"),
        [(*row, 0) for row in edge_case_texts()] + expected_copies,
    )
    assert_conflicting_columns_preserved(deduped)
    assert remove_copied_lines(docs.limit(0)).isEmpty()


def test_long_sample_lines_are_kept_only_in_first_document(spark, larger_dir):
    def get_doc_ids_by_long_line(df) -> dict[str, set[int]]:
        doc_ids_by_line: dict[str, set[int]] = {}
        for row in df.collect():
            for line in map(str.strip, row.text.split("\n")):
                if len(line) >= 100:
                    doc_ids_by_line.setdefault(line, set()).add(row.doc_id)
        return doc_ids_by_line

    before = get_doc_ids_by_long_line(read_corpus_table(spark, larger_dir, "documents"))
    assert (
        get_doc_ids_by_long_line(copied_lines(spark, larger_dir))
        == {line: {min(ids)} for line, ids in before.items()}
        != before
    )
