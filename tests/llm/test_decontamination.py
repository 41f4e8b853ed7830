"""Test the q-gram filter and banded alignment against full alignment of every passage with every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from courtline.llm.decontamination import MatchTolerance, find_benchmark_leaks
from courtline.llm.line_dedup import remove_copied_lines
from courtline.llm.queries import benchmark_leaks, read_corpus_table
from courtline.sources.scratch import materialize
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents,
    edge_case_texts,
    generate_text,
    create_multi_file_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def _normalize_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower())


def _min_edit_distance(item: str, size: int, text: str) -> int:
    """Return the minimum edit distance between any `size`-character passage of `item` and any substring of `text`."""
    passages = np.lib.stride_tricks.sliding_window_view(
        np.array(list(map(ord, item))), size
    )
    text_codes = np.array(list(map(ord, text)))[:, None]
    offsets = np.arange(len(text) + 1, dtype=np.int16)[:, None]
    costs = np.zeros((len(text) + 1, len(passages)), np.int16)
    for passage_codes in passages.T:
        candidate_costs = np.vstack(
            [
                costs[0] + 1,
                np.minimum(costs[1:] + 1, costs[:-1] + (text_codes != passage_codes)),
            ]
        )
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return int(costs.min())


def _corrupt_text(text: str, edits: int, rng: random.Random) -> str:
    """Corrupt the text with random substitutions, insertions and deletions."""
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["q", "q" + text[pos], ""]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "tolerance, block_chars, hits_at_once",
    [(MatchTolerance(), 10**6, 10**6), (MatchTolerance(60, 0.15, 20, 4), 500, 50)],
)
def test_leaks_match_full_alignment(
    spark, monkeypatch, tolerance, block_chars, hits_at_once
):
    monkeypatch.setattr("courtline.llm.decontamination._HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr("courtline.llm.decontamination._CHUNK_CHARS", 3 * hits_at_once)
    rng = random.Random(7)
    items = [generate_text(("item", count), count) for count in (6, 11, 17, 30, 45)] + [
        "ba " * 40 + "ba"
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        corrupted = _corrupt_text(item, rng.randint(0, len(item) // 4), rng)
        texts.append(
            f"{generate_text(seed, seed % 3 * 9)} {corrupted} {generate_text(-seed, seed % 4 * 5)}".strip()
        )

    def find_matches(
        max_chars: int, max_edit_ratio: float
    ) -> dict[tuple[int, int], int]:
        min_edits = {}
        for item_id, item in enumerate(items):
            size = min(len(item), max_chars)
            budget = min(
                int(size * max_edit_ratio + 1e-9), (size + 1) // tolerance.q - 2
            )
            for doc_id, text in enumerate(texts):
                if (
                    edits := _min_edit_distance(item, size, _normalize_text(text))
                ) <= budget:
                    min_edits[doc_id, item_id] = edits
        return min_edits

    passages = find_matches(tolerance.passage_chars, tolerance.edit_share)
    quotes = find_matches(tolerance.quote_chars, tolerance.edit_share)
    verbatim = find_matches(tolerance.verbatim_chars, 0)
    expected = [
        (*pair, edits) for pair, edits in (passages | quotes | verbatim).items()
    ]
    assert 40 < len(passages) < 140 and len(passages) < len(expected) < len(texts)

    result = find_benchmark_leaks(
        create_documents(spark, enumerate(texts)),
        create_multi_file_table(spark, enumerate(items), ITEMS_SCHEMA),
        tolerance,
        block_chars,
    )
    assert_same_rows(
        result.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(60, 0.15, 20, 4), MatchTolerance(edit_share=0)],
)
def test_detects_verbatim_excerpt_at_any_offset(spark, tolerance):
    item = generate_text("item", 70)
    size = tolerance.passage_chars
    excerpts = [item[start : start + size] for start in range(len(item) - size + 1)]
    docs = create_documents(
        spark,
        enumerate(
            [*excerpts, *[f"{'1' * 40}{excerpt}{'2' * 40}" for excerpt in excerpts]]
        ),
    )
    result = find_benchmark_leaks(
        docs, create_multi_file_table(spark, [(1, item)], ITEMS_SCHEMA), tolerance
    )
    assert result.where("contaminated").count() == 2 * len(excerpts)


def test_full_edit_budget_applies_at_any_offset(spark):
    item = generate_text("item", 220).replace(" ", "")

    def corrupt_excerpt(start: int, positions: range) -> str:
        """Build a padded excerpt with a digit substituted at each of the given positions."""
        excerpt = "".join(
            "0" if pos in positions else char
            for pos, char in enumerate(item[start : start + 100])
        )
        return f"{'1' * 40}{excerpt}{'2' * 40}"

    starts = range(len(item) - 99)
    within_budget = [
        (start, corrupt_excerpt(start, range(5, 100, 10))) for start in starts
    ]
    over_budget = [
        (-1 - start, corrupt_excerpt(start, range(4, 100, 9))) for start in starts
    ]
    result = find_benchmark_leaks(
        create_documents(spark, within_budget + over_budget),
        create_multi_file_table(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert_same_rows(
        result.where("contaminated").select("doc_id"), [(start,) for start in starts]
    )


def test_detects_partial_item_after_line_deduplication(spark):
    items = {
        size: f"{generate_text(('item', size), 30)}\n{generate_text(('end', size), 30)[: size - 1]}a"
        for size in (32, 51, 80)
    }
    rows = [
        (base_id + size, f"{item} {generate_text(base_id + size, 20)}")
        for base_id in (0, 100)
        for size, item in items.items()
    ]
    deduped = materialize(remove_copied_lines(create_documents(spark, rows)))
    result = find_benchmark_leaks(
        deduped.where("doc_id > 100"),
        create_multi_file_table(spark, items.items(), ITEMS_SCHEMA),
    )
    assert_same_rows(
        result.select("removed_lines", "leaks.item_id"),
        [([0], [size]) for size in items],
    )


def test_leaks_can_be_filtered_directly_after_line_deduplication(spark):
    first_line = generate_text("opening", 30)
    last_line = generate_text("ending", 10)
    item = f"{first_line}\n{last_line}"
    deduped = remove_copied_lines(
        create_documents(
            spark,
            [
                (1, first_line),
                (2, item),
                (3, f"{first_line}\n{generate_text('own', 10)}"),
            ],
        )
    )
    result = find_benchmark_leaks(
        deduped, create_multi_file_table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert_same_rows(
        result.where("contaminated").select("doc_id", "text"),
        [(1, first_line), (2, last_line)],
    )


def test_multi_block_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [(item_id, generate_text(("item", item_id), 200)) for item_id in range(6)]
    contaminated_rows = [
        (item_id, item[380 + 20 * item_id :][:40]) for item_id, item in items
    ]
    docs = create_documents(spark, contaminated_rows + edge_case_texts())
    benchmark = create_multi_file_table(spark, items, ITEMS_SCHEMA)
    with monkeypatch.context() as patched:
        for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patched.setattr(
                type(benchmark),
                action,
                lambda *_: pytest.fail("Rows left the cluster."),
            )
        result = find_benchmark_leaks(docs, benchmark, block_chars=3000)
    expected = [(doc_id, [doc_id]) for doc_id, _ in contaminated_rows] + [
        (doc_id, []) for doc_id, _ in edge_case_texts()
    ]
    assert_same_rows(result.select("doc_id", "leaks.item_id"), expected)
    assert "BroadcastNestedLoopJoin" not in get_physical_plan(result)


def test_handles_casing_punctuation_excerpts_and_edge_cases(spark):
    item = generate_text("item", 70)
    greek = generate_text("greek", 20, ["σο", "φος", "κα", "λη"])
    benchmark = create_multi_file_table(
        spark,
        [(1, item), (1, item), (None, greek), (2, None), (3, ""), (4, "ba be")],
        ITEMS_SCHEMA,
    )
    padding = generate_text("padding", 90_000)
    contaminated_rows = [
        (1, "İ😀 " + item + " end"),
        (2, item.upper().replace(" ", ",\n ")),
        (3, f"{padding} {item[130:290]}"),
        *[(4, greek.upper())] * 2,
        (5, item[:60]),
        (6, item[60:110]),
    ]
    clean_rows = [
        *edge_case_texts(),
        (7, " ".join(reversed(item.split()))),
        (8, item[:29]),
        (9, item[60:89]),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, contaminated_rows + clean_rows), "leaks", "contaminated"
    )
    result = find_benchmark_leaks(docs, benchmark)
    expected = [
        (doc_id, True, [None if doc_id == 4 else 1]) for doc_id, _ in contaminated_rows
    ]
    expected += [(doc_id, False, []) for doc_id, _ in clean_rows]
    assert_same_rows(result.select("doc_id", "contaminated", "leaks.item_id"), expected)
    assert tuple(result.where("doc_id = 1").first().leaks[0]) == (
        1,
        0,
        3,
        3 + len(item),
    )
    assert "Exchange" not in get_physical_plan(result)
    assert_conflicting_columns_preserved(result)
    assert find_benchmark_leaks(docs, benchmark.limit(0)).where(
        "NOT contaminated"
    ).count() == len(expected)
    assert find_benchmark_leaks(docs.limit(0), benchmark).isEmpty()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, larger_dir
):
    items = [
        _normalize_text(row.text).strip()
        for row in read_corpus_table(spark, larger_dir, "benchmark").collect()
    ]
    texts = [
        (row.doc_id, _normalize_text(row.text))
        for row in read_corpus_table(spark, larger_dir, "documents").collect()
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, larger_dir).select("doc_id", "contaminated"), expected
    )
