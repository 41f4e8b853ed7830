"""Test chat windows against a sequential reference packer and verify exact round trips, using synthetic data."""

from __future__ import annotations

import random
from hashlib import sha256
from html import escape

import pytest
from pyspark.sql.functions import length

from courtline.llm.chat_format import (
    MARKER_TOKENS,
    digest_conversations,
    format_conversations,
    parse_windows,
)
from tests.llm.corpora import (
    generate_text,
    uses_python_workers,
    create_multi_file_table,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    override_settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPING_CASES = [
    "</turn>\n<turn assistant>",
    "&amp;lt; &",
    "\\### 100%s",
    "😀\n\r",
    "",
    ">",
]


def _expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    targets = "".join(text for role, text in turns if role == "assistant")
    turns_hash, targets_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, targets)
    )
    return conv_id, len(turns), turns_hash, len(targets), targets_hash


def _actual_digests(windows):
    return digest_conversations(windows).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def _generate_conversation(seed: int, n_turns: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    messages = [
        generate_text((seed, turn), rng.choice([1, 3, 6, 10, 40]))
        + rng.choice(ESCAPING_CASES)
        for turn in range(n_turns)
    ]
    system = [("system", "Be <brief>.")] * (seed % 2)
    return system + [
        (("user", "assistant")[turn % 2], text) for turn, text in enumerate(messages)
    ]


def _pack_turns_reference(
    turns: list[tuple[str, str]], budget: int, history_budget: int
) -> list[tuple[int, str]]:
    def count_tokens(indices) -> int:
        return sum(len(turns[idx][1]) + MARKER_TOKENS for idx in indices)

    windows: list[tuple[int, list[int]]] = []
    for idx in range(len(turns)):
        if windows and count_tokens([*windows[-1][1], idx]) <= budget:
            windows[-1][1].append(idx)
            continue
        system, first = [0] if idx and turns[0][0] == "system" else [], idx
        while first > len(system) and count_tokens(range(first - 1, idx)) <= min(
            history_budget, budget - count_tokens([*system, idx])
        ):
            first -= 1
        windows.append((idx + 1, [*system, *range(first, idx + 1)]))
    rendered = [
        f"<turn {role}>{escape(text, quote=False)}</turn>\n" for role, text in turns
    ]
    return [
        (first, "".join(rendered[idx] for idx in indices)) for first, indices in windows
    ]


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "b<"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    turns = create_multi_file_table(
        spark, [(1, idx, *turn) for idx, turn in enumerate(messages)], TURNS_SCHEMA
    )
    first, second = (
        parse_windows(format_conversations(turns, 21, 11, length))
        .orderBy("first_turn")
        .collect()
    )
    system = "<turn system>S</turn>\n"
    overlap = "<turn assistant>b&lt;</turn>\n<turn user>c</turn>\n"
    assert first.text == f"{system}<turn user>a</turn>\n{overlap}"
    assert second.text == f"{system}{overlap}<turn assistant>d</turn>\n"
    assert [
        (window.first_turn, window.n_tokens, window.n_repeated, window.loss_text)
        for window in (first, second)
    ] == [
        (1, 21, 0, "b<"),
        (5, 21, 3, "d"),
    ]
    assert [second.text[span.start : span.end] for span in second.loss_spans] == ["d"]


def test_windows_match_sequential_packer(spark):
    conversations = {
        seed: _generate_conversation(seed, seed % 19 + 1) for seed in range(60)
    }
    turns = create_multi_file_table(
        spark,
        [
            (seed, idx, *turn)
            for seed, messages in conversations.items()
            for idx, turn in enumerate(messages)
        ],
        TURNS_SCHEMA,
    )
    windows = format_conversations(turns, 220, 90, length)
    expected = [
        (seed, *window)
        for seed, messages in conversations.items()
        for window in _pack_turns_reference(messages, 220, 90)
    ]
    assert_same_rows(windows.select("conv_id", "first_turn", "text"), expected)
    assert not uses_python_workers(digest_conversations(windows))


@pytest.mark.parametrize("mode", [{}, LARGE_DATA_SETTINGS])
def test_long_conversation_round_trips_across_sections_and_slices(spark, mode):
    conversations = {
        1: _generate_conversation(1, 1500),
        2: _generate_conversation(2, 5),
    }
    turns = create_multi_file_table(
        spark,
        [
            (seed, idx, *turn)
            for seed, messages in conversations.items()
            for idx, turn in enumerate(messages)
        ],
        TURNS_SCHEMA,
    )
    with override_settings(spark, mode):
        windows = format_conversations(turns, 200, 80, length)
        assert_same_rows(
            _actual_digests(windows),
            [
                _expected_digests(*conversation)
                for conversation in conversations.items()
            ],
        )
        for window in (
            parse_windows(windows).filter("conv_id = 1 AND first_turn > 2").collect()
        ):
            assert window.text.startswith("<turn system>Be &lt;brief&gt;.</turn>\n")
            assert window.n_tokens <= 200 or (
                window.over_budget and len(window.turns) == window.n_repeated == 1
            )
            prev_turn_tokens, first_turn_tokens = (
                len(conversations[1][window.first_turn - offset][1]) + MARKER_TOKENS
                for offset in (2, 1)
            )
            assert (window.n_repeated > 1) == (
                prev_turn_tokens <= min(80, 200 - 15 - first_turn_tokens)
            )


def test_slicing_preserves_windows_with_null_conv_id_and_late_system_turns(spark):
    messages = [
        *_generate_conversation(2, 150),
        ("system", "first"),
        *_generate_conversation(4, 150),
        ("system", "second"),
        *_generate_conversation(6, 150),
    ]
    turns = create_multi_file_table(
        spark, [(None, idx, *turn) for idx, turn in enumerate(messages)], TURNS_SCHEMA
    )
    unsliced = (
        format_conversations(turns, 200, 80, length)
        .select("first_turn", "text")
        .collect()
    )
    assert all(
        text.startswith("<turn system>first</turn>")
        for first_turn, text in unsliced
        if first_turn > 151
    )
    with override_settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            format_conversations(turns, 200, 80, length).select("first_turn", "text"),
            unsliced,
        )


def test_formatting_and_auditing_short_conversations_uses_one_shuffle(spark):
    rows = [
        (seed, idx, *turn)
        for seed in range(20)
        for idx, turn in enumerate(_generate_conversation(seed, 4))
    ]
    audit = digest_conversations(
        format_conversations(create_multi_file_table(spark, rows, TURNS_SCHEMA))
    )
    assert get_physical_plan(audit).count("Exchange hashpartitioning") == 1


def test_edge_case_rows_round_trip(spark):
    long_text = generate_text("long", 80_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        *[(1, 2, "assistant", "twice")] * 2,
        (1, 2, "assistant", "tie"),
        (1, -1, "a>b <", "first"),
        (None, 0, "user", "nobody"),
        (None, 1, "system", long_text),
        (None, 2, "system", "again"),
        (None, 3, "assistant", long_text),
    ]
    ordered_turns = [
        ("a>b <", "first"),
        ("assistant", "tie"),
        *[("assistant", "twice")] * 2,
        ("", ""),
        ("assistant", "last"),
    ]
    turns = with_conflicting_columns(
        create_multi_file_table(spark, rows, TURNS_SCHEMA),
        "tokens",
        "number",
        "conversation",
    )
    assert_same_rows(
        _actual_digests(format_conversations(turns)),
        [
            _expected_digests(1, ordered_turns),
            _expected_digests(None, [row[2:] for row in rows[-4:]]),
        ],
    )
    assert _actual_digests(format_conversations(turns.limit(0))).isEmpty()
