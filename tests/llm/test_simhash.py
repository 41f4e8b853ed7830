"""Check SimHash fingerprints against a bitwise majority vote, and clusters against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from courtline.llm.queries import read_corpus_table, simhash_groups
from courtline.llm.simhash import (
    _block_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents,
    edge_case_texts,
    generate_text,
    create_multi_file_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _reference_simhash(text: str | None) -> int:
    tokens = words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _find_connected_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _find_pairs_within_radius(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def _brute_force_clusters(rows) -> list[tuple]:
    hashed_docs = [(doc_id, _reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {bits for _, bits in hashed_docs}
    components = _find_connected_components(
        fingerprints, _find_pairs_within_radius(fingerprints, 4)
    )
    docs_with_id = [
        (doc_id, bits) for doc_id, bits in hashed_docs if doc_id is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in docs_with_id
                    if other_bits in components[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in hashed_docs
    ]


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**4, 10**7]))
def test_fingerprints_within_radius_match_on_a_block_mask_at_any_scale(
    flipped_bits, num_buckets
):
    masks = _block_masks(4, num_buckets)
    assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() >= num_buckets for mask in masks)


@pytest.mark.parametrize("radius, lane_size", [(4, 8192), (4, 60), (7, 200)])
def test_edges_yield_same_connected_components_as_all_pairs(
    spark, as_if_large, radius, lane_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
            )
        )
    dense_cluster = [
        fingerprints[5] ^ 1 << i ^ 1 << j for i, j in combinations(range(40), 2)
    ]
    nodes = {_to_signed_int64(bits) for bits in fingerprints + dense_cluster}
    edges = build_fingerprint_edges(
        create_multi_file_table(spark, zip(nodes), "fingerprint long"),
        len(nodes),
        radius,
        lane_size,
    ).collect()
    pairs = _find_pairs_within_radius(nodes, radius)
    assert _find_connected_components(nodes, edges) == _find_connected_components(
        nodes, pairs
    )
    assert len(edges) / 2 < len(pairs) / 5


def test_handles_edge_cases_near_duplicates_and_conflicting_columns(spark):
    original = generate_text("original", 600).split()
    edited = [
        (10 + count, " ".join(["changed"] * (count * 3) + original[count * 3 :]))
        for count in range(12)
    ]
    rows = [
        *edge_case_texts(),
        *edited,
        (1, "One Two"),
        (2, " one\ttwo\n"),
        (3, "É"),
        (4, "é"),
        (5, "a b c d e"),
    ]
    docs_df = with_conflicting_columns(create_documents(spark, rows), "fingerprint")
    expected = _brute_force_clusters(rows)
    assert_same_rows(
        near_duplicate_groups(docs_df),
        [
            (doc_id, _to_signed_int64(bits), cluster_id)
            for doc_id, bits, cluster_id in expected
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {
            row
            for row, (doc_id, _, cluster_id) in zip(rows, expected)
            if doc_id == cluster_id
        },
    )
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in _brute_force_clusters(rows)
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)
