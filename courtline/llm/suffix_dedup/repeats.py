"""Find exact repeats in sorted suffixes without comparing all pairs in a group.

Two anchors share an identical window if their forward and backward match lengths sum to at least the
window length. The longest common prefix (LCP) intervals of the sorted suffixes form a tree. Moving up the
tree shortens the forward match, so a new candidate matters only if its backward match is longer. Only
neighbors in the sort order of the reversed preceding bytes need checking, and small-to-large merging
of subtrees means each suffix is inserted only O(log n) times.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

from courtline.llm.suffix_dedup.anchors import AnchorSelector
from courtline.llm.suffix_dedup.runs import Suffix, common_prefix

Span = tuple[int, int, int, int]


def suffix_span(suffix: Suffix, backward_length: int, forward_length: int) -> Span:
    """Return the document key and the byte range extending the given lengths before and after the suffix's position."""
    return (
        suffix.doc,
        suffix.variant,
        suffix.place - backward_length,
        suffix.place + forward_length,
    )


def find_repeated_spans(
    sorted_suffixes: Iterable[tuple[int, Suffix]], selector: AnchorSelector
) -> Iterator[Span]:
    """For each suffix with repeated windows, yield the single span that they cover."""
    window_length = selector.length
    core_length = selector.core
    match_extents: dict[Suffix, tuple[int, int]] = {}

    def merge_subtrees(
        larger: list[Suffix], smaller: list[Suffix], forward_length: int
    ) -> list[Suffix]:
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        for suffix in smaller:
            index = bisect_left(larger, suffix.behind, key=lambda other: other.behind)
            for neighbor in larger[max(0, index - 1) : index + 1]:
                backward_length = common_prefix(suffix.behind, neighbor.behind)
                if backward_length + forward_length >= window_length:
                    for matched_suffix in (suffix, neighbor):
                        max_backward, max_forward = match_extents.get(
                            matched_suffix, (0, forward_length)
                        )
                        match_extents[matched_suffix] = (
                            max(max_backward, backward_length),
                            max_forward,
                        )
            larger.insert(index, suffix)
        return larger

    subtree_stack: list[tuple[int, list[Suffix]]] = []
    subtree: list[Suffix] = []
    for lcp, suffix in chain(sorted_suffixes, [(0, None)]):
        while subtree_stack and subtree_stack[-1][0] >= lcp:
            depth, sibling = subtree_stack.pop()
            subtree = merge_subtrees(sibling, subtree, depth)
        if lcp >= core_length:
            subtree_stack.append((lcp, subtree))
        elif match_extents:
            yield from (
                suffix_span(matched_suffix, *extent)
                for matched_suffix, extent in match_extents.items()
            )
            match_extents.clear()
        subtree = [suffix]
