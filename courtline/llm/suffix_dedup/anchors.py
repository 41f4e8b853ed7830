"""Select a sparse set of suffixes covering all substrings of a given length, using minimizers (Roberts et al., 2004).

Every *window* of that length has an *anchor*: the position with the lowest hash among its leading
positions. The choice depends only on the window's bytes, so equal windows get the same anchor, and
adjacent windows usually share one. An anchor's *core* is the bytes covered by all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

from courtline.llm.buffers import (
    HASH_MULTIPLIER,
    compute_offsets,
    chunk_by_size,
    sliding_uint64_view,
)

MIN_LENGTH = 16

_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64(2**24 - 1)


class Anchors(NamedTuple):
    """Parallel arrays holding each anchor's position, the start and end offsets of its windows, and its core hash."""

    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cores: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not MIN_LENGTH <= self.length < 2**16:
            raise ValueError(f"The length must be from {MIN_LENGTH} to 65535 bytes.")

    @property
    def choices(self) -> int:
        """Number of candidate positions per window: a power of two that leaves at least a third of it as the core."""
        return 1 << (2 * self.length // 3).bit_length() - 1

    @property
    def core(self) -> int:
        return self.length - self.choices + 1

    def scan(self, texts: Iterable[tuple[Any, bytes]]) -> Iterator[tuple[Any, Anchors]]:
        """Yield the anchors of (key, text) pairs. Long texts are yielded in several segments with no window in common."""
        keyed_segments = (
            (key, offset, text[offset : offset + _CHUNK_BYTES + self.length - 1])
            for key, text in texts
            for offset in range(0, len(text) - self.length + 1, _CHUNK_BYTES)
        )
        for chunk in chunk_by_size(
            keyed_segments, _CHUNK_BYTES, lambda item: len(item[2])
        ):
            keys, offsets, segments = zip(*chunk)
            yield from zip(keys, self._scan_parts(segments, np.array(offsets)))

    def _scan_parts(
        self, segments: tuple[bytes, ...], offsets: np.ndarray
    ) -> Iterator[Anchors]:
        words = sliding_uint64_view(b"".join(segments))
        minimizers = words * HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            len(words), dtype=np.uint64
        )
        for level in range(self.choices.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )

        segment_starts, segment_ends = compute_offsets(segments)
        window_start_limits = segment_ends - self.length + 1
        is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
        is_boundary[segment_starts] = is_boundary[window_start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_ids = np.searchsorted(segment_ends, boundaries[:-1], side="right")
        in_bounds = boundaries[:-1] < window_start_limits[segment_ids]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] + self.length - 1
        segment_ids = segment_ids[in_bounds]
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)

        core_hashes = np.zeros(len(positions), np.uint64)
        for byte_offset in [*range(0, self.core - 8, 8), self.core - 8]:
            core_hashes = (
                core_hashes ^ words[positions + byte_offset]
            ) * HASH_MULTIPLIER
            core_hashes ^= core_hashes >> 29
        anchor_table = np.stack([positions, starts, ends, core_hashes.view(np.int64)])
        anchor_table[:3] += (offsets - segment_starts)[segment_ids]
        split_indices = np.searchsorted(
            segment_ids, np.arange(len(segments) + 1)
        ).tolist()
        return (
            Anchors(*anchor_table[:, low:high])
            for low, high in zip(split_indices, split_indices[1:])
        )
