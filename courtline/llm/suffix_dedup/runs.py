"""Front coding for sorted runs of suffixes, and a k-way merge using an LCP-aware loser tree."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import zstandard

_ENTRY_FORMAT = "<HHHqqi"
_ENTRY_BYTES = struct.calcsize(_ENTRY_FORMAT)
_EXHAUSTED = (-1, None)


class Suffix(NamedTuple):
    """A suffix starting at offset ``place`` in a document.

    ``ahead`` holds the bytes from that offset on. ``behind`` holds the preceding bytes of its
    windows, in reverse order.
    """

    ahead: bytes
    behind: bytes
    doc: int
    variant: int
    place: int


def common_prefix(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the longest common prefix (LCP) length, assuming the first ``start`` bytes already match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[start:end], "big") ^ int.from_bytes(
        right[start:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def encode_run(sorted_suffixes: Iterable[Suffix]) -> bytes:
    """Front-code and compress a run, storing each suffix as its LCP with the previous one plus the remaining bytes."""
    chunks, previous = [], b""
    for ahead, behind, doc, variant, offset in sorted_suffixes:
        lcp = common_prefix(previous, ahead)
        header = struct.pack(
            _ENTRY_FORMAT, lcp, len(ahead) - lcp, len(behind), doc, variant, offset
        )
        chunks += (header, ahead[lcp:], behind[::-1])
        previous = ahead
    return zstandard.compress(b"".join(chunks), 1)


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a run into ``(lcp, suffix)`` pairs, where ``lcp`` is relative to the previous suffix."""
    data = zstandard.decompress(run)
    cursor = 0
    ahead = b""
    while cursor < len(data):
        lcp, tail_len, behind_len, doc, variant, offset = struct.unpack_from(
            _ENTRY_FORMAT, data, cursor
        )
        tail_end = cursor + _ENTRY_BYTES + tail_len
        ahead = ahead[:lcp] + data[tail_end - tail_len : tail_end]
        cursor = tail_end + behind_len
        yield lcp, Suffix(ahead, data[tail_end:cursor][::-1], doc, variant, offset)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge decoded runs into one (Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017).

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the path
    of the last output, every LCP is therefore relative to that output, as is the stored LCP of its
    successor. The suffix with the longer LCP sorts first. Bytes are only compared on a tie,
    starting after the known common prefix.
    """
    if not runs:
        return
    num_runs = len(runs)
    heads: list[Suffix | None] = [None] * num_runs
    losers: list[tuple[int, int] | None] = [None] * num_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Propagate a run's next suffix to the root. During tree construction, return None at the first empty node."""
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = num_runs + run
        while node := node >> 1:
            if losers[node] is None:
                losers[node] = (run, lcp)
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp >= 0:
                key = heads[run].ahead
                other_key = heads[other_run].ahead
                pair_lcp = common_prefix(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = (other_run, pair_lcp)
        return run, lcp

    winner, lcp = [advance(run) for run in range(num_runs)][-1]
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
