"""Helpers for processing text within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_arrow_values(values: pa.Array) -> Iterator:
    """Lazily convert an Arrow array to Python values to avoid holding a second copy in memory."""
    return (value.as_py() for value in values)


def chunk_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its total size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def compute_offsets(
    parts: Sequence[Sized], separator_length: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each part when joined with a separator of the given length."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + separator_length) - separator_length
    return ends - sizes, ends


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a sliding view of the little-endian uint64 at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
