"""Feature extraction for the block labeller: tag path, hashed words, length, link density and nesting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from courtline.llm.buffers import HASH_MULTIPLIER, compute_offsets, sliding_uint64_view
from courtline.llm.html_extraction.blocks import FLAG_BITS, Block

WORD_BUCKETS = 64

_FLAG_BYTES = (3 * FLAG_BITS + 7) // 8
_NUM_NUMERIC_FEATURES = 7
NUM_FEATURES = 8 * _FLAG_BYTES + WORD_BUCKETS + _NUM_NUMERIC_FEATURES


def _hashed_word_counts(texts: Sequence[str]) -> np.ndarray:
    """Build a hashed bag of words for each text, using the first eight bytes of each lowercased word."""
    encoded = [text.encode() for text in texts]
    joined = b" ".join([*encoded, b""]).lower()
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    unused_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    prefixes = sliding_uint64_view(joined)[starts] << unused_bits >> unused_bits
    buckets = (prefixes * HASH_MULTIPLIER >> 32).astype(np.int64) * WORD_BUCKETS >> 32
    num_words = np.diff(
        np.searchsorted(starts, compute_offsets(encoded, 1)[0]), append=len(starts)
    )
    flat_idx = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, num_words) + buckets
    return (
        np.bincount(flat_idx, minlength=len(texts) * WORD_BUCKETS)
        .reshape(-1, WORD_BUCKETS)
        .astype(np.float32)
    )


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Encode one or more blocks as vectors of ``NUM_FEATURES`` values, scaled to roughly [0, 1]."""
    texts, paths, leaves, nearest_cues, depths, num_closed, link_densities = zip(
        *blocks
    )
    flags = b"".join(
        ((path << FLAG_BITS | leaf) << FLAG_BITS | cues).to_bytes(_FLAG_BYTES, "big")
        for path, leaf, cues in zip(paths, leaves, nearest_cues)
    )
    counts = _hashed_word_counts(texts)
    num_words = counts.sum(axis=1)
    num_closed = np.array(num_closed)
    numeric_features = [
        np.minimum(np.log(num_words) / 4, 1.25),
        link_densities,
        [text[-1] in ".!?。" for text in texts],
        np.minimum(depths, 12) / 8,
        num_closed > 0,
        num_closed > 1,
        num_closed > 2,
    ]
    parts = [
        np.unpackbits(np.frombuffer(flags, np.uint8)).reshape(len(texts), -1),
        np.sqrt(counts / num_words[:, None]),
    ]
    return np.concatenate(
        [*parts, np.transpose(numeric_features)], axis=1, dtype=np.float32
    )
