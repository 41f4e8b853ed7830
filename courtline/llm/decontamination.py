"""Detect benchmark contamination in a corpus by approximate string matching with a q-gram filter.

If a passage of m characters occurs with at most k edits, then at least m - q + 1 - kq of its
q-grams are preserved, on k + 1 adjacent diagonals of the alignment matrix (Jokinen and Ukkonen, 1991;
Rasmussen, Stoye and Myers, 2006). Shared q-grams are counted in every such band of an item. Bands
that meet the threshold are scanned with a sliding window, and each passage that meets it on its own is
verified by alignment. The filter therefore has no false negatives, and no match exceeds the edit budget.

The benchmark is normalized on the executors and sent to the corpus partitions in size-bounded blocks.
Matching is case-insensitive, and any run of non-alphanumeric characters counts as one space.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from courtline.llm.buffers import compute_offsets, iter_arrow_values, chunk_by_size
from courtline.llm.frames import ROW_KEY, AliasedInput
from courtline.sources.scratch import materialize_with_metrics

BLOCK_CHARS = 2_000_000

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "edits": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
_SEGMENTS_SCHEMA = pa.schema({"item_id": pa.int64(), "folded": pa.string()})
_MATCHES_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int64(), "leaks": _LEAKS_TYPE}
)
_SPACE, _BARRIER = ord(" "), "\0"
_GRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 18
_HITS_AT_ONCE = 1 << 21
_BAND_BATCH_SIZE = 512
_PASSAGE_BATCH_SIZE = 4096
_SEGMENT_STRIDE = 400


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define a leak: a ``passage_chars`` passage of an item, with up to ``edit_share`` edited.

    A ``quote_chars`` passage with the same edit ratio also counts, as does an exact match of
    ``verbatim_chars``, such as the end of an item whose other lines were deleted. A passage may
    start anywhere in a longer item and always gets the full edit budget. Shorter items are matched whole.
    Items shorter than ``min_chars`` are skipped because they would match by chance. ``q`` is the
    q-gram length; a larger value filters faster, but the edit ratio must stay below ``1 / q``.
    """

    passage_chars: int = 100
    edit_share: float = 0.1
    min_chars: int = 24
    q: int = 8
    quote_chars: int = 48
    verbatim_chars: int = 30

    def __post_init__(self):
        if (
            not 0 < 2 * self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.edit_share * self.q < 1
        ):
            raise ValueError(
                "Needs 0 < 2q <= min_chars <= passage_chars, and an edit_share below 1/q."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edits allowed per length, capped to preserve ``q`` q-grams. Only short items hit the cap."""
        return np.minimum(
            (lengths * self.edit_share + 1e-9).astype(int), (lengths + 1) // self.q - 2
        )

    def passages(self, item_lengths: np.ndarray) -> Iterator[_PassageParams]:
        """Yield parameters for the three passage sizes, each clamped between ``min_chars`` and ``passage_chars``."""
        for size, allows_edits in (
            (self.passage_chars, True),
            (self.quote_chars, True),
            (self.verbatim_chars, False),
        ):
            lengths = np.minimum(
                item_lengths, np.clip(size, self.min_chars, self.passage_chars)
            )
            budgets = self.edit_budget(lengths) * allows_edits
            yield _PassageParams(lengths, budgets, lengths + 1 - (budgets + 1) * self.q)


class Segment(NamedTuple):
    item_id: int | None
    folded: str


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters, digits and the barrier, and maps the rest to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.where(np.strings.isalnum(codes.view("<U1")), codes, _SPACE)
    table[[ord(_BARRIER), ord("ς")]] = ord(_BARRIER), ord("σ")
    return table


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text without shifting offsets; only the dotted capital I would expand to two characters."""
    return text.replace(_BARRIER, " ").replace("İ", "I").lower()


def _normalize_text(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of a lowercased text and their original positions."""
    codes = table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    positions = np.flatnonzero(keep_mask)
    return codes.take(positions), positions


def _segment_items(
    items: Iterable[tuple[int | None, str]], tolerance: MatchTolerance
) -> Iterator[Segment]:
    """Normalize items and split long ones into overlapping segments, so every passage fits within one segment."""
    table = _build_normalization_table()
    overlap = tolerance.passage_chars - 1
    for item_id, text in items:
        normalized = (
            _normalize_text(_lower_preserving_offsets(text) + " ", table)[0][:-1]
            .tobytes()
            .decode("utf-32-le")
        )
        if len(normalized) >= tolerance.min_chars:
            for start in range(0, max(1, len(normalized) - overlap), _SEGMENT_STRIDE):
                yield Segment(
                    item_id, normalized[start : start + _SEGMENT_STRIDE + overlap]
                )


def _normalize_benchmark(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = (
            item
            for batch in batches
            for item in zip(*map(iter_arrow_values, batch.columns))
        )
        for chunk in chunk_by_size(
            _segment_items(items, tolerance),
            _CHUNK_CHARS,
            lambda segment: len(segment.folded),
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=_SEGMENTS_SCHEMA)

    source = AliasedInput(benchmark)
    texts_df = source.rows.select(
        source["item_id"].cast("long").alias("item_id"),
        source.decodable().alias("text"),
    )
    return texts_df.mapInArrow(normalize_batches, from_arrow_schema(_SEGMENTS_SCHEMA))


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


class _PassageParams(NamedTuple):
    """Per-segment passage length, edit budget and minimum number of shared q-grams for one passage size."""

    lengths: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray


class _QGramIndex:
    """Inverted index of the q-grams in a block of segments.

    A *band* packs a segment index and a diagonal into one integer. A *hit* also includes the q-gram's offset.
    """

    def __init__(self, segments: list[Segment], tolerance: MatchTolerance):
        self.q = tolerance.q
        self.item_ids = [segment.item_id for segment in segments]
        self.codes = np.frombuffer(
            "".join(segment.folded for segment in segments).encode("utf-32-le"), "<u4"
        )
        self.starts, ends = compute_offsets([segment.folded for segment in segments])
        self.lengths = ends - self.starts
        self.passages = list(tolerance.passages(self.lengths))
        self.reach = tolerance.passage_chars + 2 * int(
            tolerance.edit_budget(np.array(tolerance.passage_chars))
        )
        self.offset_bits = int(self.lengths.max()).bit_length()
        self.width = 1 << self.offset_bits

        gram_counts = self.lengths - self.q + 1
        seg_idx = np.repeat(np.arange(len(segments)), gram_counts)
        positions = _concat_ranges(self.starts, gram_counts)
        offset = positions - self.starts[seg_idx]
        self.slot_bits = min(len(positions).bit_length() + 5, 23)
        slots = self._slots(self.codes)[positions]
        self.postings = (((seg_idx << 32) + self.width - offset) * self.width + offset)[
            np.argsort(slots)
        ]
        self.firsts = np.cumsum(
            np.bincount(slots + 1, minlength=2**self.slot_bits + 1), dtype=np.int32
        )
        self.is_filled = self.firsts[1:] > self.firsts[:-1]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add hits, so they cannot cause false negatives."""
        hashes = np.zeros(max(0, len(codes) - self.q + 1), np.uint32)
        for step in range(self.q):
            hashes += codes[step : step + len(hashes)]
            hashes *= _GRAM_HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _hits(self, slots: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the sorted hits for a text span, splitting it into overlapping halves if there are too many."""
        positions = start + np.flatnonzero(self.is_filled.take(slots[start:end]))
        hit_slots = slots.take(positions)
        starts = self.firsts.take(hit_slots)
        counts = self.firsts.take(hit_slots + 1) - starts
        num_hits = int(counts.sum())
        if num_hits > _HITS_AT_ONCE and end - start > 4 * self.reach:
            middle = (start + end) // 2
            yield from chain(
                self._hits(slots, start, middle + self.reach),
                self._hits(slots, middle, end),
            )
        else:
            yield np.sort(
                self.postings.take(_concat_ranges(starts, counts))
                + np.repeat(positions * self.width, counts)
            )

    def _full_bands(self, bands: np.ndarray, params: _PassageParams) -> np.ndarray:
        """Return each candidate band's first hit index and hit count, prefiltering with the loosest threshold."""
        lookahead = int(params.needed.min()) - 1
        starts = np.flatnonzero(
            bands[lookahead:] - bands[: max(0, len(bands) - lookahead)]
            <= params.budgets.max()
        )
        starts = starts[(starts == 0) | (bands[starts] != bands[starts - 1])]
        seg_idx = bands[starts] >> 32
        counts = (
            np.searchsorted(
                bands, bands[starts] + params.budgets[seg_idx], side="right"
            )
            - starts
        )
        return np.stack([starts, counts], axis=1)[counts >= params.needed[seg_idx]]

    def _full_windows(
        self, hits: np.ndarray, candidate_bands: np.ndarray, params: _PassageParams
    ) -> np.ndarray:
        """Return the band and offset of each passage-length sliding window that meets the hit threshold."""
        starts, counts = candidate_bands.T
        band_prefixes = np.repeat(np.arange(len(starts)) << 32, counts)
        hit_keys = np.unique(
            band_prefixes + hits[_concat_ranges(starts, counts)] % self.width
        )
        band_idx, offset = np.divmod(hit_keys, 1 << 32)
        band = hits[starts[band_idx]] >> self.offset_bits
        seg_idx = band >> 32
        length = params.lengths[seg_idx]
        last_hit = np.arange(len(hit_keys)) + params.needed[seg_idx] - 1
        span = (
            np.append(hit_keys, len(starts) << 32).take(last_hit, mode="clip")
            - hit_keys
            + self.q
        )
        # Assign each window to its first hit, so it is emitted only once per band.
        max_shift = np.minimum(length - span, np.diff(hit_keys, prepend=-1) - 1)
        low = np.maximum(offset - max_shift, 0)
        high = np.minimum(offset, self.lengths[seg_idx] - length)
        window_counts = np.maximum(high - low + 1, 0)
        return np.stack(
            [np.repeat(band, window_counts), _concat_ranges(low, window_counts)], axis=1
        )

    def _occurrences(
        self, codes: np.ndarray, windows: np.ndarray, params: _PassageParams
    ) -> np.ndarray:
        """Verify candidate windows against their edit budget. Exact matches skip alignment."""
        (seg_idx, diagonal), offset = np.divmod(windows[:, 0], 1 << 32), windows[:, 1]
        start = diagonal - self.width + offset
        lengths = params.lengths[seg_idx]
        budgets = params.budgets[seg_idx]
        size = int(lengths.max())
        padding = int(budgets.max())
        patterns = self.codes.take(
            self.starts[seg_idx] + offset + np.arange(size)[:, None], mode="clip"
        )
        text = codes.take(
            start - padding + np.arange(size + 2 * padding)[:, None], mode="clip"
        )
        edits = np.zeros(len(windows), int)
        if (differs := (text[padding : padding + size] != patterns).any(axis=0)).any():
            edits[differs] = _banded_edit_distance(
                patterns.compress(differs, 1),
                text.compress(differs, 1),
                lengths[differs],
            )
        return np.stack([seg_idx, start, start + lengths, edits], axis=1)[
            edits <= budgets
        ]

    def search(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (segment index, start, end, edits) matches. Offsets are approximate and rows may repeat."""
        slots = self._slots(codes)
        for hits in self._hits(slots, 0, len(slots)):
            for params in self.passages:
                for bands in _iter_batches(
                    self._full_bands(hits >> self.offset_bits, params), _BAND_BATCH_SIZE
                ):
                    for windows in _iter_batches(
                        self._full_windows(hits, bands, params), _PASSAGE_BATCH_SIZE
                    ):
                        yield self._occurrences(codes, windows, params)


def _iter_batches(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _banded_edit_distance(
    patterns: np.ndarray, text: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the minimum edit distance of each ``patterns`` column within its ``text`` column, vectorized."""
    band_width = len(text) - len(patterns) + 1
    costs = np.zeros((band_width, len(lengths)), np.min_scalar_type(len(text) + 1))
    edits = np.zeros(len(lengths), int)
    for row, pattern_codes in enumerate(patterns):
        prev_costs = costs
        costs = costs + (text[row : row + band_width] != pattern_codes)
        np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
        for gap in (1 << power for power in range((band_width - 1).bit_length())):
            np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
        if (is_complete := lengths == row + 1).any():
            edits[is_complete] = costs.min(axis=0)[is_complete]
    return edits


def _pieces(texts: pa.Array, overlap: int) -> Iterator[tuple[int, int, str]]:
    """Split lowercased texts into (row, offset, piece) tuples that overlap by ``overlap`` alphanumeric characters."""
    overlap_pattern = re.compile(rf"(?:[\W_]*[^\W_]?){{{overlap}}}")
    for row, text in enumerate(
        map(_lower_preserving_offsets, iter_arrow_values(texts))
    ):
        for start in range(0, len(text), _CHUNK_CHARS):
            end = start + _CHUNK_CHARS
            yield row, start, text[
                start : (
                    overlap_pattern.match(text, end).end() if end < len(text) else end
                )
            ]


def _find_leaks_in_batch(
    texts: pa.Array, index: _QGramIndex, table: np.ndarray
) -> pa.Array:
    """Search a batch of texts, concatenated with barriers so that no match can span two of them."""
    leaks_by_row: list[dict] = [{} for _ in range(len(texts))]
    barrier = _BARRIER * index.reach
    for chunk in chunk_by_size(
        _pieces(texts, index.reach),
        _CHUNK_CHARS,
        lambda piece: len(piece[2]) + index.reach,
    ):
        rows, offsets, pieces = zip(*chunk)
        starts, ends = (
            bounds + index.reach for bounds in compute_offsets(pieces, index.reach)
        )
        codes, positions = _normalize_text(barrier.join(("", *pieces, "")), table)
        for seg_idx, start, end, edits in map(np.transpose, index.search(codes)):
            piece_idx = np.searchsorted(ends, positions[(start + end) // 2])
            low, high = (
                positions[[start, end]].clip(starts[piece_idx], ends[piece_idx])
                - starts[piece_idx]
                + np.take(offsets, piece_idx)
            )
            run_starts = np.flatnonzero(
                np.diff((piece_idx << 32) + seg_idx, prepend=-1)
            )
            merged = *np.minimum.reduceat(
                [edits, low], run_starts, axis=1
            ), np.maximum.reduceat(high, run_starts)
            for piece, segment, min_edits, left, right in np.stack(
                [piece_idx[run_starts], seg_idx[run_starts], *merged], axis=1
            ).tolist():
                leaks, item_id = leaks_by_row[rows[piece]], index.item_ids[segment]
                _, prev_edits, prev_left, prev_right = leaks.get(
                    item_id, (item_id, min_edits, left, right)
                )
                leaks[item_id] = (
                    item_id,
                    min(prev_edits, min_edits),
                    min(prev_left, left),
                    max(prev_right, right),
                )
    return pa.array([list(leaks.values()) for leaks in leaks_by_row], _LEAKS_TYPE)


def _search_leaks(
    text: Column, segments: list[Segment], tolerance: MatchTolerance
) -> Column:
    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _QGramIndex(segments, tolerance)
        table = _build_normalization_table()
        for texts in batches:
            yield _find_leaks_in_batch(texts, index, table)

    # Stop Spark from inlining the UDF into downstream filters, where it cannot run on text built by array functions.
    return find_leaks.asNondeterministic()(text)


def _search_in_blocks(
    texts_df: DataFrame,
    segments_df: DataFrame,
    num_blocks: int,
    tolerance: MatchTolerance,
) -> DataFrame:
    """Search each (corpus partition, benchmark block) pair in its own task, then merge the matches per row."""

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack many texts into one row, because the cross join replicates the block for every row."""
        for batch in batches:
            for chunk in chunk_by_size(
                iter_arrow_values(batch.to_struct_array()),
                BLOCK_CHARS,
                lambda row: len(row["text"]),
            ):
                yield pa.record_batch(
                    {"texts": pa.array([chunk], pa.list_(pa.struct(batch.schema)))}
                )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _build_normalization_table()
        indexed_block = None
        index = None
        for packed, block, segments in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            if block.as_py() != indexed_block:
                indexed_block = block.as_py()
                index = _QGramIndex(
                    [Segment(**row) for row in segments.as_py()], tolerance
                )
            *key, text = packed.values.flatten()
            yield pa.record_batch(
                [*key, _find_leaks_in_batch(text, index, table)], schema=_MATCHES_SCHEMA
            )

    blocks_df = (
        segments_df.withColumn("block", pmod(F.hash(*Segment._fields), lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .agg(collect_list(struct(*Segment._fields)).alias("members"))
    )
    return (
        texts_df.mapInArrow(
            pack_texts, f"texts array<{texts_df.schema.simpleString()}>"
        )
        .crossJoin(blocks_df.hint("shuffle_replicate_nl"))
        .mapInArrow(search_batches, from_arrow_schema(_MATCHES_SCHEMA))
        .select(*ROW_KEY, inline("leaks"))
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct(*_LEAKS_TYPE.value_type.names)).alias("leaks"))
    )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Search each document's full ``text`` for benchmark items, adding ``contaminated`` and ``leaks`` columns.

    ``benchmark`` must have ``item_id`` and ``text``. Each leak holds the ``item_id``, the minimum ``edits``
    over its matched passages, and their ``start`` and ``end`` code point offsets, accurate to within
    the edit budget. Every ``block_chars`` characters of benchmark text take one pass over the corpus;
    a single pass needs no shuffle. A larger benchmark is never collected to the driver.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with the same
    id, which may be null, are treated as one item. Duplicate documents each get a result.
    """
    source = AliasedInput(docs)
    segments_df, metrics = materialize_with_metrics(
        _normalize_benchmark(benchmark, tolerance), chars=F.sum(F.length("folded"))
    )
    num_blocks = math.ceil((metrics["chars"] or 0) / block_chars)
    empty_leaks = array().cast(from_arrow_type(_LEAKS_TYPE))
    if num_blocks > 1:
        texts_df = source.keyed().select(*ROW_KEY, source.decodable().alias("text"))
        matches_df = _search_in_blocks(texts_df, segments_df, num_blocks, tolerance)
        result_df = source.keyed().join(
            matches_df.hint("rebalance"), list(ROW_KEY), "left"
        )
    elif num_blocks:
        segments = [Segment(*row) for row in segments_df.collect()]
        result_df = source.rows.withColumn(
            "leaks", _search_leaks(source.decodable(), segments, tolerance)
        )
    else:
        result_df = source.rows.withColumn("leaks", empty_leaks)
    leaks = sort_array(coalesce("leaks", empty_leaks))
    return source.finish(result_df, contaminated=F.size(leaks) > 0, leaks=leaks)
