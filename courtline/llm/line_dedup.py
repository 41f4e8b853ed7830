"""Line-level deduplication: remove lines copied from an earlier document, using pairwise alignment.

Documents that share a rare line probably overlap, so all of them are paired as candidates. Any other
overlap consists only of common lines. Each long enough ordered combination of common lines, adjacent
or not, is a seed that pairs every document containing it with the earliest one, however many there
are. A document with too many combinations to enumerate is instead joined on its individual lines,
after deduplicating documents that have the same common lines. Line frequency therefore affects how
a match is found, but not whether it is found.

Each pair is aligned with patience diff on line hashes; the text is only read again to remove lines.
Long documents are aligned in sections, which bounds the computation and data size per pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courtline.llm.buffers import iter_arrow_values
from courtline.llm.frames import ROW_KEY, AliasedInput, bind
from courtline.sources.scratch import materialize

SECTION_LINES = 512

_MAX_COMBINATIONS = 256
_SECTION_KEY = (*ROW_KEY, "section")
_SECTIONS_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "section": pa.int32(),
        "numbers": pa.list_(pa.int32()),
        "sizes": pa.list_(pa.int32()),
        "lines": pa.list_(pa.int64()),
    }
)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second element, using patience sorting.

    ``pairs`` must be sorted by the first element.
    """
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Align the lines that are unique on both sides, falling back to the first least frequent shared line."""
    counts = Counter(left) + Counter(right)
    right_positions = {line: pos for pos, line in reversed(list(enumerate(right)))}
    matches = [
        (pos, right_positions[line])
        for pos, line in enumerate(left)
        if line in right_positions
    ]
    unique_matches = [pair for pair in matches if counts[left[pair[0]]] == 2]
    return (
        _longest_increasing_subsequence(unique_matches)
        or sorted(matches, key=lambda pair: counts[left[pair[0]]])[:1]
    )


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Align two sequences and return the index pairs of matched elements, ascending on both sides."""
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        if left_start == left_end or right_start == right_end:
            continue
        relative_anchors = _find_anchors(
            left[left_start:left_end], right[right_start:right_end]
        )
        anchors = [
            (left_start + left_offset, right_start + right_offset)
            for left_offset, right_offset in relative_anchors
        ]
        if anchors:
            matches += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_end, right_end),
            ]
            gaps += [
                (a[0] + 1, b[0], a[1] + 1, b[1])
                for a, b in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def _alignment_length_table(
    lines: list[int], sizes: list[int], earlier_lines: np.ndarray
) -> np.ndarray:
    """Build the weighted LCS table: the maximum number of characters aligned before each pair of positions."""
    table = np.zeros((len(lines) + 1, len(earlier_lines) + 1), np.int64)
    for row, (line, size) in enumerate(zip(lines, sizes)):
        table[row + 1, 1:] = np.maximum.accumulate(
            np.where(earlier_lines == line, table[row, :-1] + size, table[row, 1:])
        )
    return table[:-1, :-1]


def _longest_alignment_per_line(
    lines: list[int], sizes: list[int], earlier_lines: np.ndarray
) -> np.ndarray:
    """Return the length in characters of the longest alignment containing each line."""
    surrounding_chars = (
        _alignment_length_table(lines, sizes, earlier_lines)
        + _alignment_length_table(lines[::-1], sizes[::-1], earlier_lines[::-1])[
            ::-1, ::-1
        ]
    )
    return (
        (surrounding_chars + np.array(sizes)[:, None])
        * np.equal.outer(lines, earlier_lines)
    ).max(axis=1)


def _find_copied_positions(
    lines: list[int], sizes: list[int], earlier_lines: list[int], min_overlap_chars: int
) -> list[int]:
    """Return the positions of lines in alignments of at least ``min_overlap_chars`` characters.

    Unmatched lines are realigned because blocks may have moved. Patience diff counts lines rather
    than characters, so it can split an alignment that meets the threshold. Each unique line it
    misses is therefore checked against the longest alignment containing that line.
    """
    earlier_line_set = set(earlier_lines)
    remaining = shared = [
        pos for pos, line in enumerate(lines) if line in earlier_line_set
    ]
    copied: list[int] = []
    while sum(sizes[pos] for pos in remaining) >= min_overlap_chars:
        aligned = {
            remaining[index]
            for index, _ in patience_diff(
                [lines[pos] for pos in remaining], earlier_lines
            )
        }
        if sum(sizes[pos] for pos in aligned) >= min_overlap_chars:
            copied += aligned
        remaining = [pos for pos in remaining if pos not in aligned]
    if (
        len(copied) < len(shared)
        and sum(sizes[pos] for pos in shared) >= min_overlap_chars
    ):
        shared_lines = [lines[pos] for pos in shared]
        alignment_lengths = _longest_alignment_per_line(
            shared_lines, [sizes[pos] for pos in shared], np.array(earlier_lines)
        )
        counts = Counter(shared_lines)
        qualifying = {
            pos
            for pos, length in zip(shared, alignment_lengths)
            if length >= min_overlap_chars
        }
        copied += [
            pos for pos in qualifying.difference(copied) if counts[lines[pos]] == 1
        ]
    return copied


def _split_into_sections(
    text: str, min_overlap_chars: int, section_lines: int
) -> Iterator[dict]:
    """Yield sections of hashed non-blank lines. Sections overlap so that a match across a boundary is not missed."""
    non_blank_lines = {
        line_number: line
        for line_number, line in enumerate(map(str.strip, text.split("\n")))
        if line
    }
    line_numbers = list(non_blank_lines)
    sizes = list(map(len, non_blank_lines.values()))
    line_hashes = np.frombuffer(
        b"".join(
            xxhash.xxh3_64_digest(line.encode()) for line in non_blank_lines.values()
        ),
        "<i8",
    )
    offsets = [0, *accumulate(sizes)]
    for section, first in enumerate(range(0, len(line_hashes), section_lines)):
        last = min(first + section_lines, len(line_hashes)) - 1
        end = bisect_left(offsets, offsets[last] + min_overlap_chars)
        yield {
            "section": section,
            "numbers": line_numbers[first:end],
            "sizes": sizes[first:end],
            "lines": line_hashes[first:end],
        }


def _hash_sections(
    texts_df: DataFrame, min_overlap_chars: int, section_lines: int
) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections = [
                {"doc": doc, "variant": variant, **section}
                for doc, variant, text in zip(*map(iter_arrow_values, batch.columns))
                for section in _split_into_sections(
                    text, min_overlap_chars, section_lines
                )
            ]
            yield pa.RecordBatch.from_pylist(sections, _SECTIONS_SCHEMA)

    return texts_df.mapInArrow(
        hash_lines, from_arrow_schema(_SECTIONS_SCHEMA)
    ).distinct()


def _iter_seed_combinations(
    sizes: list[int], min_overlap_chars: int
) -> Iterator[tuple[int, ...]]:
    """Yield line combinations that are below the threshold once any line other than the shortest is removed.

    Each is a tuple of ascending positions. In an alignment that reaches ``min_overlap_chars``, every
    line belongs to such a combination of the aligned lines that also reaches it.
    """
    stack: list[tuple[int, ...]] = [()]
    while stack:
        prefix = stack.pop()
        for pos in range(prefix[-1] + 1 if prefix else 0, len(sizes)):
            combination = (*prefix, pos)
            min_size, *other_sizes = sorted(sizes[i] for i in combination)
            if not other_sizes or min_size + sum(other_sizes[1:]) < min_overlap_chars:
                stack.append(combination)
                yield combination


def _compute_seed_hashes(
    lines: np.ndarray, sizes: list[int], min_overlap_chars: int
) -> np.ndarray | None:
    """Hash the line combinations that meet the threshold, or return ``None`` if there are too many to enumerate."""
    combinations = list(
        islice(
            _iter_seed_combinations(sizes, min_overlap_chars),
            len(lines) + _MAX_COMBINATIONS + 1,
        )
    )
    if len(combinations) > len(lines) + _MAX_COMBINATIONS:
        return None
    qualifying = (
        positions
        for positions in combinations
        if sum(sizes[i] for i in positions) >= min_overlap_chars
    )
    seeds = {
        xxhash.xxh3_64_digest(lines.take(positions).tobytes())
        for positions in qualifying
    }
    return np.frombuffer(b"".join(sorted(seeds)), "<i8")


def _is_earlier(left_col: str, right_col: str) -> Column:
    """Return whether the left section's document precedes the right section's document."""
    return col(left_col).dropFields("section") < col(right_col).dropFields("section")


def _with_first_occurrence(occurrences_df: DataFrame, key: str) -> DataFrame:
    return occurrences_df.join(
        occurrences_df.groupBy(key)
        .agg(F.min("later").alias("first"))
        .hint("rebalance"),
        key,
    )


def _join_earlier_occurrences(
    occurrences_df: DataFrame, other_df: DataFrame
) -> DataFrame:
    candidates_df = other_df.select("line", col("later").alias("first")).distinct()
    return occurrences_df.join(candidates_df, "line").where(
        _is_earlier("first", "later")
    )


def _find_shared_lines(sections_df: DataFrame) -> DataFrame:
    """Return each position (``place``) of a ``line`` found in multiple sections, with the section count (``holders``)."""
    occurrences_df = sections_df.select(
        struct(*_SECTION_KEY).alias("later"),
        posexplode(arrays_zip("lines", "sizes")).alias("place", "held"),
    ).select(
        "later",
        "place",
        col("held.lines").alias("line"),
        col("held.sizes").alias("size"),
    )
    distinct_lines_df = sections_df.select(
        explode(array_distinct("lines")).alias("line")
    )
    shared_counts_df = (
        distinct_lines_df.groupBy("line")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    return occurrences_df.join(shared_counts_df.hint("rebalance"), "line")


def _build_section_signatures(
    common_lines_df: DataFrame, min_overlap_chars: int
) -> DataFrame:
    """Collect each section's common lines into a signature if they total at least ``min_overlap_chars``.

    Only the ``first`` document with a given signature gets its ``seeds``.
    """

    @arrow_udf("array<long>")
    def compute_seeds(lines: pa.Array, sizes: pa.Array) -> pa.Array:
        seed_hashes = [
            _compute_seed_hashes(np.array(line_hashes), line_sizes, min_overlap_chars)
            for line_hashes, line_sizes in zip(
                iter_arrow_values(lines), iter_arrow_values(sizes)
            )
        ]
        return pa.array(seed_hashes, pa.list_(pa.int64()))

    signatures_df = (
        common_lines_df.groupBy("later")
        .agg(
            sort_array(collect_list(struct("place", "line", "size"))).alias("held"),
            F.sum("size").alias("sum"),
        )
        .where(col("sum") >= min_overlap_chars)
        .select("later", "held", xxhash64("held.line").alias("outline"))
    )
    seed_lines = when(_is_earlier("first", "later"), array()).otherwise(col("held"))
    seed_lines_df = _with_first_occurrence(signatures_df, "outline").select(
        "later", "first", seed_lines.alias("held")
    )
    return seed_lines_df.withColumn("seeds", compute_seeds("held.line", "held.size"))


def _find_candidate_pairs(
    sections_df: DataFrame, min_overlap_chars: int, max_holders: int
) -> DataFrame:
    """Pair each ``later`` section with earlier sections that together cover all its overlaps meeting the threshold."""
    shared_lines_df = materialize(_find_shared_lines(sections_df))
    is_rare = col("holders") <= max_holders
    signatures_df = materialize(
        _build_section_signatures(shared_lines_df.where(~is_rare), min_overlap_chars)
    )
    seeds_df = signatures_df.select("later", explode("seeds").alias("seed"))
    common_lines_df = signatures_df.select(
        "later", isnull("seeds").alias("unseeded"), inline("held")
    )
    fallback_pairs_df = (
        _join_earlier_occurrences(common_lines_df.where("unseeded"), common_lines_df)
        .unionByName(
            _join_earlier_occurrences(
                common_lines_df.where("NOT unseeded"), common_lines_df.where("unseeded")
            )
        )
        .groupBy("later", "first")
        .agg(F.sum("size").alias("chars"))
        .where(col("chars") >= min_overlap_chars)
    )
    pairs_df = _join_earlier_occurrences(
        shared_lines_df.where(is_rare), shared_lines_df.where(is_rare)
    ).select("later", "first")
    for candidates_df in (
        signatures_df,
        _with_first_occurrence(seeds_df, "seed"),
        fallback_pairs_df,
    ):
        pairs_df = pairs_df.unionByName(candidates_df.select("later", "first"))
    return (
        pairs_df.where(_is_earlier("first", "later"))
        .select("later", "first.*")
        .distinct()
    )


def _find_copied_lines(
    sections_df: DataFrame, pairs_df: DataFrame, min_overlap_chars: int
) -> DataFrame:
    """Align every candidate pair and collect each document's copied line numbers into ``removed_lines``."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = [
                [
                    line_numbers[pos]
                    for pos in _find_copied_positions(
                        lines, sizes, earlier_lines, min_overlap_chars
                    )
                ]
                for line_numbers, lines, sizes, earlier_lines in zip(
                    *map(iter_arrow_values, batch.columns[len(ROW_KEY) :])
                )
            ]
            yield batch.select(ROW_KEY).append_column(
                "copied", pa.array(copied, pa.list_(pa.int32()))
            )

    return (
        pairs_df.join(sections_df, list(_SECTION_KEY))
        .select("later.*", col("lines").alias("earlier"))
        .join(sections_df, list(_SECTION_KEY))
        .select(*ROW_KEY, "numbers", "lines", "sizes", "earlier")
        .mapInArrow(align_pairs, "doc long, variant long, copied array<int>")
        .select(*ROW_KEY, explode("copied").alias("number"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )


def remove_copied_lines(
    docs_df: DataFrame,
    min_overlap_chars: int = 100,
    max_holders: int = 50,
    section_lines: int = SECTION_LINES,
) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that align with a document with a smaller ``doc_id``.

    An alignment must total at least ``min_overlap_chars`` characters, so short lines shared by
    coincidence are kept. The lines need not be adjacent and may occur in any number of documents:
    ``max_holders`` only sets the line frequency up to which all-pairs comparison is used. Lines are
    always compared against the original input, ignoring leading and trailing whitespace. Adds
    ``removed_lines`` (zero-based line numbers) and ``removed_chars`` (number of characters removed).

    Blank lines, duplicates within a document, and null or empty texts are unchanged. A fully copied
    document is left with no words. Null ids sort last, and different texts with the same id are
    ordered deterministically. Rows with the same id and text are treated as one document and all
    get the same result.
    """
    if min_overlap_chars < 1:
        raise ValueError("min_overlap_chars must be positive.")
    source = AliasedInput(docs_df)
    keyed_df = source.keyed()
    texts_df = keyed_df.select(*ROW_KEY, source.decodable().alias("text"))
    sections_df = materialize(
        _hash_sections(texts_df, min_overlap_chars, section_lines)
    )
    copied_lines_df = _find_copied_lines(
        sections_df,
        _find_candidate_pairs(sections_df, min_overlap_chars, max_holders),
        min_overlap_chars,
    )

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend("removed_lines", -1)
        upper_bounds = array_append("removed_lines", F.size(lines))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return array_join(flatten(segments), "\n")

    deduplicated_text = bind(split(source.text(), "\n"), join_remaining_lines)
    text = when(isnull("removed_lines"), source["text"]).otherwise(deduplicated_text)
    return source.finish(
        keyed_df.join(
            copied_lines_df.hint("rebalance"), list(ROW_KEY), "left"
        ).withColumn("text", text),
        "text",
        removed_lines=coalesce("removed_lines", array()),
        removed_chars=coalesce(
            F.length(source["text"]) - F.length("text"), lit(0)
        ).cast("long"),
    )
