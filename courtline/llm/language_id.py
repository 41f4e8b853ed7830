"""Compression-based language identification using prediction by partial matching (Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in training, with next-byte counts. A byte is
encoded in its longest known context. If it was never seen in that context, the model encodes an
escape and backs off to the next shorter one, excluding the bytes already ruled out. The escape count
is the number of distinct successors (method C of Moffat, 1990). The predicted language is the one
with the shortest code length.

The statistics are fixed after training, so the cost of every step is precomputed and scoring is a
table lookup. Byte strings are packed into integers: a sentinel 1 bit followed by the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log2,
    octet_length,
    struct,
    try_divide,
    when,
)

from courtline.llm.buffers import (
    compute_offsets,
    iter_arrow_values,
    chunk_by_size,
    sliding_uint64_view,
)
from courtline.llm.frames import AliasedInput, look_up
from courtline.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_EMPTY_CONTEXT = 1
_ALPHABET_SIZE = 256
_CHUNK_BYTES = 1 << 20
_MAX_PENDING_GRAMS = 1 << 21


def _drop_first_byte(packed_strings: np.ndarray) -> np.ndarray:
    """Drop the first byte of each packed string. All strings must be non-empty."""
    sentinel_bits = 1 << 8 * np.arange(MAX_ORDER + 2)
    sentinel = sentinel_bits[
        np.searchsorted(sentinel_bits, packed_strings, side="right") - 2
    ]
    return packed_strings & (sentinel - 1) | sentinel


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table, returning an index per key and a mask of the keys that were found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


@dataclass(frozen=True)
class ContextTree:
    """One language's precomputed costs, in bits, for each known n-gram (a context plus a byte) and each escape.

    Escape costs are net of the bits saved by excluding ruled-out bytes from the shorter context.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from sorted n-grams and their counts. Every suffix of each n-gram must also be present."""
        contexts, context_indices, successor_counts = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + successor_counts
        has_context = grams >> 8 != _EMPTY_CONTEXT
        excluded_counts = np.bincount(
            context_indices[has_context],
            counts[_lookup_sorted(grams, _drop_first_byte(grams[has_context]))[0]],
            len(contexts),
        )
        remaining_mass = np.empty(len(contexts))
        remaining_mass[0] = (
            max(_ALPHABET_SIZE - successor_counts[0], 1) / _ALPHABET_SIZE
        )
        remaining_mass[1:] = (
            1
            - excluded_counts[1:]
            / totals[_lookup_sorted(contexts, _drop_first_byte(contexts[1:]))[0]]
        )
        return cls(
            grams,
            np.log2(totals[context_indices] / counts),
            contexts,
            np.log2(totals / successor_counts * remaining_mass),
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            indices, is_known = _lookup_sorted(self.grams, grams)
            bits[pending[is_known]] += self.gram_bits[indices[is_known]]
            pending = pending[~is_known]
            grams = grams[~is_known]
            indices, is_known_context = _lookup_sorted(self.contexts, grams >> 8)
            is_unigram = grams >> 8 == _EMPTY_CONTEXT
            bits[pending] += is_known_context * self.escape_bits[
                indices
            ] + is_unigram * np.log2(_ALPHABET_SIZE)
            pending = pending[~is_unigram]
            grams = _drop_first_byte(grams[~is_unigram])
        return bits


def _iter_gram_chunks(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded chunks, with each segment's text index and start offset."""
    segments = (
        (
            text_index,
            min(start, order),
            text[max(0, start - order) : start + _CHUNK_BYTES],
        )
        for text_index, text in enumerate(texts)
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    for chunk in chunk_by_size(segments, _CHUNK_BYTES, lambda segment: len(segment[2])):
        text_indices, overlaps, buffers = zip(*chunk)
        starts, ends = compute_offsets(buffers)
        sentinel = 1 << 8 * (order + 1)
        grams = (
            sliding_uint64_view(b"".join((bytes(7), *buffers)))[: ends[-1]].view(">i8")
            & (sentinel - 1)
            | sentinel
        )
        keep_mask = np.ones(len(grams), bool)
        overlaps = np.array(overlaps)
        for depth in range(order):
            prefix_indices = (starts + depth)[starts + depth < ends]
            sentinel = 1 << 8 * (depth + 1)
            grams[prefix_indices] = grams[prefix_indices] & (sentinel - 1) | sentinel
            keep_mask[starts[overlaps > depth] + depth] = False
        yield np.array(text_indices), starts - np.cumsum(overlaps) + overlaps, grams[
            keep_mask
        ]


@dataclass(frozen=True)
class LanguageModels:
    """The context trees of all trained languages, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (row) under each language model (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, starts, grams in _iter_gram_chunks(
            iter_arrow_values(texts), self.order
        ):
            codes, unique_grams = pd.factorize(grams, sort=True)
            for column, tree in enumerate(self.trees.values()):
                np.add.at(
                    lengths[:, column],
                    text_indices,
                    np.add.reduceat(tree.bits(unique_grams)[codes], starts),
                )
        return lengths


def count_contexts(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count every ``gram`` of up to ``order + 1`` bytes per ``lang``, over all texts whose language is not null."""

    def iter_chunk_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = (
                    batch["text"][row].as_py()
                    for row in np.flatnonzero(pc.equal(batch["lang"], language))
                )
                for _, _, grams in _iter_gram_chunks(texts, order):
                    unique_grams, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": unique_grams,
                            "n": counts,
                        }
                    )

    def preaggregate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pending_batches in chunk_by_size(
            iter_chunk_counts(batches), _MAX_PENDING_GRAMS
        ):
            grouped = pa.Table.from_batches(pending_batches).group_by(
                ["lang", "gram"], use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).select(
                ["lang", "gram", "n_sum"]
            ).to_batches()

    source = AliasedInput(labelled_df)
    texts_df = source.rows.select(
        source["lang"].cast("string").alias("lang"),
        source.text().cast("binary").alias("text"),
    )
    longest_grams_df = (
        texts_df.where(col("lang").isNotNull())
        .mapInArrow(preaggregate_counts, "lang string, gram long, n_sum long")
        .groupBy("lang", "gram")
        .agg(F.sum("n_sum").alias("n"))
    )
    gram = col("gram")
    sentinel_bits = [1 << 8 * size for size in range(1, order + 2)]
    suffixes = array_compact(
        array(
            *[
                when(gram >= sentinel, gram % sentinel + sentinel)
                for sentinel in sentinel_bits
            ]
        )
    )
    return (
        longest_grams_df.withColumn("gram", explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def train_language_models(
    labelled_df: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModels:
    """Train a context tree per ``lang`` on the full ``text`` of every row, ignoring rows missing either value.

    The models are serialized to every task, so they are capped at ``max_nodes`` n-grams in total,
    each taking at most 32 bytes. A language that exceeds its equal share has its rarest n-grams
    pruned and backs off to shorter contexts for those bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    counts_df = materialize(count_contexts(labelled_df, order))
    num_languages = counts_df.select("lang").distinct().count()
    # Prune by log-scale count bucket (two per doubling), longest first, so a retained n-gram keeps its suffixes.
    rarity = -floor(2 * log2("n"))
    size = length(F.hex("gram"))
    counts_df = counts_df.withColumn(
        "standing", struct(rarity.alias("rarity"), size.alias("size"))
    )
    cutoffs_df = (
        counts_df.groupBy("lang", "standing")
        .count()
        .withColumn(
            "nodes", F.sum("count").over(Window.partitionBy("lang").orderBy("standing"))
        )
        .where(col("nodes") * num_languages <= max_nodes)
        .groupBy("lang")
        .agg(F.max("standing").alias("cutoff"))
    )
    retained_df = look_up(counts_df, cutoffs_df, ["lang"], num_languages).where(
        col("standing") <= col("cutoff")
    )
    nodes_pdf = (
        retained_df.select("lang", "gram", "n")
        .toArrow()
        .to_pandas()
        .sort_values("gram")
    )
    trees = {
        language: ContextTree.from_counts(
            language_pdf["gram"].to_numpy(), language_pdf["n"].to_numpy()
        )
        for language, language_pdf in nodes_pdf.groupby("lang")
    }
    return LanguageModels(order, trees)


def identify_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each full ``text``, adding ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to
    the first language by name. Texts that are null or contain no letters get ``und`` with a score
    of 0 and null ``bits_per_byte``, as do all texts if no language was trained.
    """
    prediction_schema = "struct<language:string,score:double,bits:double>"

    @arrow_udf(prediction_schema)
    def predict_language(texts: pa.Array) -> pa.Array:
        lengths = models.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        predicted_languages = pa.array(list(models.trees)).take(lengths.argmin(axis=1))
        scores = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        return pa.StructArray.from_arrays(
            [predicted_languages, scores, min_lengths], ["language", "score", "bits"]
        )

    source = AliasedInput(docs_df)
    text = source.text()
    prediction = (
        when(text.rlike(r"\p{L}"), predict_language(text.cast("binary")))
        if models.trees
        else lit(None).cast(prediction_schema)
    )
    return source.finish(
        source.rows.withColumn("best", prediction),
        lang_pred=coalesce("best.language", lit(UNDETERMINED)),
        score=coalesce("best.score", lit(0.0)),
        bits_per_byte=try_divide("best.bits", octet_length(text)),
    )
