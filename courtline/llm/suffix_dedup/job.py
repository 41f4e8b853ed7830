"""Spark job for the suffix sort: select candidate suffixes, partition and merge them, and remove repeated spans."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    make_valid_utf8,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from courtline.llm.buffers import iter_arrow_values, chunk_by_size
from courtline.llm.frames import ROW_KEY, AliasedInput, bounded_sample
from courtline.llm.suffix_dedup.anchors import AnchorSelector
from courtline.llm.suffix_dedup.repeats import Span, find_repeated_spans, suffix_span
from courtline.llm.suffix_dedup.runs import Suffix, decode_run, encode_run, merge_runs
from courtline.session import get_shuffle_partitions
from courtline.sources.scratch import materialize, materialize_with_metrics

_SAMPLES_PER_RANGE = 16
_ROWS_PER_BATCH = 1024
_CORES_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int64(), "cores": pa.list_(pa.int64())}
)
_SPANS_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)
_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "settled": pa.binary()}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortSizes:
    """Memory limits, measured in suffixes. None of them affects the result.

    A task sorts ``run`` suffixes at a time, and each merge receives about ``bucket`` suffixes. At most
    ``max_ranges`` splitters are shipped with the tasks; beyond that, ranges are subpartitioned by hash.
    Suffixes with the same core normally go to one merge. A core with more than ``crowd`` suffixes is a
    hot key: each of its windows becomes a separate suffix, so they can be spread across buckets.
    """

    run: int = 65_536
    bucket: int = 32_768
    max_ranges: int = 8192
    crowd: int = 65_536


@dataclass(frozen=True)
class _SuffixPartitioner:
    splitters: list[bytes]
    shards: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.shards

    def of(self, prefix: bytes) -> int:
        return (
            bisect_right(self.splitters, prefix) * self.shards
            + zlib.crc32(prefix) % self.shards
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(rows, _ROWS_PER_BATCH, lambda _: 1):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text or b"" for text in iter_arrow_values(texts.cast(pa.large_binary())))


def _find_repeated_cores(
    texts: DataFrame, selector: AnchorSelector, hot_key_threshold: int
) -> tuple[DataFrame, int]:
    """Return each document's ``repeated`` cores and their hot subset (``crowded``), and an upper bound on the suffix count."""

    def hash_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, variant, text in (batch.columns for batch in batches):
            keyed_anchors = selector.scan(
                zip(
                    zip(iter_arrow_values(doc), iter_arrow_values(variant)),
                    _iter_utf8_bytes(text),
                )
            )
            yield from _to_record_batches(
                ((*key, anchors.cores) for key, anchors in keyed_anchors), _CORES_SCHEMA
            )

    hashed = materialize(texts.mapInArrow(hash_cores, from_arrow_schema(_CORES_SCHEMA)))
    cores = hashed.select(*ROW_KEY, explode("cores").alias("core"))
    is_hot_key = col("count") > hot_key_threshold
    repeated_cores, metrics = materialize_with_metrics(
        cores.groupBy("core").count().where(col("count") > 1),
        suffixes=F.sum(col("count") * when(is_hot_key, selector.choices).otherwise(1)),
    )
    cores_by_doc = (
        cores.join(repeated_cores, "core")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set("core").alias("repeated"),
            collect_set(when(is_hot_key, col("core"))).alias("crowded"),
        )
    )
    return materialize(cores_by_doc), metrics["suffixes"] or 0


def _iter_anchored_suffixes(
    batches: Iterable[pa.RecordBatch], text_col: str, selector: AnchorSelector
) -> Iterator[tuple[Suffix, bool]]:
    """Yield the suffix at every anchor whose core is repeated, and whether that core is a hot key."""
    for batch in batches:
        documents = zip(
            _iter_utf8_bytes(batch[text_col]),
            *[
                iter_arrow_values(batch[name])
                for name in (*ROW_KEY, "repeated", "crowded")
            ],
        )
        keyed_texts = (
            ((data, doc, variant, set(repeated_cores), set(hot_cores)), data)
            for data, doc, variant, repeated_cores, hot_cores in documents
        )
        for (data, doc, variant, repeated_cores, hot_cores), anchors in selector.scan(
            keyed_texts
        ):
            for position, start, end, core in zip(
                *[column.tolist() for column in anchors]
            ):
                if core in repeated_cores:
                    yield Suffix(
                        data[position:end],
                        data[start:position][::-1],
                        doc,
                        variant,
                        position,
                    ), core in hot_cores


def _prepare_suffixes_for_sort(
    anchored_suffixes: Iterable[tuple[Suffix, bool]],
    selector: AnchorSelector,
    max_cache_size: int,
) -> Iterator[tuple[Suffix, int]]:
    """Yield each suffix with the prefix length that a match must share, or 0 if it is already a known duplicate.

    A suffix identical to one the task has recently seen is a full duplicate. Sorting the first two occurrences
    is enough to detect the repeat, so the rest skip the sort and a very common passage cannot skew a merge.
    """
    occurrence_counts: dict[tuple[bytes, bytes], int] = {}

    def is_known_duplicate(suffix: Suffix) -> bool:
        if len(occurrence_counts) >= max_cache_size:
            occurrence_counts.clear()
        count = occurrence_counts[suffix[:2]] = occurrence_counts.get(suffix[:2], 0) + 1
        return count > 2

    window_length = selector.length
    core_length = selector.core
    for suffix, is_hot_key in anchored_suffixes:
        if is_known_duplicate(suffix):
            yield suffix, 0
        elif not is_hot_key:
            yield suffix, core_length
        elif not suffix.behind:
            yield suffix, window_length
        else:
            span_bytes = suffix.behind[::-1] + suffix.ahead
            span_start = suffix.place - len(suffix.behind)
            for offset in range(len(span_bytes) - window_length + 1):
                window = Suffix(
                    span_bytes[offset : offset + window_length],
                    b"",
                    suffix.doc,
                    suffix.variant,
                    span_start + offset,
                )
                yield window, 0 if is_known_duplicate(window) else window_length


def _plan_buckets(
    candidates: DataFrame,
    text_col: str,
    max_suffixes: int,
    selector: AnchorSelector,
    sizes: SortSizes,
) -> _SuffixPartitioner:
    """Choose range splitters from a bounded sample of the suffixes. They only affect load balancing across merges."""
    target_buckets = max(
        get_shuffle_partitions(candidates.sparkSession),
        max_suffixes // sizes.bucket + 1,
    )
    num_ranges = min(target_buckets, sizes.max_ranges)
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample_interval = max(1, max_suffixes // (64 * sample_size))
    schema = pa.schema(
        {"head": pa.binary(), "variant": pa.int64(), "place": pa.int64()}
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared_suffixes = _prepare_suffixes_for_sort(
            _iter_anchored_suffixes(batches, text_col, selector), selector, sizes.run
        )
        return _to_record_batches(
            (
                (suffix.ahead[:prefix_length], suffix.variant, suffix.place)
                for suffix, prefix_length in prepared_suffixes
                if prefix_length
            ),
            schema,
        )

    prefixes = candidates.where(col("variant") % sample_interval == 0).mapInArrow(
        extract_prefixes, from_arrow_schema(schema)
    )
    sample = sorted(
        bytes(row.head)
        for row in bounded_sample(
            prefixes,
            xxhash64("variant", "place"),
            sample_size,
            max_suffixes // sample_interval,
        )
    )
    splitters = sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )
    return _SuffixPartitioner(splitters, -(-target_buckets // num_ranges))


def _build_sorted_runs(
    candidates: DataFrame,
    text_col: str,
    partitioner: _SuffixPartitioner,
    selector: AnchorSelector,
    run_size: int,
) -> DataFrame:
    """Build sorted runs of suffixes per bucket. Spans of known duplicates are passed through, spread across buckets."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared_suffixes = _prepare_suffixes_for_sort(
            _iter_anchored_suffixes(batches, text_col, selector), selector, run_size
        )
        for chunk in chunk_by_size(prepared_suffixes, run_size, lambda _: 1):
            bucket_buffers: dict[int, tuple[list[Suffix], list[Span]]] = defaultdict(
                lambda: ([], [])
            )
            for suffix, prefix_length in chunk:
                if prefix_length:
                    bucket_buffers[partitioner.of(suffix.ahead[:prefix_length])][
                        0
                    ].append(suffix)
                else:
                    full_span = suffix_span(
                        suffix, len(suffix.behind), len(suffix.ahead)
                    )
                    bucket_buffers[suffix.variant % len(partitioner)][1].append(
                        full_span
                    )
            encoded_runs = (
                (
                    bucket,
                    encode_run(sorted(suffixes)),
                    np.array(sorted(set(known_spans)), "<i8").tobytes(),
                )
                for bucket, (suffixes, known_spans) in bucket_buffers.items()
            )
            yield from _to_record_batches(encoded_runs, _RUNS_SCHEMA)

    return candidates.mapInArrow(sort_partition, from_arrow_schema(_RUNS_SCHEMA))


def _merge_runs_to_spans(runs: DataFrame, selector: AnchorSelector) -> DataFrame:
    """Merge each bucket's runs and collect each document's repeated ``spans``, packed as ``start * 2**32 + length``."""

    def merge_bucket(bucket_runs: pa.Table) -> pa.Table:
        sorted_suffixes = merge_runs(
            [decode_run(run) for run in iter_arrow_values(bucket_runs["run"])]
        )
        matched_spans = np.fromiter(
            chain.from_iterable(find_repeated_spans(sorted_suffixes, selector)),
            np.int64,
        )
        known_spans = np.frombuffer(
            b"".join(iter_arrow_values(bucket_runs["settled"])), "<i8"
        )
        return pa.table(
            list(
                np.concatenate([matched_spans, known_spans])
                .reshape(-1, len(_SPANS_SCHEMA))
                .T
            ),
            schema=_SPANS_SCHEMA,
        )

    spans = runs.groupBy("bucket").applyInArrow(
        merge_bucket, from_arrow_schema(_SPANS_SCHEMA)
    )
    packed_span = shiftleft("start", 32) + col("end") - col("start")
    return spans.groupBy(*ROW_KEY).agg(collect_set(packed_span).alias("spans"))


def _remove_document_spans(data: bytes, packed_spans: np.ndarray) -> dict:
    starts, lengths = np.divmod(np.sort(packed_spans), 1 << 32)
    ends = np.maximum.accumulate(starts + lengths)
    is_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, is_gap)].tolist(),
        ends[np.append(is_gap, True)].tolist(),
    )
    remaining_bytes = b"".join(
        data[low:high] for low, high in zip([0, *ends], [*starts, len(data)])
    )
    return {"spans": list(zip(starts, ends)), "kept": remaining_bytes}


def _remove_spans(data: Column, spans: Column) -> Column:
    """Merge overlapping or adjacent spans and remove them. Texts without spans are not sent to Python and return null."""

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                data and _remove_document_spans(data, doc_spans.values.to_numpy())
                for data, doc_spans in zip(iter_arrow_values(texts), span_lists)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    return remove_spans_udf(when(spans.isNotNull(), data), spans)


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a substring of ``length`` bytes that also occurs elsewhere.

    Occurrences may be in the same document and may overlap. All of them are removed, including the first.
    Matches never span documents and are computed on the original input. Hashes only prune candidates;
    every repeat is verified by comparing bytes. Adds ``n_bytes``, ``n_removed``, the maximal
    half-open ``removed_spans``, the remaining ``kept_bytes``, and ``kept_text``, in which
    partially removed characters are replaced with U+FFFD.

    Null text is treated as empty. Every row is a separate document regardless of ``doc_id``, so duplicate
    rows count as repeats of each other. Each row gets its own result, even if its id is null or not unique.
    """
    selector = AnchorSelector(length)
    source = AliasedInput(docs)
    keyed_docs = source.keyed()
    text_col = source.alias("text")
    cores_by_doc, max_suffixes = _find_repeated_cores(
        keyed_docs.select(*ROW_KEY, text_col), selector, sizes.crowd
    )
    # Keep all input columns in both joins so that Spark shuffles the text once and reuses the exchange.
    candidates = keyed_docs.join(cores_by_doc, list(ROW_KEY))
    partitioner = _plan_buckets(candidates, text_col, max_suffixes, selector, sizes)
    spans = _merge_runs_to_spans(
        _build_sorted_runs(candidates, text_col, partitioner, selector, sizes.run),
        selector,
    )

    data = source.text().cast("binary")
    remaining_bytes = coalesce("cut.kept", data)
    return source.finish(
        keyed_docs.join(spans, list(ROW_KEY), "left").withColumn(
            "cut", _remove_spans(data, col("spans"))
        ),
        n_bytes=F.length(data).cast("long"),
        n_removed=(F.length(data) - F.length(remaining_bytes)).cast("long"),
        removed_spans=coalesce("cut.spans", array()),
        kept_bytes=remaining_bytes,
        kept_text=make_valid_utf8(remaining_bytes.cast("string")),
    )
