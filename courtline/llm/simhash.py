"""Near-duplicate detection with SimHash (Charikar, 2002), using exact, tiled Hamming distance comparisons.

A tile holds fingerprints with the same popcount. Two tiles are compared with XOR and popcount,
unless their popcounts differ by more than the Hamming radius, which rules out every pair.

Comparing all tiles in a corpus would be quadratic. But if the 64 bits are split into more blocks
than the radius, close fingerprints match on some blocks (Manku, Jain and Das Sarma, 2007). For each
combination of blocks, fingerprints are hashed on those bits into buckets (the ``lane`` column) of a few
thousand, and tiles are compared only within a bucket. No match is missed, and the work scales linearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from courtline.llm.buffers import iter_arrow_values, chunk_by_size
from courtline.llm.frames import ROW_KEY, AliasedInput, look_up
from courtline.operators.components import connected_components
from courtline.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
BUCKET_SIZE = 8192

_SHINGLE_BATCH_SIZE = 65_535
_COMPARISON_BATCH_SIZE = 1 << 17
_EDGE_BATCH_SIZE = 1 << 16


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute a bigint SimHash: a bit is set if it is set in over half of the shingle hashes (XXH64, seed 42).

    Words are split on ASCII whitespace with A-Z lowercased, and duplicate shingles are each counted.
    Text with fewer than ``shingle_size`` words forms a single shingle, and null or blank text returns zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text or b"", shingle_size)
                for text in iter_arrow_values(texts)
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _block_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bit masks wide enough to fill the buckets. Fingerprints within ``radius`` match on at least one."""
    blocks_per_mask = 1
    while (
        2 ** (FINGERPRINT_BITS * blocks_per_mask // (radius + blocks_per_mask))
        < num_buckets
        and radius + blocks_per_mask < FINGERPRINT_BITS
    ):
        blocks_per_mask += 1
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        (sum(mask_blocks) + 2**63) % 2**64 - 2**63
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _tile_pairs(
    fingerprints: DataFrame, num_fingerprints: int, radius: int, bucket_size: int
) -> DataFrame:
    """Generate candidate tile pairs. Skewed buckets are split into parts that are compared in separate tasks."""
    num_buckets = num_fingerprints // bucket_size + 1
    masks = _block_masks(radius, num_buckets)
    bucket_id = col("pos").cast("long") * num_buckets + pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("col"))), num_buckets
    )
    bucketed = fingerprints.select("fingerprint", posexplode(lit(masks))).select(
        "fingerprint", bucket_id.alias("lane")
    )
    parts_per_bucket = bucketed.groupBy("lane").agg(
        ceil(count("*") / (2 * bucket_size)).alias("parts")
    )
    tiles = materialize(
        look_up(bucketed, parts_per_bucket, ["lane"], len(masks) * num_buckets)
        .withColumns(
            {
                "part": pmod(F.hash("fingerprint"), "parts"),
                "ones": bit_count("fingerprint"),
            }
        )
        .groupBy("lane", "parts", "part", "ones")
        .agg(collect_list("fingerprint").alias("tile"))
    )
    first_part = when(col("gap") == 0, col("part")).otherwise(0)
    probe_tiles = tiles.withColumn(
        "gap", explode(sequence(lit(0), lit(radius)))
    ).select(
        "lane",
        explode(sequence(first_part, col("parts") - 1)).alias("part"),
        (col("ones") + col("gap")).alias("ones"),
        col("tile").alias("visitor"),
    )
    return tiles.join(probe_tiles, ["lane", "part", "ones"]).select("tile", "visitor")


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles and use union-find to return a spanning forest of the pairs within ``radius``."""
    nodes = np.concatenate([left, right])
    parent = np.arange(len(nodes))
    rows_per_batch = _COMPARISON_BATCH_SIZE // len(right) + 1
    for start in range(0, len(left), rows_per_batch):
        distances = np.bitwise_count(
            (left[start : start + rows_per_batch, None] ^ right).view(np.uint64)
        )
        src, dst = np.divmod(np.flatnonzero(distances <= radius), len(right))
        src = parent[src + start]
        dst = parent[dst + len(left)]
        while (is_unmerged := src != dst).any():
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            src = parent[src[is_unmerged]]
            dst = parent[dst[is_unmerged]]
    return np.stack([nodes, nodes[parent]], axis=1)[nodes != nodes[parent]]


def build_fingerprint_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build (``node``, ``other``) edges in both directions among ``num_fingerprints`` distinct fingerprints.

    Two fingerprints are connected if and only if there is a path between them on which each step differs
    by at most ``radius`` bits. A dense group yields a spanning forest rather than all of its pairs.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = (
            _find_spanning_edges(
                tile.values.to_numpy(), probe_tile.values.to_numpy(), radius
            )
            for batch in batches
            for tile, probe_tile in zip(*batch.columns)
        )
        for chunk in chunk_by_size(
            edge_arrays, _EDGE_BATCH_SIZE, lambda edges: len(edges) + 1
        ):
            edges = np.concatenate(chunk)
            yield pa.record_batch(
                {"node": edges.ravel(), "other": edges[:, ::-1].ravel()}
            )

    return (
        _tile_pairs(fingerprints, num_fingerprints, radius, bucket_size)
        .mapInArrow(compare_tiles, "node long, other long")
        .distinct()
    )


def _group_documents(
    source: AliasedInput, shingle_size: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and its group's ``first`` row, comparing only distinct fingerprints."""
    if shingle_size < 1 or not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and the radius from 0 to {FINGERPRINT_BITS - 1}."
        )
    doc_fingerprints = materialize(
        source.keyed().select(
            *ROW_KEY,
            source["doc_id"].alias("doc_id"),
            simhash(source.text(), shingle_size).alias("fingerprint"),
        )
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        ),
        count=count("*"),
    )
    edges = materialize(
        build_fingerprint_edges(
            distinct_fingerprints, metrics["count"], radius, bucket_size
        )
    )
    components = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .join(distinct_fingerprints, "fingerprint")
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    relabelled = (
        components.drop("first")
        .join(representatives.hint("rebalance"), "component")
        .select(*distinct_fingerprints.columns)
    )
    labels = (
        distinct_fingerprints.unionByName(relabelled)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return doc_fingerprints.join(labels.hint("rebalance"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return only each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Null and blank texts
    have fingerprint zero and are matched normally. Duplicate rows are all returned, sharing an id does
    not connect different texts, and a group whose ids are all null has a null ``component_id``.
    """
    grouped = _group_documents(AliasedInput(docs), shingle_words, radius, bucket_size)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing one with the smallest ``doc_id``."""
    source = AliasedInput(docs)
    grouped = _group_documents(source, shingle_words, radius, bucket_size)
    representatives = grouped.filter(
        (col("doc") == col("first.doc")) & (col("variant") == col("first.variant"))
    )
    ranked = source.keyed().withColumn(
        "copy", row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    )
    return source.finish(
        ranked.filter(col("copy") == 1).join(
            representatives.select(*ROW_KEY).distinct(), list(ROW_KEY)
        )
    )
