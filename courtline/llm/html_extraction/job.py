"""Train the block labeller on a bounded sample, then run inference on all pages without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from courtline.llm.buffers import iter_arrow_values, chunk_by_size
from courtline.llm.frames import AliasedInput, bounded_sample
from courtline.llm.html_extraction.blocks import Block, BlockParser
from courtline.llm.html_extraction.features import NUM_FEATURES, vectorize_blocks
from courtline.llm.html_extraction.labeller import BlockLabeller
from courtline.llm.html_extraction.training import (
    generate_synthetic_pages,
    label_by_landmarks,
)

_HIDDEN_SIZE = 24
_TRAINING_BLOCKS = 96
_TRAINING_WORDS = 200_000
_BLOCK_BATCH_SIZE = 4096
_CHUNK_CHARS = 2_000_000
_BLOCK_OVERHEAD_CHARS = 200


def fit_block_labeller(
    sample: Iterable[str], num_synthetic_pages: int = 3000, seed: int = 0
) -> BlockLabeller:
    """Fit a labeller on the ``sample`` pages that have landmarks, plus synthetic pages built from sampled words."""
    pages = list(map(BlockParser().blocks, sample))
    words = list(
        islice(
            (
                word
                for blocks in pages
                for block in blocks
                for word in block.text.split()
            ),
            _TRAINING_WORDS,
        )
    )
    half = _TRAINING_BLOCKS // 2
    truncated_pages = [blocks[:half] + blocks[half:][-half:] for blocks in pages]
    weakly_labelled = [
        (blocks, labels)
        for blocks in truncated_pages
        if any(labels := label_by_landmarks(blocks))
    ]
    examples = [
        (vectorize_blocks(blocks).astype(np.float16), np.array(labels, np.float32))
        for blocks, labels in chain(
            weakly_labelled, generate_synthetic_pages(words, num_synthetic_pages, seed)
        )
    ]
    rng = np.random.default_rng(seed)
    labeller = BlockLabeller.untrained(NUM_FEATURES, _HIDDEN_SIZE, rng)
    labeller.fit(examples, rng)
    return labeller


def train_block_labeller(
    pages: DataFrame, sample_size: int = 200, max_page_chars: int = 250_000
) -> BlockLabeller:
    """Train on a deterministic sample of up to ``sample_size`` pages with at most ``max_page_chars`` of ``html``.

    If no page qualifies, the labeller is trained on synthetic pages only.
    """
    source = AliasedInput(pages)
    html_df = source.rows.select(source.decodable("html").alias("html"))
    eligible_df = html_df.filter(length("html").between(1, max_page_chars))
    sample = bounded_sample(eligible_df, xxhash64("html"), sample_size, pages.count())
    return fit_block_labeller(row.html for row in sample)


def iter_main_texts(pages: Iterable[str], labeller: BlockLabeller) -> Iterator[str]:
    """Label pages in batches and yield each page's content blocks, joined by newlines."""

    def estimate_size(blocks: list[Block]) -> int:
        return sum(len(block.text) for block in blocks) + _BLOCK_OVERHEAD_CHARS * (
            len(blocks) + 1
        )

    for chunk in chunk_by_size(
        map(BlockParser().blocks, pages), _CHUNK_CHARS, estimate_size
    ):
        block_batches = chunk_by_size(
            chain.from_iterable(chunk), _BLOCK_BATCH_SIZE, lambda _: 1
        )
        feature_batches = chain(
            [np.zeros((0, NUM_FEATURES), np.float32)],
            map(vectorize_blocks, block_batches),
        )
        embeddings = np.concatenate(
            [labeller.embed(batch) for batch in feature_batches]
        )
        labels = iter(
            labeller.is_content(
                embeddings, np.array([len(blocks) for blocks in chunk])
            ).tolist()
        )
        for blocks in chunk:
            yield "\n".join(block.text for block in compress(blocks, labels))


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, one block per line, and its code point count as ``n_chars``.

    Character references are decoded, and whitespace or a single ``<br>`` collapses to one space.
    Scripts, styles and hidden elements are always excluded. Null, empty and content-free pages produce
    an empty string. Unclosed markup extends to the end of the page. Duplicate rows each get a result.
    """

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            iter_main_texts(iter_arrow_values(batch), labeller),
            pa.string(),
            size=len(batch),
        )

    source = AliasedInput(pages)
    extracted_df = source.rows.withColumn(
        "text", main_text_udf(source.decodable("html"))
    )
    return source.finish(extracted_df, "text", n_chars=length("text").cast("long"))
