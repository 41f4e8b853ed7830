"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is
materialized to shared storage, so losing an executor never forces a whole stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from courtline.llm.decontamination import find_benchmark_leaks
from courtline.llm.frames import WORD
from courtline.llm.line_dedup import remove_copied_lines
from courtline.llm.mixing import (
    assign_cyclic_weights,
    measure_words,
    mix_sources,
    explode_copies,
)
from courtline.llm.quality_rules import apply_quality_rules, compute_text_stats
from courtline.llm.queries import MAX_COPIES, MIX_SHARE, WEIGHT_CYCLE, read_corpus_table
from courtline.llm.simhash import drop_near_duplicates
from courtline.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates pass or fail together."""
    flagged_df = apply_quality_rules(compute_text_stats(docs.select(*DOCUMENT_COLUMNS)))
    return flagged_df.filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines copied from earlier documents, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    is_changed = size("removed_lines") > 0
    return (
        remove_copied_lines(docs)
        .filter(~is_changed | col("text").rlike(WORD))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest ID. Texts without words form a single group."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = find_benchmark_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each ``copy``. A null source is treated as its own source."""
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    mixed_df = mix_sources(
        measure_words(docs.select(*DOCUMENT_COLUMNS)), weights, MIX_SHARE, MAX_COPIES
    )
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("source_mixing", resample_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
