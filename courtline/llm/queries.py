"""Reports that each run one corpus operator, with production settings, on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.types import StructType

from courtline.llm.decontamination import find_benchmark_leaks
from courtline.llm.html_extraction import extract_main_text, train_block_labeller
from courtline.llm.language_id import identify_languages, train_language_models
from courtline.llm.line_dedup import remove_copied_lines
from courtline.llm.mixing import assign_cyclic_weights, measure_words, mix_sources
from courtline.llm.quality_rules import apply_quality_rules, compute_text_stats
from courtline.llm.simhash import near_duplicate_groups
from courtline.llm.suffix_dedup import remove_repeated_strings
from courtline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from courtline.sources.tables import create_small_dataframe, resolve_table_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Training mix settings: round-robin source weights, size relative to the corpus, and maximum copies per document.
WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the crawl rules allow or block each page's URL."""
    rules = create_small_dataframe(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    evaluated = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules for its language and source."""
    evaluated = apply_quality_rules(
        compute_text_stats(_read_documents(spark, data_dir, "lang", "source")).drop(
            "text"
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("failed_signals", ",").alias("failed_signals"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a block labeller on a sample of the pages, and extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and the minimum edit distance."""
    contamination = find_benchmark_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = _read_documents(spark, data_dir, "source")
    mixed = mix_sources(
        measure_words(docs).drop("text"),
        assign_cyclic_weights(docs, WEIGHT_CYCLE),
        MIX_SHARE,
        MAX_COPIES,
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines copied from earlier documents."""
    return remove_copied_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_chars",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language ID models on three folds and predict on all four. Rows with a null id belong to no fold."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~is_held_out))
    )
    held_out = coalesce(is_held_out, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")
