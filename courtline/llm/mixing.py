"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only SQL functions.

A source upsampled to 1.4 times its size contributes one guaranteed copy of every document and a second
copy of a sample of them. The sample is stratified by document size. Each stratum's sample size is
fixed in advance, so the sampled word count has low variance even when document sizes are skewed.
Within a stratum, documents are ranked by random odds divided by their inclusion odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from courtline.functions.conditions import to_indicator
from courtline.llm.frames import AliasedInput, look_up, split_words
from courtline.operators.series import SeriesSpec, with_row_number
from courtline.sources.scratch import materialize, materialize_with_metrics

_CLASSES_PER_DOUBLING = 4
_PREFERENCE_STEPS = 1000
_STRATUM = ["origin", "size_class"]
_EPSILON = 1e-12


def measure_words(docs_df: DataFrame) -> DataFrame:
    """Add each ``text``'s word count as ``size`` and its fraction of distinct words as ``preference``."""
    source = AliasedInput(docs_df)
    tokenized_df = source.rows.withColumn("words", split_words(source.text()))
    word_count = F.size("words")
    return source.finish(
        tokenized_df,
        size=word_count.cast("long"),
        preference=try_divide(F.size(array_distinct("words")), word_count),
    )


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, with the null source last."""
    source = AliasedInput(docs_df)
    names_df = source.rows.select(
        source["source"].cast("string").alias("source")
    ).distinct()
    sortable_df = materialize(
        names_df.withColumns(
            {"unknown": isnull("source"), "name": coalesce("source", lit(""))}
        )
    )
    numbered_df = with_row_number(sortable_df, SeriesSpec(("unknown", "name")), "place")
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def _target_size(sources_df: DataFrame, total_share: float, max_copies: int) -> Column:
    """Compute each source's target word count by water-filling, redistributing capped sources' excess by ``weight``."""
    size = col("source_size")
    weight = col("weight")
    max_size = (size * max_copies).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_size
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(size * to_indicator(is_capped)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            return least(weight * words_per_weight, max_size)
        words_per_weight = (
            total_share * total_size - max_copies * capped_size
        ) / uncapped_weight
        prev_num_capped = num_capped


def _sample_sizes(strata: Column, fraction: Column) -> Column:
    """Round each stratum's sample size to whole documents, carrying the remainder to the next smaller size class."""

    def allocate(acc: Column, stratum: Column) -> Column:
        word_budget = acc.owed + fraction * stratum.words
        mean_size = stratum.words / stratum.members
        unrounded_size = coalesce(
            try_divide(word_budget, mean_size), fraction * stratum.members
        )
        sample_size = least(
            greatest(F.round(unrounded_size).cast("long"), lit(0)), stratum.members
        )
        return struct(
            (word_budget - sample_size * mean_size).alias("owed"),
            concat(acc.sizes, array(sample_size)).alias("sizes"),
        )

    initial_value = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("sizes")
    )
    return aggregate(strata, initial_value, allocate).sizes


def _plan_strata(
    docs_df: DataFrame, weights_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each stratum's source target, guaranteed copies (``certain``) and extra-copy sample size (``wanted``)."""
    source_weights_df = weights_df.groupBy(
        struct(col("source").cast("string").alias("name")).alias("origin")
    ).agg(F.max("weight").cast("double").alias("weight"))
    stratum = struct("size_class", "members", "words", "mean_liking")
    sources_df = materialize(
        docs_df.groupBy(*_STRATUM)
        .agg(
            count("*").alias("members"),
            F.sum("size").alias("words"),
            avg("liking").alias("mean_liking"),
        )
        .groupBy("origin")
        .agg(
            F.sum("words").alias("source_size"),
            sort_array(collect_list(stratum), asc=False).alias("classes"),
        )
        .join(source_weights_df, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    return (
        sources_df.withColumn(
            "target", _target_size(sources_df, total_share, max_copies)
        )
        .withColumns(
            {
                "certain": floor(sampling_rate),
                "wanted": _sample_sizes(
                    col("classes"), sampling_rate - floor(sampling_rate)
                ),
            }
        )
        .select(
            "origin",
            "source_size",
            "target",
            "certain",
            inline(arrays_zip("classes", "wanted")),
        )
        .select("origin", "source_size", "target", "certain", "wanted", "classes.*")
    )


def _with_pareto_rank(docs_df: DataFrame) -> DataFrame:
    """Add ``inclusion`` probabilities summing to ``wanted``, the Pareto ``rank``, and its bucket (``band``).

    Each stratum has about sqrt(``members``) buckets.
    """

    def to_odds(probability: Column) -> Column:
        return greatest(probability, lit(_EPSILON)) / greatest(
            1 - probability, lit(_EPSILON)
        )

    fraction = col("wanted") / col("members")
    inclusion_prob = (
        fraction
        + least(fraction, 1 - fraction)
        * (col("liking") - col("mean_liking"))
        / _PREFERENCE_STEPS
    )
    odds_ratio = to_odds(col("draw")) / to_odds(inclusion_prob)
    approx_quantile = 1 - 1 / (1 + odds_ratio * to_odds(fraction))
    return docs_df.withColumns(
        {
            "inclusion": inclusion_prob,
            "rank": struct(odds_ratio.alias("quotient"), "serial"),
            "band": floor(approx_quantile * sqrt("members")),
        }
    )


def _find_cutoff_ranks(ranked_df: DataFrame, num_strata: int) -> DataFrame:
    """Find each stratum's exact ``wanted``-th rank, sorting only the bucket that cumulative counts place it in."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM).orderBy("band")
    )
    cutoff_buckets_df = (
        ranked_df.groupBy(*_STRATUM, "wanted", "band")
        .count()
        .withColumn("needed", col("wanted") - cumulative_count + col("count"))
        .filter(col("needed").between(1, col("count")))
        .select(*_STRATUM, "band", "needed")
    )
    return (
        look_up(ranked_df, cutoff_buckets_df, [*_STRATUM, "band"], num_strata, "inner")
        .withColumn(
            "place", row_number().over(Window.partitionBy(*_STRATUM).orderBy("rank"))
        )
        .filter(col("place") == col("needed"))
        .select(*_STRATUM, col("rank").alias("last_rank"))
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    total_share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``total_share`` times the corpus size.

    ``docs_df`` has ``doc_id``, ``source``, ``size`` and a ``preference`` from 0 to 1, such as a quality
    score or the output of :func:`measure_words`, which raises the probability of an extra copy.
    ``weights_df`` has ``source`` and ``weight``. Each target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources by weight. Also adds
    ``source_size``, the source's ``target``, the extra copy's ``inclusion`` probability, and the
    sampled word count (``taken``).

    A null source is treated as its own source, and sources without a weight get no copies. A null
    size or preference is treated as 0. Duplicate rows count as separate documents. Sampling hashes
    the ``seed``, id, size and preference, so it is reproducible; ties are broken by stored row order.
    The input is materialized once to the shared directory, so drop ``text`` first if it is not needed.
    """
    source = AliasedInput(docs_df)
    size = greatest(source["size"].cast("long"), lit(0))
    quantized_preference = F.round(
        least(greatest(source["preference"], lit(0.0)), lit(1.0)) * _PREFERENCE_STEPS
    ).cast("int")
    sampling_columns = {
        "origin": struct(source["source"].cast("string").alias("name")),
        "size": size,
        "size_class": floor(log2(size + 1) * _CLASSES_PER_DOUBLING),
        "liking": quantized_preference,
        "draw": (
            shiftrightunsigned(
                xxhash64(lit(seed), source["doc_id"], size, quantized_preference), 12
            )
            + 0.5
        )
        / 2**52,
        "serial": monotonically_increasing_id(),
    }
    stratified_df = materialize(source.rows.withColumns(sampling_columns))
    plan_df, metrics = materialize_with_metrics(
        _plan_strata(stratified_df, weights_df, total_share, max_copies),
        strata=count("*"),
    )
    ranked_df = _with_pareto_rank(
        look_up(stratified_df, plan_df, _STRATUM, metrics["strata"])
    )
    with_cutoffs_df = look_up(
        ranked_df,
        materialize(_find_cutoff_ranks(ranked_df, metrics["strata"])),
        _STRATUM,
        metrics["strata"],
    )
    copies = (col("certain") + to_indicator(col("rank") <= col("last_rank"))).cast(
        "int"
    )
    return source.finish(
        with_cutoffs_df,
        "source_size",
        "target",
        "inclusion",
        copies=copies,
        taken=copies * col("size"),
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per ``copy``, numbered from 1."""
    source = AliasedInput(mixed_df)
    return source.finish(
        source.rows.filter(source["copies"] > 0),
        copy=explode(sequence(lit(1), source["copies"])),
    )
