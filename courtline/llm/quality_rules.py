"""Quality rules whose thresholds adapt to each language and source, in SQL functions alone.

What is normal differs: German has long words, and a forum on programming has many symbols. So each
signal is sketched per language and source, and a document fails only if it lies far outside its
own group. A group of clean documents loses nothing, as it would if a percentile were cut off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from courtline.llm import quantile_sketch
from courtline.llm.frames import WORD, AliasedInput, bind, look_up, split_words
from courtline.sources.scratch import materialize, materialize_with_metrics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)

_WINDOW_WORDS = 3
_SCOPES = {
    "own": ["signal", "language", "origin"],
    "of_language": ["signal", "language"],
    "of_corpus": ["signal"],
}


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two of the ``COUNTS``. High values are suspect, and low ones too if it is ``two_sided``.

    ``min_spread`` is the least rough spread, by which junk is set aside before a group's spread is
    measured. It also stands in for the spread of a group whose documents nearly all have one value.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.2, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.015),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.05),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.03),
)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array, and keep the items whose ``key`` occurs more than once."""

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: key(item).isin(
                key(get(ordered, at - 1)), key(get(ordered, at + 1))
            ),
        )

    return bind(sort_array(items), repeated)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur twice. Sorting hashes finds suspects, and only those are compared."""

    def ticket(_: Column, at: Column) -> Column:
        window_hash = F.hash(*[get(words, at + step) for step in range(_WINDOW_WORDS)])
        return shiftleft(window_hash.cast("long"), 32) + at

    def spelled_out(suspect: Column) -> Column:
        at = suspect.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(words, at + 1, _WINDOW_WORDS), " ").alias("words"),
            at.alias("at"),
        )

    openers = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    suspects = _filter_repeated_items(
        transform(openers, ticket), lambda suspect: shiftright(suspect, 32)
    )
    windows = _filter_repeated_items(
        transform(suspects, spelled_out), lambda window: window.words
    )
    covered = transform(
        windows, lambda window: sequence(window.at, window.at + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` of each whole ``text``; all are 0 for a null or blank one.

    Words are separated by ASCII white space, and ``word_chars`` are their code points. Lines
    count only if they hold a word, and ``n_dup_lines`` are those equal to an earlier line.
    ``n_repeat_words`` are the words in three-word windows that occur at least twice.
    """
    source = AliasedInput(docs)
    text = source.text()
    words = col("words")
    lines = col("lines")
    split = source.rows.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(words, _count_repeated_words),
        "n_lines": size(lines),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return source.finish(
        split, **{name: counts[name].cast("long") for name in COUNT_COLUMNS}
    )


def _estimate_median_and_spread(
    sketches: DataFrame, signals: Sequence[QualitySignal], min_group: int
) -> DataFrame:
    """Give each sketch's ``median``, and its ``rough`` spread: the way to the nearer quartile, or ``min_spread``."""
    groups = sketches.select(*_SCOPES["own"]).distinct()
    for name, key in _SCOPES.items():
        found = quantile_sketch.quantiles(
            quantile_sketch.merge_sketches(sketches, key),
            key,
            lower=0.25,
            median=0.5,
            upper=0.75,
        )
        trusted = (
            found if name == "of_corpus" else found.filter(col("weight") >= min_group)
        )
        groups = groups.join(
            trusted.select(*key, struct("lower", "median", "upper").alias(name)),
            key,
            "left",
        )

    usual = coalesce(*_SCOPES)
    min_spread = coalesce(
        *[when(col("signal") == each.name, each.min_spread) for each in signals]
    )
    rough = greatest(
        least(usual.upper - usual.median, usual.median - usual.lower), min_spread
    )
    return groups.select(
        *_SCOPES["own"], usual.median.alias("median"), rough.alias("rough")
    )


def derive_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal],
    spreads: float,
    min_group: int,
) -> DataFrame:
    """Turn sketches per ``language``, ``origin`` and ``signal`` into each group's map of ``limits``.

    Limits lie so many ``spreads`` from the median. The spread is the root mean square distance from
    the median, which unlike a quartile also measures a signal that is mostly 0. It leaves out values
    beyond as many rough spreads, a bound that junk on one side cannot widen until it is half of the group.

    A group of fewer than ``min_group`` documents uses its language's median, or else that of the corpus.
    With fewer values off the median it borrows the spread likewise, unless its rough one is smaller.
    """
    groups = materialize(_estimate_median_and_spread(sketches, signals, min_group))
    signal = col("signal")
    median = col("median")
    weight = col("weight")
    distance = F.abs(quantile_sketch.bucket_value() - median)
    plausible = sketches.join(groups, _SCOPES["own"]).filter(
        distance <= spreads * col("rough")
    )
    is_trusted = F.sum(when(distance > 0, weight)) >= min_group
    spread = when(is_trusted, sqrt(F.sum(weight * distance * distance) / F.sum(weight)))
    for name, key in _SCOPES.items():
        groups = groups.join(
            plausible.groupBy(*key).agg(spread.alias(name)), key, "left"
        )

    reach = spreads * coalesce(
        "own", least(coalesce("of_language", "of_corpus"), "rough")
    )
    low = when(
        signal.isin([each.name for each in signals if each.two_sided]), median - reach
    ).otherwise(0.0)
    limits = struct(signal, struct(low.alias("low"), (median + reach).alias("high")))
    return groups.groupBy("language", "origin").agg(
        map_from_entries(collect_list(limits)).alias("limits")
    )


def apply_quality_rules(
    measured: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = 10.0,
    min_group: int = 30,
) -> DataFrame:
    """Add ``base_failed``, the names of the ``failed_signals`` and ``kept`` to the result of :func:`measure_texts`.

    A document fails the base rules with fewer than ``MIN_WORDS`` words, which includes null and
    empty texts, or with more than ``MAX_REPEATED_PERCENT`` of them repeated. All others shape the
    thresholds of their ``lang`` and ``source`` and are judged by them. A null language or source
    is a value like any other, repeated rows each count, and a value on a threshold passes.
    So does a count of one, such as a single repeated line, whose ratio only tells how short the text is.

    The input is written to the shared folder once, so drop ``text`` first if it is not needed.
    """
    source = AliasedInput(measured)
    too_repetitive = (
        100 * source["n_repeat_words"] > MAX_REPEATED_PERCENT * source["n_words"]
    )
    rows = materialize(source.rows).withColumns(
        {
            "language": struct(source["lang"].alias("name")),
            "origin": struct(source["source"].alias("name")),
            "base_failed": (source["n_words"] < MIN_WORDS) | too_repetitive,
        }
    )
    readings = array(
        *[
            struct(
                lit(each.name).alias("signal"),
                source[each.count].alias("counted"),
                try_divide(source[each.count], source[each.per]).alias("value"),
            )
            for each in signals
        ]
    )
    observed = rows.filter(~col("base_failed")).select(
        "language", "origin", inline(readings)
    )
    sketches = materialize(
        quantile_sketch.build_sketches(
            observed, ["language", "origin", "signal"], col("value")
        )
    )
    thresholds, seen = materialize_with_metrics(
        derive_thresholds(sketches, signals, spreads, min_group), groups=F.count("*")
    )

    def is_outside(reading: Column) -> Column:
        limit = col("limits")[reading.signal]
        return (reading.counted > 1) & ~reading.value.between(limit.low, limit.high)

    judged = look_up(
        rows, thresholds, ["language", "origin"], seen["groups"] * len(signals)
    )
    judged = judged.withColumn("failed_signals", F.filter(readings, is_outside).signal)
    return source.finish(
        judged,
        "base_failed",
        "failed_signals",
        kept=~col("base_failed") & (size("failed_signals") == 0),
    )
