"""URL allowlists and blocklists, matched with an equi-join on hash prefixes.

A rule specifies a host and a path prefix. Each URL is expanded into the host-suffix and path-prefix
expressions that could equal a rule. These are joined to the rules on the first four bytes of their
SHA-256 digests, and each match is then verified against the full digest. The cost per URL depends
only on the number of distinct rule lengths, not on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    startswith,
    struct,
    substring,
    translate,
    unhex,
)

from courtline.llm.frames import AliasedInput, look_up

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _with_digest(
    df: DataFrame, host: Column, path: Column, prefix_bytes: int
) -> DataFrame:
    """Add the SHA-256 ``digest`` and its ``prefix``. ``?`` is a safe separator, as no URL host or path contains it."""
    hashed = df.withColumn("digest", unhex(sha2(concat(host, lit("?"), path), 256)))
    return hashed.withColumn(
        "prefix", conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    )


def _expand_lookup_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Explode each URL into hashed ``host`` suffix and ``path`` prefix pairs, for the sizes that occur in rules."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    expanded = urls.withColumn(
        "labels", explode_sizes(label_counts, _count_host_labels(col("host")))
    )
    expanded = expanded.withColumn(
        "length", explode_sizes(path_lengths, length("path"))
    )
    host_suffix = expr("substring_index(host, '.', -labels)")
    path_prefix = left("path", "length")
    return _with_digest(expanded, host_suffix, path_prefix, prefix_bytes)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    the URL's path starts with the rule's path. The longest rule takes precedence, with ties
    resolved in favor of blocking. URLs that match no rule get the ``default`` verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    A URL that is null or has no ``://`` has an empty host and path. Rules without a host or a
    valid verdict are ignored, a null rule path matches every path, and rules are deduplicated.
    """
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_count, label_counts, path_lengths = valid_rules.agg(
        count("*"),
        collect_set(_count_host_labels(col("host"))),
        collect_set(length("path")),
    ).first()
    rule = concat("host", "path")
    hashed_rules = _with_digest(
        valid_rules, col("host"), col("path"), prefix_bytes
    ).select(
        "prefix",
        col("digest").alias("rule_digest"),
        struct(
            length(rule), col("verdict") == BLOCK, rule.alias("rule"), "verdict"
        ).alias("precedence"),
    )

    source = AliasedInput(pages)
    host, path = (
        regexp_extract(source.text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = source.rows.withColumns({"host": _lower_ascii(host), "path": path})
    expressions = _expand_lookup_expressions(
        parsed.select("host", "path"), label_counts, path_lengths, prefix_bytes
    )
    # Digests have a fixed length, so startswith tests equality. Using == would add the digest to the join key.
    best_matches = (
        look_up(expressions, hashed_rules.distinct(), ["prefix"], rule_count, "inner")
        .filter(startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
    )
    return source.finish(
        parsed.join(best_matches.hint("rebalance"), ["host", "path"], "left"),
        "host",
        "path",
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )
