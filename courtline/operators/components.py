"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from courtline.sources.scratch import (
    drop_materialized,
    coalesce_for_write,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, separately for each ``group_cols`` group.

    ``edges`` has ``node`` and ``other``, and must contain every edge in both directions. In each
    iteration a node merges into whichever of itself and its neighbors has the lowest hash.
    Reseeding the hash each time shrinks the graph by a constant fraction even if it is one long
    chain, so the number of iterations is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def hash_node(name: str) -> Column:
        return struct(
            xxhash64(lit(len(mappings)), name).alias("draw"), col(name).alias("holder")
        )

    def relabel(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
        lookup = mapping.select(
            *group_cols, col("node").alias(name), col("component").alias("merged")
        )
        return (
            df.join(lookup, [*group_cols, name], "left")
            .withColumn(name, coalesce("merged", name))
            .drop("merged")
        )

    mappings: list[DataFrame] = []
    edge_count, prev_materialized = edges.count(), []
    while edge_count or not mappings:
        representative = F.min(least(hash_node("node"), hash_node("other")))["holder"]
        mapping = materialize(
            coalesce_for_write(
                edges.groupBy(*group_cols, "node").agg(
                    representative.alias("component")
                ),
                edge_count,
            )
        )
        mappings.append(mapping)
        contracted = relabel(
            relabel(edges.select(*group_cols, "node", "other"), "node", mapping),
            "other",
            mapping,
        )
        remaining = coalesce_for_write(
            contracted.filter("node <> other").distinct(), edge_count
        )
        edges, metrics = materialize_with_metrics(remaining, links=count("*"))
        drop_materialized(*prev_materialized)
        edge_count = metrics["links"]
        prev_materialized = [edges]

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels
