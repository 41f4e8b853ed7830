"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    xxhash64,
)

from courtline.operators.joins import MAX_BROADCAST_KEYS

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc", "variant")

_MAX_ID = 2**63 - 1


class AliasedInput:
    """An input DataFrame with positional column aliases, to avoid name collisions with intermediate columns."""

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self._aliases = [f"input_{i}" for i in range(len(self._names))]
        self.rows = table.toDF(*self._aliases)

    def alias(self, name: str) -> str:
        """Return the alias of an input column in ``rows``."""
        if name not in self._names:
            raise ValueError(
                f"The input needs a column {name}, but has only {self._names}."
            )
        return self._aliases[self._names.index(name)]

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def text(self, name: str = "text") -> Column:
        """Return a column cast to string, with nulls replaced by the empty string."""
        return coalesce(self[name].cast("string"), lit(""))

    def decodable(self, name: str = "text") -> Column:
        """Like :meth:`text`, but replace invalid UTF-8 bytes with U+FFFD so Python can decode the value."""
        return make_valid_utf8(self.text(name))

    def keyed(self) -> DataFrame:
        """Add a non-null ``ROW_KEY`` that sorts by ``doc_id`` (nulls last) and distinguishes texts sharing an id."""
        doc_id = self["doc_id"].cast("long")
        return self.rows.withColumns(
            {
                "doc": coalesce(doc_id, lit(_MAX_ID)),
                "variant": xxhash64(doc_id, self.text()),
            }
        )

    def finish(self, rows: DataFrame, /, *kept: str, **results: Column) -> DataFrame:
        """Restore the original column names, then append the ``kept`` intermediate columns and ``results``."""
        results = {**{name: col(name) for name in kept}, **results}
        passthrough_cols = [
            col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names)
            if name.lower() not in results
        ]
        return rows.select(
            *passthrough_cols, *[column.alias(name) for name, column in results.items()]
        )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluated once per row. Inlined in an array function, it would run per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def look_up(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    table_rows: int,
    how: str = "left",
) -> DataFrame:
    """Join a narrow lookup table of up to ``table_rows`` rows: broadcast if small, else use a splittable shuffle."""
    can_broadcast = table_rows <= MAX_BROADCAST_KEYS
    return rows.join(
        broadcast(table) if can_broadcast else table.hint("rebalance"),
        list(join_keys),
        how,
    )


def bounded_sample(
    rows: DataFrame, hash_col: Column, max_rows: int, approx_count: int
) -> list[Row]:
    """Collect up to ``max_rows`` of about ``approx_count`` rows, sampled deterministically by ``hash_col``."""
    sampled_df = rows.filter(hash_col % max(1, approx_count // (2 * max_rows)) == 0)
    return sampled_df.orderBy(hash_col).limit(max_rows).collect()
