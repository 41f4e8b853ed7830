"""String helpers for normalizing names and deriving safe partition directory names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sha2,
    trim,
    when,
)


def normalize_name(name: Column) -> Column:
    """Normalize Unicode form, case and spacing, preserving accents.

    Spark has no built-in NFC normalization, so that step runs in a pandas UDF.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(name))), " {2,}", " ")


def safe_partition_name(value: Column) -> Column:
    """Return a unique directory name: the value itself if path-safe, ``NONE`` if null, and a hash otherwise.

    Spark's default partition naming would conflate null with the empty string, and allow names
    that a file system may reject.
    """
    is_path_safe = value.rlike(r"\A[0-9a-z][0-9a-z_-]{0,63}\z")
    return (
        when(value.isNull(), "NONE")
        .when(is_path_safe, value)
        .otherwise(concat(lit("X"), sha2(value, 256)))
    )
