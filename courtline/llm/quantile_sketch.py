"""A mergeable quantile sketch stored as DataFrame rows.

Values are counted in logarithmically spaced buckets, as in DDSketch (Masson, Rim
and Lee, 2019). Every quantile is accurate to within ``RELATIVE_ERROR``, and nine orders of
magnitude take about a thousand rows. Sketches merge by summing counts, so they do not depend on how
the data was partitioned, and stored sketches from separate loads can be combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, key: Sequence[str], value: Column) -> DataFrame:
    """Return one row per ``key`` and ``bucket`` with its ``weight``. ``value`` must be non-null and non-negative."""
    bucket = when(value > 0, ceil(log(value) / math.log(_GAMMA))).otherwise(
        _ZERO_BUCKET
    )
    return df.groupBy(*key, bucket.alias("bucket")).agg(count("*").alias("weight"))


def merge_sketches(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``key``."""
    return sketches.groupBy(*key, "bucket").agg(F.sum("weight").alias("weight"))


def bucket_value() -> Column:
    """Return the representative value of a ``bucket``."""
    return 2 * F.pow(lit(_GAMMA), "bucket") / (1 + _GAMMA)


def quantiles(
    sketches: DataFrame, key: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total ``weight`` and, per named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*key)
    cumulative = sketches.withColumns(
        {
            "covered": F.sum("weight").over(window.orderBy("bucket")),
            "total": F.sum("weight").over(window),
        }
    )
    return cumulative.groupBy(*key).agg(
        F.sum("weight").alias("weight"),
        *[
            F.min(
                when(col("covered") >= probability * col("total"), bucket_value())
            ).alias(name)
            for name, probability in probabilities.items()
        ],
    )
