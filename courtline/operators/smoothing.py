"""Exponential smoothing as a window sum instead of a loop over rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from courtline.functions.ratios import integer_divide
from courtline.operators.series import SeriesSpec, scan

# Over one block a row's weight decays to e**-200. That is about 70 orders of magnitude below
# double precision, while the inverse weight over two blocks is still far from overflowing.
_DECAY_PER_BLOCK = 200


def with_smoothed(
    df: DataFrame, series: SeriesSpec, value_col: str, span: int
) -> DataFrame:
    """Add the exponential moving average excluding (``smoothed_before``) and including (``smoothed_after``) each row.

    The average starts at the first value and uses the smoothing factor ``2 / (span + 1)``;
    ``value_col`` must not contain nulls. The recurrence unrolls to a running sum of values divided
    by their decay. To avoid overflow, the sum restarts in every block of rows, using the previous
    block as warm-up. This also distributes a long series across many tasks.
    """
    if span < 2:
        raise ValueError(f"The span must be at least 2, not {span}.")
    alpha = 2 / (span + 1)
    block_size = int(_DECAY_PER_BLOCK / -math.log1p(-alpha))

    numbered_df = scan(
        df, series, running={"_place": lit(1)}, totals={"_length": lit(1)}
    )
    row_number = col("_place")
    own_block = integer_divide(row_number - 1, lit(block_size))
    last_block = integer_divide(col("_length") - 1, lit(block_size))
    blocks_df = numbered_df.withColumn(
        "_block", explode(sequence(own_block, least(own_block + 1, last_block)))
    )

    window = Window.partitionBy(*series.key, "_block").orderBy("_place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    decay = F.pow(lit(1 - alpha), row_number - 1 - col("_block") * block_size)
    weighted_value = when(row_number == 1, 1.0).otherwise(alpha) * col(value_col)
    ema = decay * F.sum(weighted_value / decay).over(running_window)
    clamped_ema = least(
        greatest(ema, F.min(value_col).over(running_window)),
        F.max(value_col).over(running_window),
    )
    return (
        blocks_df.withColumn("smoothed_after", clamped_ema)
        .withColumn("smoothed_before", lag("smoothed_after").over(window))
        .filter(col("_block") == own_block)
        .drop("_place", "_length", "_block")
    )
