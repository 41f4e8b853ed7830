"""Feature and label drift relative to the training data, used to decide when to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    greatest,
    inline,
    struct,
    trunc,
    when,
)

from courtline.functions.conditions import coalesce_zero
from courtline.model.features import FEATURE_COLUMNS, LABEL
from courtline.model.periods import read_period
from courtline.operators.series import SeriesSpec, scan
from courtline.sources.scratch import materialize

_MONITORED_COLUMNS = (*FEATURE_COLUMNS, LABEL)


def _value_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per feature and value, with its training count (``trained``) and monthly test counts (``months``).

    Values are rounded to nine decimals so that floating-point error does not break ties.
    """
    month = col("month_start")
    row_count = col("count")
    combined = test.withColumn("month_start", trunc("game_date", "month")).unionByName(
        train, allowMissingColumns=True
    )
    return (
        combined.unpivot(
            "month_start",
            [col(name).cast("double").alias(name) for name in _MONITORED_COLUMNS],
            "feature_name",
            "raw",
        )
        .groupBy("feature_name", F.round("raw", 9).alias("value"), month)
        .count()
        .groupBy("feature_name", "value")
        .agg(
            coalesce_zero(F.sum(when(month.isNull(), row_count))).alias("trained"),
            collect_list(
                when(month.isNotNull(), struct(month, row_count.alias("seen")))
            ).alias("months"),
        )
    )


def compute_monthly_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare each test month with the full training set by mean and exact Kolmogorov-Smirnov ``distance``.

    The difference between the two empirical CDFs peaks at or just below a value observed in the
    month, so there is no need to cross join each month with all training values.
    """
    value = col("value")
    train_count = col("trained")
    month_count = col("seen")
    train_cumulative = scan(
        materialize(_value_counts(train, test)),
        SeriesSpec(("value",), "feature_name"),
        running={"trained_so_far": train_count},
        totals={"train_rows": train_count, "train_sum": train_count * value},
    )
    by_month = train_cumulative.select("*", inline("months")).drop("months")
    month_cumulative = scan(
        materialize(
            by_month.withColumn("ladder", concat_ws(" ", "feature_name", "month_start"))
        ),
        SeriesSpec(("value",), "ladder"),
        running={"seen_so_far": month_count},
        totals={"month_rows": month_count},
    )
    train_rows = col("train_rows")
    month_rows = col("month_rows")
    cdf_diff_at = col("seen_so_far") / month_rows - col("trained_so_far") / train_rows
    cdf_diff_below = (col("seen_so_far") - month_count) / month_rows - (
        col("trained_so_far") - train_count
    ) / train_rows
    return month_cumulative.groupBy(
        "feature_name", "month_start", train_rows, month_rows
    ).agg(
        (F.max("train_sum") / train_rows).alias("train_mean"),
        (F.sum(month_count * value) / month_rows).alias("month_mean"),
        F.max(greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_below))).alias("distance"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly feature and label drift relative to the training set."""
    split = read_period(spark, data_dir).split()
    return compute_monthly_drift(split.train.rows, split.test.rows)
