"""Chronological train/test splits, so that a model is always tested on games later than its training data."""

from __future__ import annotations

import datetime
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from courtline.model.features import (
    DERIVED_FEATURES,
    FEATURE_COLUMNS,
    LABEL,
    build_features,
)
from courtline.sources.schemas import DATE, LONG, TEXT, schema
from courtline.sources.scratch import materialize
from courtline.sources.tables import read_appearances, create_small_dataframe

TRAIN_FRACTION = 0.8

_SPLIT_SCHEMA = schema(
    split_name=TEXT,
    cutoff_date=DATE,
    row_count=LONG,
    over_rows=LONG,
    first_date=DATE,
    last_date=DATE,
)


@dataclass(frozen=True)
class Period:
    """Feature rows with their daily row and over counts, sorted by ascending date.

    The counts hold only one entry per date, and provide all size statistics without another scan.
    """

    rows: DataFrame
    days: Sequence[Row]

    @classmethod
    def of(cls, features: DataFrame) -> Period:
        daily_counts = features.groupBy("game_date").agg(
            count("*").alias("rows"), F.sum(LABEL).alias("overs")
        )
        return cls(features, sorted(daily_counts.collect()))

    @property
    def row_count(self) -> int:
        return sum(day.rows for day in self.days)

    @property
    def over_rows(self) -> int:
        return sum(day.overs for day in self.days)

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.over_rows < self.row_count

    def until(self, cutoff: datetime.date) -> Period:
        return Period(
            self.rows.filter(col("game_date") <= cutoff),
            [day for day in self.days if day.game_date <= cutoff],
        )

    def after(self, cutoff: datetime.date) -> Period:
        return Period(
            self.rows.filter(col("game_date") > cutoff),
            [day for day in self.days if day.game_date > cutoff],
        )

    def quantile(self, fraction: float) -> datetime.date:
        """Return the interpolated ``fraction`` quantile of the rows' dates, rounded down to a whole day.

        Uses exact arithmetic because floating-point error at a day boundary would shift the date.
        """
        cum_counts = list(accumulate(day.rows for day in self.days))
        rank = Fraction(str(fraction)) * (cum_counts[-1] - 1)
        low, high = (
            self.days[bisect_right(cum_counts, row)].game_date
            for row in (math.floor(rank), math.ceil(rank))
        )
        return low + datetime.timedelta(days=math.floor((rank % 1) * (high - low).days))

    def split(self, train_share: float = TRAIN_FRACTION) -> TrainTestSplit:
        """Split by fraction of rows rather than of elapsed time. All rows on the cutoff date go to the training set."""
        if not self.days:
            return TrainTestSplit(None, self, self)
        cutoff = self.quantile(train_share)
        return TrainTestSplit(cutoff, self.until(cutoff), self.after(cutoff))


@dataclass(frozen=True)
class TrainTestSplit:
    cutoff: datetime.date | None
    train: Period
    test: Period


def prepare_training_data(features: DataFrame, *extra_cols: str) -> Period:
    """Materialize only the columns that training reads repeatedly: date, features, label and ``extra_cols``.

    Derived features compress poorly, so they are recomputed from their source columns on read.
    """
    selected = features.select("game_date", *FEATURE_COLUMNS, LABEL, *extra_cols)
    derived = {
        name: sum(col(source) * coef for source, coef in terms.items())
        for name, terms in DERIVED_FEATURES.items()
    }
    return Period.of(
        materialize(selected.drop(*derived))
        .withColumns(derived)
        .select(*selected.columns)
    )


def read_period(spark: SparkSession, data_dir: str, *extra_cols: str) -> Period:
    """Build features for all stored appearances and prepare them for training."""
    return prepare_training_data(
        build_features(read_appearances(spark, data_dir)), *extra_cols
    )


def chronological_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Find the train/test cutoff date and return summary statistics for both sets."""
    split = Period.of(build_features(read_appearances(spark, data_dir))).split(
        train_share
    )
    summaries = [
        (
            name,
            split.cutoff,
            period.row_count,
            period.over_rows,
            period.days[0].game_date,
            period.days[-1].game_date,
        )
        for name, period in (("train", split.train), ("test", split.test))
        if period.days
    ]
    return create_small_dataframe(spark, summaries, _SPLIT_SCHEMA)
