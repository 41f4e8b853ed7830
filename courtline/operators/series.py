"""Ordered windows over series that may be too long for one task.

``Window.partitionBy("player_id")`` sends all of a player's rows to one task. That works for a real
player, but not for the placeholder id shared by unidentified players, or for ranking a whole
table. This module first samples the data to detect oversized series. If there are none, it uses
a plain window. Otherwise long series are split into consecutive slices, and each slice receives
what it needs from the others: the lookback rows just before it, and their sums.

The sample only determines the slice boundaries, and results are exact wherever they fall. Boundaries
use the full sort key, so even a single game or date is split if it holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courtline.functions.conditions import to_indicator, null_safe_isin, coalesce_zero
from courtline.operators.dealing import estimate_task_count
from courtline.session import get_shuffle_partitions
from courtline.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.courtline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768
MAX_BOUNDARIES = 16_384

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 128
_SLICE_COL = "_slice"
_OWN_SLICE_COL = "_own_slice"
_IS_BOUNDARY_COL = "_is_cut"

TrailingColumnsFn = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class SeriesSpec:
    """Defines one series per value of ``per``, sorted ascending by ``order``, which must have no ties.

    Without ``per`` the whole table is one series. ``sample_on`` names columns that identify a
    row; if they come from one side of a join, sampling is pushed down to that side's scan.
    """

    order: tuple[str, ...]
    per: str | None = None
    sample_on: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return () if self.per is None else (self.per,)

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return (*self.key, *self.order)


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the series of one table. Without boundaries, every series is a single slice.

    ``cuts`` lists the boundaries in ascending order. Each holds its ``series`` and two sort keys as
    JSON: ``last_row``, where a slice ends, and ``run_up``, where the next slice's lookback starts.
    For a large table, ``tasks`` grows with the row count so that each task sorts a bounded number of rows.
    """

    series: SeriesSpec
    cuts: Sequence[Row] = ()
    tasks: int | None = None

    def scan(
        self,
        df: DataFrame,
        *,
        trailing: TrailingColumnsFn | None = None,
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns to the DataFrame that this plan was built for.

        ``trailing`` builds columns over the given ordered window and must not exceed the planned
        lookback. ``running`` values are summed up to and including each row, and ``totals``
        over the whole series; both sums treat null as 0. The result keeps a helper column, so
        that it can be filtered and scanned for more sums without another shuffle.
        """
        running, totals = running or {}, totals or {}
        key_cols = self.series.key
        order_by = self.series.order
        if not self.cuts:
            window = Window.partitionBy(*key_cols).orderBy(*order_by)
            partitioned_df = (
                self._spread(df, *key_cols) if key_cols and self.tasks else df
            )
            return partitioned_df.withColumns(
                _window_columns(window, trailing, running, totals)
            )

        in_own_slice = col(_SLICE_COL) == col(_OWN_SLICE_COL)
        if _SLICE_COL in df.columns:
            sliced_df = partitioned_df = df
        else:
            sliced_df = self._place(df)
            # Repartition explicitly, or input already partitioned by key alone would keep that partitioning.
            partitioned_df = self._spread(sliced_df, *key_cols, _SLICE_COL)
        own_running, own_totals = (
            {name: when(in_own_slice, x) for name, x in sums.items()}
            for sums in (running, totals)
        )
        window = Window.partitionBy(*key_cols, _SLICE_COL).orderBy(*order_by)
        windowed_df = partitioned_df.withColumns(
            _window_columns(window, trailing, own_running, own_totals)
        ).filter(in_own_slice)
        return (
            self._add_other_slices(
                windowed_df, sliced_df.filter(in_own_slice), running, totals
            )
            if running or totals
            else windowed_df
        )

    def with_cut_series_stored(self, df: DataFrame) -> DataFrame:
        """Materialize the rows of the split series, which every scan with sums rereads. Prune columns first.

        The literal flag lets Spark eliminate the plan for all other rows from those extra reads.
        """
        if not self.cuts:
            return df
        materialized_df = materialize(df.filter(self._is_cut())).withColumn(
            _IS_BOUNDARY_COL, lit(True)
        )
        return materialized_df.unionByName(
            df.filter(~self._is_cut().eqNullSafe(True)).withColumn(
                _IS_BOUNDARY_COL, lit(False)
            )
        )

    def _spread(self, df: DataFrame, *key_cols: str) -> DataFrame:
        return (
            df.repartition(self.tasks, *key_cols)
            if self.tasks
            else df.repartition(*key_cols)
        )

    def _is_cut(self) -> Column:
        """Return a predicate matching the split series that is simple enough to be pushed down to the scan."""
        key_col = self.series.per
        return (
            lit(True)
            if key_col is None
            else null_safe_isin(
                col(key_col), {boundary.series for boundary in self.cuts}
            )
        )

    def _place(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice by binary search over the boundaries, and copy lookback rows into the next slice."""
        array_type = ArrayType(df.select(*self.series.sort_columns).schema)
        sort_key = col("_position")
        own_slice = col(_OWN_SLICE_COL)

        def get_slice_boundary(json_keys: Iterable[str]) -> Column:
            return get(
                from_json(lit(f"[{','.join(json_keys)}]"), array_type), own_slice
            )

        df = df.withColumns(
            {
                "_position": when(self._is_cut(), struct(*self.series.sort_columns)),
                _OWN_SLICE_COL: lit(0),
            }
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivot = get_slice_boundary(
                boundary.last_row
                for boundary in self.cuts[(1 << level) - 1 :: 2 << level]
            )
            df = df.withColumn(
                _OWN_SLICE_COL, own_slice * 2 + to_indicator(pivot < sort_key)
            )
        is_lookback = (
            get_slice_boundary(boundary.run_up for boundary in self.cuts) <= sort_key
        )
        exploded_df = df.withColumn(
            "_ahead", explode(when(is_lookback, lit([0, 1])).otherwise(lit([0])))
        )
        return exploded_df.withColumn(_SLICE_COL, own_slice + col("_ahead")).drop(
            "_position", "_ahead"
        )

    def _add_other_slices(
        self,
        windowed_df: DataFrame,
        sliced_df: DataFrame,
        running: Mapping[str, Column],
        totals: Mapping[str, Column],
    ) -> DataFrame:
        """Add the sums of preceding slices to the running sums, and those of all other slices to the totals."""
        sum_exprs = {**running, **totals}
        slice_key = [*self.series.key, _SLICE_COL]
        slice_sums_df = (
            sliced_df.filter(
                col(_IS_BOUNDARY_COL)
                if _IS_BOUNDARY_COL in sliced_df.columns
                else self._is_cut()
            )
            .groupBy(*slice_key)
            .agg(
                *[
                    coalesce_zero(F.sum(value)).alias(name)
                    for name, value in sum_exprs.items()
                ]
            )
        )
        cross_slice_sums = _window_columns(
            Window.partitionBy(*self.series.key).orderBy(_SLICE_COL),
            None,
            {name: col(name) for name in running},
            {name: col(name) for name in totals},
        )
        offsets_df = slice_sums_df.select(
            *[col(name).alias(f"_of_{name}") for name in slice_key],
            *[
                (cross_slice_sums[name] - col(name)).alias(f"_carried_{name}")
                for name in sum_exprs
            ],
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in slice_key
        ]
        final_sums = {
            name: col(name) + coalesce_zero(col(f"_carried_{name}"))
            for name in sum_exprs
        }
        # Safe to broadcast: a split series has one more slice than boundaries, which are capped at MAX_BOUNDARIES.
        return (
            windowed_df.join(broadcast(offsets_df), join_condition, "left")
            .withColumns(final_sums)
            .drop(*offsets_df.columns)
        )


def _window_columns(
    window: WindowSpec,
    trailing: TrailingColumnsFn | None,
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **(trailing(window) if trailing else {}),
        **{
            name: coalesce_zero(F.sum(value).over(running_window))
            for name, value in running.items()
        },
        **{
            name: coalesce_zero(F.sum(value).over(full_window))
            for name, value in totals.items()
        },
    }


def _get_total_and_max_series_size(
    sample_df: DataFrame, series: SeriesSpec
) -> tuple[int, int]:
    if series.per is None:
        total = sample_df.count()
        return total, total
    sizes = [
        size
        for (size,) in sample_df.rollup(series.per)
        .count()
        .select("count")
        .orderBy(desc("count"))
        .take(2)
    ]
    return (sizes[0], sizes[-1]) if sizes else (0, 0)


def _compute_boundaries(
    sample_df: DataFrame, series: SeriesSpec, stride: int, lookback: int
) -> list[Row]:
    """Place a slice boundary every ``stride`` sampled rows.

    An overlap of ``lookback`` sampled rows always covers at least that many input rows. If there are
    more than ``MAX_BOUNDARIES`` boundaries, they are downsampled by hash, evenly across all series.
    """
    window = Window.partitionBy(*series.key).orderBy(*series.order)
    sort_key = struct(*series.sort_columns)
    helper_cols = {
        "_place": row_number().over(window),
        "_run_up": lag(sort_key, max(0, lookback - 1)).over(window),
    }
    return (
        sample_df.withColumns(helper_cols)
        .filter(col("_place") % stride == 0)
        .orderBy(xxhash64(sort_key))
        .limit(MAX_BOUNDARIES)
        .orderBy(*series.sort_columns)
        .select(
            to_json(sort_key).alias("last_row"),
            to_json("_run_up").alias("run_up"),
            *[col(name).alias("series") for name in series.key],
        )
        .collect()
    )


def plan_slices(
    df: DataFrame, series: SeriesSpec, lookback: int = 0, row_count: int | None = None
) -> SlicePlan:
    """Plan slice boundaries if any series is larger than an evenly sized partition of ``df``.

    ``lookback`` is the number of preceding rows that trailing columns may read. Sampling evaluates
    ``df`` once and a scan evaluates it again, so materialize it if it is expensive or nondeterministic.
    Sampling is skipped if a known ``row_count`` is small enough to rule out long series.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if row_count is not None and row_count <= min_rows:
        return SlicePlan(series)
    samples_per_slice = max(min(_SAMPLES_PER_SLICE, min_rows), lookback)
    sample_interval = max(1, min_rows // samples_per_slice)

    hashed_df = df.select(
        *series.sort_columns,
        xxhash64(*(series.sample_on or series.sort_columns)).alias("_draw"),
    )
    sample_df = hashed_df.filter(col("_draw") % sample_interval == 0).persist()
    try:
        sample_size, max_series_size = _get_total_and_max_series_size(sample_df, series)
        num_tasks = estimate_task_count(df.sparkSession, sample_size * sample_interval)
        num_partitions = max(get_shuffle_partitions(df.sparkSession), num_tasks or 1)
        if max_series_size <= max(samples_per_slice, sample_size // num_partitions):
            return SlicePlan(series, tasks=num_tasks)
        downsample_factor = 1 + sample_size // (
            samples_per_slice
            * min(num_partitions * _SLICES_PER_PARTITION, MAX_BOUNDARIES // 2)
        )
        downsampled_df = sample_df.filter(
            col("_draw") % (sample_interval * downsample_factor) == 0
        )
        return SlicePlan(
            series,
            _compute_boundaries(downsampled_df, series, samples_per_slice, lookback),
            num_tasks,
        )
    finally:
        sample_df.unpersist()


def scan(
    df: DataFrame,
    series: SeriesSpec,
    *,
    trailing: TrailingColumnsFn | None = None,
    lookback: int = 0,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Plan slices for ``df`` and add window columns in one scan; see :func:`plan_slices` and :meth:`SlicePlan.scan`."""
    windowed_df = plan_slices(df, series, lookback).scan(
        df, trailing=trailing, running=running, totals=totals
    )
    return windowed_df.drop(_SLICE_COL, _OWN_SLICE_COL)


def with_row_number(df: DataFrame, series: SeriesSpec, output_col: str) -> DataFrame:
    """Add a 1-based bigint row number within each series."""
    return scan(df, series, running={output_col: lit(1)})


def with_cumulative_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add ``rows_at_most`` (the count of group rows with a non-null ``value_col`` <= this row's) and ``group_rows``.

    Ties are pre-aggregated, so even a heavily skewed value contributes only one row to the scan.
    """
    value_counts_df = df.groupBy(group_col, value_col).agg(count("*").alias("_ties"))
    cumulative_df = scan(
        value_counts_df,
        SeriesSpec((value_col,), group_col),
        running={"rows_at_most": col("_ties")},
        totals={"group_rows": col("_ties")},
    )
    return df.join(cumulative_df.drop("_ties"), [group_col, value_col])
