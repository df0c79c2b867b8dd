"""Ordered window operations per key that avoid sorting all of a key's rows in one task.

Each key's rows are partitioned into consecutive slices, such as dates. Windows run within a
slice, and only one or two rows per slice enter a per-key window that propagates values across
slice boundaries. The full dataset is shuffled once, by key and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickstand.operators.latest import get_latest_records
from kickstand.session import get_shuffle_partitions

_SLICES_PER_SHUFFLE_PARTITION = 4

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Maps each name to its aggregate and a function that merges two partial results, ignoring nulls.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class Timeline:
    """The non-null columns used to partition and order rows.

    `order` must be unique within a `key`, and `slice` must be non-decreasing in `order`.
    """

    key: str
    order: str
    slice: str

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `previous` struct of `columns` from the key's preceding row; null for the first row."""
        df = df.repartition(*self._group)
        lagged = F.lag(F.struct(*columns))
        slice_ends_df = get_latest_records(df, self._group, [self.order], columns)
        partial_df = df.withColumn("previous", lagged.over(self._in_slice()))
        joined_df = self._carry(
            slice_ends_df, lagged.over(self._across_slices()), into=partial_df
        )
        return joined_df.withColumn(
            "previous", F.coalesce("previous", "_carried")
        ).drop("_carried")

    def with_running(
        self,
        df: DataFrame,
        output_col: str,
        agg_name: str,
        value_col: str,
        outline: DataFrame | None = None,
        backwards: bool = False,
    ) -> DataFrame:
        """Add the running "sum", "min" or "max" of `value_col` per key, including the current row.

        `outline` is an optional, cheaper DataFrame with the same slices and per-slice aggregates;
        without it, `df` is scanned twice. `backwards` accumulates from the key's last row.
        """
        agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
        slice_agg = agg_fn(value_col).over(
            self._in_slice(backwards).rowsBetween(*_CUMULATIVE_FRAME)
        )
        partial_df = df.withColumn(output_col, slice_agg)
        outline = df if outline is None else outline
        joined_df = self.with_earlier_slices(
            partial_df, "_earlier", agg_name, value_col, outline, backwards
        )
        return joined_df.withColumn(
            output_col, merge_fn(F.col(output_col), F.col("_earlier"))
        ).drop("_earlier")

    def with_earlier_slices(
        self,
        df: DataFrame,
        output_col: str,
        agg_name: str,
        value_col: str,
        outline: DataFrame | None = None,
        backwards: bool = False,
    ) -> DataFrame:
        """Like `with_running`, but aggregate only the key's preceding slices; null in the first."""
        agg_fn, _ = _RUNNING_AGGREGATES[agg_name]
        outline = df if outline is None else outline
        slice_aggs_df = outline.groupBy(*self._group).agg(
            agg_fn(value_col).alias(value_col)
        )
        preceding_agg = agg_fn(value_col).over(
            self._across_slices(backwards).rowsBetween(*_PRECEDING_FRAME)
        )
        return self._carry(slice_aggs_df, preceding_agg, into=df).withColumnRenamed(
            "_carried", output_col
        )

    def runs(self, df: DataFrame, state_cols: Sequence[str]) -> DataFrame:
        """Collapse consecutive rows with null-safe equal state into one row per run (gaps and islands).

        Returns the key, the state, the run's starting slice, its row count `run_rows`, and the
        order values `run_first`, `run_last` and `run_next` (the start of the next run, if any).
        """
        slice_runs_df = self._runs_inside_slices(df, state_cols)
        is_boundary = F.col("_opens_slice") | F.col("run_next").isNull()
        interior_runs_df = slice_runs_df.filter(~is_boundary).drop("_opens_slice")
        return interior_runs_df.unionByName(
            self._runs_across_slices(slice_runs_df.filter(is_boundary), state_cols)
        )

    @property
    def _group(self) -> list[str]:
        return [self.key, self.slice]

    def _in_slice(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self._group).orderBy(direction(self.order))

    def _across_slices(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(self.key).orderBy(direction(self.slice))

    def _carry(self, slices_df: DataFrame, value: Column, into: DataFrame) -> DataFrame:
        """Evaluate `value` on one row per slice and left-join it to `into` as `_carried`."""
        return into.join(
            slices_df.select(*self._group, value.alias("_carried")), self._group, "left"
        )

    def _runs_inside_slices(
        self, df: DataFrame, state_cols: Sequence[str]
    ) -> DataFrame:
        """Find the runs within each slice, deriving each run's end from the next run's first row."""
        slice_window = self._in_slice()
        run_starts_df = df.withColumns(
            {
                "_number": F.row_number().over(slice_window),
                "_before": F.lag(self.order).over(slice_window),
                "_continues": _equals_previous_row(state_cols, slice_window),
                "_slice_rows": F.count("*").over(
                    slice_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
                "_slice_last": F.max(self.order).over(
                    slice_window.rowsBetween(*_UNBOUNDED_FRAME)
                ),
            }
        ).filter((F.col("_number") == 1) | ~F.col("_continues"))
        next_start_row = F.coalesce(
            F.lead("_number").over(slice_window), F.col("_slice_rows") + 1
        )
        return run_starts_df.select(
            *self._group,
            *state_cols,
            F.col(self.order).alias("run_first"),
            F.coalesce(F.lead("_before").over(slice_window), "_slice_last").alias(
                "run_last"
            ),
            F.lead(self.order).over(slice_window).alias("run_next"),
            (next_start_row - F.col("_number")).alias("run_rows"),
            (F.col("_number") == 1).alias("_opens_slice"),
        )

    def _runs_across_slices(
        self, boundary_runs_df: DataFrame, state_cols: Sequence[str]
    ) -> DataFrame:
        """Merge each slice's first run with the previous slice's last run if their states match."""
        key_window = Window.partitionBy(self.key).orderBy("run_first")
        flagged_df = boundary_runs_df.withColumns(
            {
                "_starts": ~(
                    F.col("_opens_slice") & _equals_previous_row(state_cols, key_window)
                ),
                "run_next": F.coalesce(
                    "run_next", F.lead("run_first").over(key_window)
                ),
            }
        )
        return (
            flagged_df.withColumn(
                "_run",
                F.count_if("_starts").over(key_window.rowsBetween(*_CUMULATIVE_FRAME)),
            )
            .groupBy(self.key, "_run", *state_cols)
            .agg(
                F.min(self.slice).alias(self.slice),
                F.min("run_first").alias("run_first"),
                F.max("run_last").alias("run_last"),
                F.max_by("run_next", "run_first").alias("run_next"),
                F.sum("run_rows").alias("run_rows"),
            )
            .drop("_run")
        )


def _equals_previous_row(state_cols: Sequence[str], window: WindowSpec) -> Column:
    all_equal = F.lit(True)
    for col_name in state_cols:
        all_equal &= F.col(col_name).eqNullSafe(F.lag(col_name).over(window))
    return all_equal


def with_even_slices(
    df: DataFrame, order_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add a `slice` by bucketing an order column with no natural unit, such as an offset with gaps.

    By default, each slice is a fraction of the average shuffle partition size. Boundaries are
    approximate quantiles computed in one pass. They affect only balance; every row gets a slice.
    """
    num_slices = num_slices or _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    boundaries = df.approxQuantile(
        order_col, [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
    )
    splits = [float("-inf"), *sorted(set(boundaries) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="slice").transform(
        df
    )
