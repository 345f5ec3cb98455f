"""Skew-tolerant window functions: running aggregates, lag and row numbers.

A window function processes each group in a single task, and a crawler, a default key or a log shard
can account for a third of a table. `SlicedOrder` range-partitions such hot groups into slices by
sort key. Each slice is a regular window partition, prefixed with a seed row that aggregates all
preceding slices. Other groups are not split and need only one shuffle.

A small sample determines the hot groups and their split points. Sampling affects only how the work
is distributed: the results are always exact.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# An aggregate function that can also merge its own partial results: sum, min or max.
AggregateFn = Callable[[Column | str], Column]

_SAMPLES_PER_PARTITION = 64
_MIN_PROBES, _MAX_PROBES = 512, 131_072
_SAMPLES_PER_SLICE = 8
# Sort keys are bucketed as doubles, which distinguish consecutive integers only below this limit.
_MAX_SAFE_INTEGER = 2**53

_SLICE_COLUMNS = ("_slice", "_tie_slice")
_SEED_COLUMN = "_seed"


@dataclass(frozen=True)
class SlicedOrder:
    """A window's partition keys and sort order, with split points for hot groups.

    `order` names one or two BIGINT columns, such as a timestamp and a tie-breaking sequence number.
    `floods` holds the heavy hitters of the first column, which are split further by the second.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_groups: Collection[int] = ()
    cuts: Collection[int] = ()
    floods: Collection[int] = ()
    tie_cuts: Collection[int] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], *order_cols: str
    ) -> "SlicedOrder":
        """Sample `rows` in one scan to find hot groups and split points that divide them evenly."""
        samples = _sample_sort_keys(rows, keys, order_cols)
        hot_groups = _find_heavy_hitters([sample[0] for sample in samples])
        sort_keys = sorted(
            sample[1:]
            for sample in samples
            if sample[0] in hot_groups and None not in sample
        )
        boundary_keys = sort_keys[::_SAMPLES_PER_SLICE]
        hot_values = _find_heavy_hitters(
            [
                key[0]
                for key in sort_keys
                if len(order_cols) > 1 and abs(key[0]) < _MAX_SAFE_INTEGER
            ]
        )
        split_points = (
            {key[0] for key in boundary_keys}
            | hot_values
            | {value + 1 for value in hot_values}
        )
        return cls(
            keys,
            order_cols,
            hot_groups,
            split_points,
            hot_values,
            {key[1] for key in boundary_keys if key[0] in hot_values},
        )

    def then_by(self, column: str) -> "SlicedOrder":
        """Return a copy with the same slices and `column` as an additional tie-breaker."""
        return replace(self, order=(*self.order, column))

    def apart(
        self,
        rows: DataFrame,
        transform_fn: Callable[[DataFrame, "SlicedOrder"], DataFrame],
    ) -> DataFrame:
        """Apply `transform_fn` to hot groups and to the remaining groups separately, and union the results.

        Useful when chaining several operations on the same keys: only the hot groups are reshuffled,
        while the rest reuse the partitioning from the first shuffle.
        """
        if not self.cuts:
            return transform_fn(rows, self)
        unsliced_order = SlicedOrder(self.keys, self.order)
        return transform_fn(rows.filter(~self._is_hot()), unsliced_order).unionByName(
            transform_fn(rows.filter(self._is_hot()), self)
        )

    def running(
        self, rows: DataFrame, **aggregates: tuple[AggregateFn, Column]
    ) -> DataFrame:
        """For each `name=(agg_fn, value)`, add a running aggregate of `value` over the group's preceding rows.

        The current row is excluded, so the first row of a group gets null.
        """

        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_fn(name).over(preceding_window)
                for name, (agg_fn, _) in aggregates.items()
            }

        with_values = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        return self._sweep(
            with_values,
            [agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()],
            build_window_exprs,
        )

    def previous(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the value of `input_col` from the group's previous row, like `lag`."""
        last_value = F.max_by(output_col, F.struct(*self.order)).alias(output_col)
        return self._sweep(
            rows.withColumn(output_col, F.col(input_col)),
            [last_value],
            lambda window: {output_col: F.lag(output_col).over(window)},
        )

    def position(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with each row's 1-based position in its group, like a 64-bit `row_number`."""
        with_counts = self.running(rows, **{output_col: (F.sum, F.lit(1))})
        return with_counts.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)

    def _sweep(
        self,
        rows: DataFrame,
        slice_aggs: list[Column],
        build_window_exprs: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Evaluate the window expressions over the per-slice aggregates to build seed rows, then within each slice."""
        # Keys are listed from coarse to fine; sorting is fastest with the most selective key first.
        keys = self.keys[::-1]
        if not self.cuts:
            return rows.withColumns(
                build_window_exprs(Window.partitionBy(*keys).orderBy(*self.order))
            )

        rows = self._with_slices(rows)
        seed_rows = (
            rows.filter(self._is_hot())
            .groupBy(*keys, *_SLICE_COLUMNS)
            .agg(*slice_aggs)
            .withColumns(
                {
                    **build_window_exprs(
                        Window.partitionBy(*keys).orderBy(*_SLICE_COLUMNS)
                    ),
                    _SEED_COLUMN: F.lit(True),
                }
            )
        )
        return (
            rows.unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(
                build_window_exprs(
                    Window.partitionBy(*keys, *_SLICE_COLUMNS).orderBy(
                        F.desc_nulls_last(_SEED_COLUMN), *self.order
                    )
                )
            )
            .filter(f"{_SEED_COLUMN} IS NULL")
            .drop(_SEED_COLUMN, *_SLICE_COLUMNS)
        )

    def _is_hot(self) -> Column:
        return _is_in(_group_hash_sql(self.keys), self.hot_groups)

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        slice_col, tie_slice_col = _SLICE_COLUMNS
        rows = _with_range_bucket(
            rows, slice_col, self.order[0], self.cuts, self._is_hot()
        )
        if not self.floods:
            return rows.withColumn(tie_slice_col, F.lit(0))
        is_hot_value = self._is_hot() & _is_in(f"`{self.order[0]}`", self.floods)
        return _with_range_bucket(
            rows, tie_slice_col, self.order[1], self.tie_cuts, is_hot_value
        )


def _sample_sort_keys(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[tuple]:
    """Collect the group hash and sort key of at most `_MAX_PROBES` rows, sampled uniformly by hash."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        max(num_partitions * _SAMPLES_PER_PARTITION, _MIN_PROBES), _MAX_PROBES
    )
    exprs = [_group_hash_sql(keys), *order_cols]
    projected = rows.selectExpr(*(f"{expr} AS _{i}" for i, expr in enumerate(exprs)))
    hashed = projected.selectExpr("*", "xxhash64(*) AS draw")
    sample_aggs = (F.expr(f"min_by(_{i}, draw)") for i in range(len(exprs)))
    return [
        row[1:]
        for row in hashed.groupBy(F.expr(f"pmod(draw, {sample_size})"))
        .agg(*sample_aggs)
        .collect()
    ]


def _find_heavy_hitters(values: list[int]) -> set[int]:
    """Return the sampled values that are frequent enough to fill an entire slice."""
    return {
        value for value, count in Counter(values).items() if count >= _SAMPLES_PER_SLICE
    }


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _is_in(expression: str, values: Collection[int]) -> Column:
    """Build an IN predicate like `isin`, using a single JVM call regardless of the number of values."""
    return F.expr(
        f"{expression} IN ({', '.join(f'{value}L' for value in sorted(values))})"
    )


def _with_range_bucket(
    rows: DataFrame,
    output_col: str,
    input_col: str,
    split_points: Collection[int],
    condition: Column,
) -> DataFrame:
    """Bucketize `input_col` by `split_points` into `output_col`, which is null where `condition` is not met."""
    splits = [
        float("-inf"),
        *sorted({float(point) for point in split_points}),
        float("inf"),
    ]
    bucket_input = rows.withColumn(
        "_place", F.when(condition, F.col(input_col).cast("double"))
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="_place", outputCol=output_col
    ).transform(bucket_input)
    return bucketed.withColumn(output_col, F.col(output_col).cast("int")).drop("_place")
