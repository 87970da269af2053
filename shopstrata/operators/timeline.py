"""Skew-aware window functions that avoid sorting a hot key in a single task.

Each non-hot key is one window partition. Rows of hot keys are range-partitioned evenly by sort
order, so even a burst within one second is distributed. Each range is aggregated to one row, and
the cumulative aggregate of the preceding ranges is prepended to its window as an offset row. The
result is equivalent to a single window over the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shopstrata.operators.ranking import (
    IS_DATA_ROW,
    RANGE_COLUMN,
    assign_ranges,
    union_range_offsets,
)
from shopstrata.operators.skew import transform_by_key, salt_hash
from shopstrata.session import cached

_Aggregate = Callable[[str], Column]


def _last_non_null(column: str) -> Column:
    return last(column, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """Window functions partitioned by ``keys`` and sorted by ascending ``order``, nulls first.

    ``transform_timelines`` passes an instance to its ``transform`` callback.
    """

    keys: Sequence[str]
    order: Sequence[str]
    in_ranges: bool = False

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its last non-null value before the current row."""
        return self._scan(df, values, asc, self._occurrence(max_by), _last_non_null)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its first non-null value after the current row."""
        return self._scan(df, values, desc, self._occurrence(min_by), _last_non_null)

    def count_before(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Add a column per keyword counting the preceding rows that satisfy its condition."""
        indicators = {
            name: condition.cast("bigint") for name, condition in conditions.items()
        }
        return self._scan(df, indicators, asc, F.sum, F.sum).fillna(
            0, subset=list(indicators)
        )

    def _occurrence(self, agg_by: Callable[[str, Column], Column]) -> _Aggregate:
        return lambda name: agg_by(
            name, when(col(name).isNotNull(), struct(*self.order))
        )

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        range_agg: _Aggregate,
        window_agg: _Aggregate,
    ) -> DataFrame:
        def aggregate_preceding(
            partition_cols: Sequence[str], order: Sequence[Column]
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: window_agg(name).over(preceding_window) for name in values}

        order = [direction(column) for column in self.order]
        df = df.withColumns(dict(values))
        if not self.in_ranges:
            return df.withColumns(aggregate_preceding(self.keys, order))

        range_offsets = (
            df.groupBy(*self.keys, RANGE_COLUMN)
            .agg(*[range_agg(name).alias(name) for name in values])
            .withColumns(aggregate_preceding(self.keys, [direction(RANGE_COLUMN)]))
        )
        return (
            union_range_offsets(df, range_offsets)
            .withColumns(
                aggregate_preceding(
                    [*self.keys, RANGE_COLUMN], [asc(IS_DATA_ROW), *order]
                )
            )
            .filter(IS_DATA_ROW)
            .drop(IS_DATA_ROW)
        )


def transform_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to hot and non-hot keys separately and union the results.

    Args:
        order: Sort columns. The order of tied rows is nondeterministic.
        transform: May filter rows and add columns, but must pass through unrecognized columns.
        profile: A DataFrame with the same key distribution as ``df`` that is cheaper to scan.
    """

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        with cached(
            hot_rows.withColumn("_tiebreak", salt_hash(hot_rows.columns))
        ) as salted:
            ranged = assign_ranges(salted, [*keys, *order, "_tiebreak"]).drop(
                "_tiebreak"
            )
        return transform(Timeline(keys, order, in_ranges=True), ranged).drop(
            RANGE_COLUMN
        )

    return transform_by_key(
        df,
        keys,
        lambda non_hot_rows: transform(Timeline(keys, order), non_hot_rows),
        transform_hot_keys,
        profile,
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Each left row is returned once with the remaining right columns, which are null if there is no
    match. Null keys and timestamps never match. Both sides are unioned and ordered by time, so the
    join costs a sort rather than a per-key Cartesian product.

    Args:
        right: Must have at most one row per key and timestamp.
    """
    join_cols = [*keys, time_col]
    payload = struct(*[column for column in right.columns if column not in join_cols])
    combined = left.withColumn("_is_probe", lit(True)).unionByName(
        right.dropna(subset=join_cols).select(*join_cols, payload.alias("_mark")),
        allowMissingColumns=True,
    )

    def match_latest(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.previous(df, _match=col("_mark")).filter("_is_probe")

    matched = transform_timelines(combined, keys, [time_col, "_is_probe"], match_latest)
    return matched.select(*left.columns, "_match.*")
