"""Time-ordered window operations that avoid sorting all rows of a key in a single task.

A window partitioned by user sends all rows of the most active user to one task. These operators
take rows sliced by :mod:`fetchlens.operators.slicing` and work in two passes:

1. Each slice is processed independently, which resolves all rows except those at its boundaries.
2. A key's boundary rows, at most two per slice, are resolved together in one *subpartition*.
   Interior rows stay in their own slice's subpartition and pass through unchanged.

The results match a plain window, with no join and no second scan of the input. For unsliced input,
the optimizer removes the second pass. ``created_at`` must be non-null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    least,
    row_number,
    struct,
    when,
)

from fetchlens.functions.times import epoch_micros
from fetchlens.operators.slicing import EVENT_ORDER, SLICE_COLUMN, Aggregate, Order

_SUBPARTITION_COLUMN = "_lane"


def _subpartition_key(is_interior: Column) -> Column:
    return when(is_interior, col(SLICE_COLUMN))


def _at_slice_boundaries(value: Column) -> Column:
    return when(
        col(SLICE_COLUMN).isNotNull() & col(_SUBPARTITION_COLUMN).isNull(), value
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the key's next row by time and event id (null for the last row)."""
    next_row = lead(struct(*columns))
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*EVENT_ORDER)
    subpartition_window = Window.partitionBy(*keys, _SUBPARTITION_COLUMN).orderBy(
        *EVENT_ORDER
    )
    is_interior = (row_number().over(slice_window) > 1) & next_row.over(
        slice_window
    ).isNotNull()
    return (
        rows.withColumns(
            {
                "next": next_row.over(slice_window),
                _SUBPARTITION_COLUMN: _subpartition_key(is_interior),
            }
        )
        .withColumn(
            "next",
            coalesce("next", _at_slice_boundaries(next_row.over(subpartition_window))),
        )
        .drop(_SUBPARTITION_COLUMN)
    )


def with_running_min(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    order: Order = EVENT_ORDER,
) -> DataFrame:
    """Add the inclusive running minimum of ``value``. ``order`` must match the slicing order."""
    return _with_running_extreme(
        rows, keys, output_col, F.min, value, order, strict=False
    )


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the maximum ``value`` over the key's strictly earlier rows (a backward as-of lookup).

    Rows with the same timestamp must be in the same slice.
    """
    timestamped = rows.withColumn("_clock", epoch_micros("created_at"))
    return _with_running_extreme(
        timestamped, keys, output_col, F.max, value, ["_clock"], strict=True
    ).drop("_clock")


def _with_running_extreme(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_fn: Aggregate,
    value: Column,
    order: Order,
    strict: bool,
) -> DataFrame:
    """Add a running minimum or maximum across slices.

    The last row of each slice receives the aggregate of all earlier slices, and a third pass
    propagates it to the rest of the slice.
    """
    combine_fn = greatest if agg_fn is F.max else least
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    ordered_window = slice_window.orderBy(*order)
    frame = (
        ordered_window.rangeBetween(Window.unboundedPreceding, -1)
        if strict
        else ordered_window
    )
    per_slice_columns = {
        output_col: agg_fn(value).over(frame),
        "_so_far": agg_fn(value).over(ordered_window),
        _SUBPARTITION_COLUMN: _subpartition_key(
            lead(SLICE_COLUMN).over(ordered_window).isNotNull()
        ),
    }
    subpartition_window = Window.partitionBy(*keys, _SUBPARTITION_COLUMN).orderBy(
        *order
    )
    prefix_agg = agg_fn("_so_far").over(
        subpartition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    propagated_prefix = when(
        col(SLICE_COLUMN).isNotNull(), agg_fn("_carried").over(slice_window)
    )
    return (
        rows.withColumns(per_slice_columns)
        .withColumn("_carried", _at_slice_boundaries(prefix_agg))
        .withColumn(output_col, combine_fn(output_col, propagated_prefix))
        .drop(_SUBPARTITION_COLUMN, "_so_far", "_carried")
    )


def aggregate_spans(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    is_span_start: Column,
    measures: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Split each key's timeline wherever ``is_span_start`` is true, and aggregate each span.

    Equivalent to range-joining contiguous intervals to their rows and aggregating, but the cost
    scales with the number of rows rather than rows times intervals.

    Args:
        position: Sort expression, which must be non-decreasing in ``created_at``. Rows at the same
            position as a span's starting row must be in its slice, and belong to that span.
        measures: Maps each output column to an aggregate (``F.sum``, ``F.min`` or ``F.max``) and
            its input expression, which may reference the ``start`` column.

    Returns:
        The keys, ``start``, ``end`` and the measures. ``start`` is the span's starting position,
        null for rows before the first span. ``end`` is the next span's start, null for the last.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    ordered_window = slice_window.orderBy("start")
    end = lead("start").over(ordered_window)
    is_interior = (row_number().over(ordered_window) > 1) & end.isNotNull()
    partial_spans = (
        rows.withColumn(
            "start",
            F.max(when(is_span_start, position)).over(slice_window.orderBy(position)),
        )
        .groupBy(*keys, SLICE_COLUMN, "start")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()))
        .withColumns({"end": end, _SUBPARTITION_COLUMN: _subpartition_key(is_interior)})
    )
    subpartition_window = Window.partitionBy(*keys, _SUBPARTITION_COLUMN)
    final_aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
    return (
        partial_spans.withColumn(
            "start",
            F.max("start").over(subpartition_window.orderBy(SLICE_COLUMN, "start")),
        )
        .groupBy(*keys, _SUBPARTITION_COLUMN, "start")
        .agg(F.max("end").alias("end"), *final_aggs)
        .withColumn(
            "end",
            coalesce("end", lead("start").over(subpartition_window.orderBy("start"))),
        )
        .drop(_SUBPARTITION_COLUMN)
    )
