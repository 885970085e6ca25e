"""Skew-tolerant ``lag`` and ``lead`` that stay parallel when one key has a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tapemart.operators.skew import detect_hot_keys
from tapemart.session import materialize

# Hot key threshold. Keys with more rows are sorted in slices, and longer runs of ties are salted.
CROWDED_ROWS = 1000

_NUM_SALTS = 1024


@dataclass(frozen=True)
class WindowOrdering:
    """The partition keys and sort order of a window, and how to split hot keys into slices.

    ``stretch`` holds the slicing expressions. Rows with equal values must be contiguous in ``order``, as
    with the hour for rows ordered by time. ``ties`` names leading sort columns that many rows may share;
    tied rows must also have the same ``stretch`` values and the same value for ``lag`` or ``lead`` to read.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Sequence[Column]
    ties: Sequence[str] = ()


def with_lag_lead(
    df: DataFrame,
    ordering: WindowOrdering,
    value: Column,
    offsets: Mapping[str, int],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a column per offset with the lead (positive offset) or lag (negative offset) of ``value``.

    Rows are shuffled and sorted once, by key and slice. A regular key is a single slice, and a hot key is
    sliced by ``ordering.stretch``. Values across slice boundaries are computed in a narrow table and unioned in.

    Hot keys are detected first, so ``df`` should be cheap to recompute. ``census`` can supply a cheaper table
    with a similar key distribution for that step; the counts affect only performance, never the result.
    """
    # Wrap the value in a struct to distinguish a null value from a missing row.
    rows_df = df.withColumn("_boxed", struct(value.alias("value")))
    max_offset = max(abs(offset) for offset in offsets.values())
    partition_cols = list(ordering.keys)
    order_cols = list(ordering.order)
    interior_ties_df = None

    is_hot_key = detect_hot_keys(
        df if census is None else census, ordering.keys, CROWDED_ROWS
    )
    if is_hot_key is not None:
        rows_df, interior_ties_df = _split_off_hot_ties(
            rows_df, is_hot_key, ordering, max_offset
        )
        rows_df = rows_df.withColumns(
            {"_slice": when(is_hot_key, struct(*ordering.stretch)), "_side": lit(0)}
        )
        rows_df = rows_df.unionByName(
            _get_boundary_values(rows_df.filter(is_hot_key), ordering, max_offset),
            allowMissingColumns=True,
        )
        partition_cols = [*partition_cols, "_slice"]
        order_cols = ["_side", *order_cols]

    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    result_df = rows_df.withColumns(
        {
            name: _lag_or_lead(offset, window)["value"]
            for name, offset in offsets.items()
        }
    )
    result_df = (
        result_df if is_hot_key is None else result_df.filter("_side = 0")
    ).select(*df.columns, *offsets)
    if interior_ties_df is None:
        return result_df
    return result_df.union(
        interior_ties_df.select(*df.columns, *[value.alias(name) for name in offsets])
    )


def _lag_or_lead(offset: int, window: WindowSpec) -> Column:
    return (lead("_boxed", offset) if offset > 0 else lag("_boxed", -offset)).over(
        window
    )


def _is_interior(max_offset: int, window: WindowSpec) -> Column:
    return (
        _lag_or_lead(-max_offset, window).isNotNull()
        & _lag_or_lead(max_offset, window).isNotNull()
    )


def _split_off_hot_ties(
    df: DataFrame, is_hot_key: Column, ordering: WindowOrdering, max_offset: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split off the interior rows of long runs of ties, if any. Their lag and lead values equal their own value."""
    tie_keys = [*ordering.keys, *ordering.ties]
    is_hot_tie = (
        detect_hot_keys(df.filter(is_hot_key), tie_keys, CROWDED_ROWS)
        if ordering.ties
        else None
    )
    if is_hot_tie is None:
        return df, None
    salted_df = df.filter(is_hot_tie).withColumn(
        "_salt", spark_partition_id() % _NUM_SALTS
    )
    is_interior = _is_interior(
        max_offset, Window.partitionBy(*tie_keys, "_salt").orderBy(*ordering.order)
    )
    flagged_df = materialize(salted_df.withColumn("_interior", is_interior), "floods")
    return df.filter(~is_hot_tie).union(
        flagged_df.filter("NOT _interior").select(*df.columns)
    ), flagged_df.filter("_interior")


def _get_boundary_values(
    df: DataFrame, ordering: WindowOrdering, max_offset: int
) -> DataFrame:
    """Return the values just outside each slice. ``_side`` is the offset from the slice, negative before it."""
    order_cols = ordering.ties or ordering.order
    slice_window = Window.partitionBy(*ordering.keys, "_slice").orderBy(*order_cols)
    boundary_flags = {
        "_opens": _lag_or_lead(-1, slice_window).isNull(),
        "_closes": _lag_or_lead(1, slice_window).isNull(),
    }
    boundary_df = df.withColumns(
        {**boundary_flags, "_interior": _is_interior(max_offset, slice_window)}
    ).filter("NOT _interior")

    key_window = Window.partitionBy(*ordering.keys).orderBy(*order_cols)
    adjacent_values = [
        struct(
            lit(offset).alias("_side"),
            when(col(flag_col), _lag_or_lead(offset, key_window)).alias("_boxed"),
        )
        for distance in range(1, max_offset + 1)
        for offset, flag_col in ((-distance, "_opens"), (distance, "_closes"))
    ]
    adjacent_df = boundary_df.select(
        *ordering.keys, "_slice", array(*adjacent_values).alias("_outside")
    )
    return adjacent_df.select(*ordering.keys, "_slice", inline("_outside")).filter(
        "_boxed IS NOT NULL"
    )


def with_trailing_sum(
    df: DataFrame, ordering: WindowOrdering, column: str, count: int, name: str
) -> DataFrame:
    """Add the sum of ``column`` over up to ``count`` preceding rows; 0 for the first row of a key.

    Also adds ``ends_ties``, which is true for the last row in each run of rows with equal sort values.
    """
    lag_offsets = {f"_back_{offset}": -offset for offset in range(count, 0, -1)}
    value = struct(*dict.fromkeys([*ordering.order, column]))
    lagged_df = with_lag_lead(df, ordering, value, {**lag_offsets, "_next": 1})
    total = expr(
        " + ".join(f"coalesce({lag_col}.`{column}`, 0)" for lag_col in lag_offsets)
    )
    return lagged_df.select(
        *df.columns,
        total.alias(name),
        (~col("_next").eqNullSafe(value)).alias("ends_ties"),
    )
