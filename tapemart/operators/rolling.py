"""Rolling minima and maxima of daily series, at a cost nearly independent of the window frame size.

Spark evaluates a sliding ``min`` by re-aggregating the whole frame for every row. Here Spark only
sorts and numbers each series, and the frames are evaluated over a stream of Arrow batches.
All frames share one shuffle and one sort of the input rows, and both are skipped if the input is
already partitioned and sorted that way.

A series has one row per day, so its length is bounded by the date range and there are no hot keys.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of days in a twelve-month window, including both endpoints.
_MAX_ROWS_PER_YEAR = 367


@dataclass(frozen=True)
class RollingExtreme:
    """The minimum or maximum of a column over a window frame ending at the current row.

    The frame covers the last ``rows`` rows, or the last twelve calendar months if ``rows`` is None.
    With ``dated``, the earliest date on which the value occurs is also reported. That date is searched for
    in the frame or, with ``within_year``, in the last twelve months, where there may be no match.
    """

    column: str
    highest: bool
    rows: int | None
    dated: bool
    within_year: bool = False


def rolling_min(
    column: str, rows: int | None = None, dated: bool = False, within_year: bool = False
) -> RollingExtreme:
    """Define a rolling minimum for :func:`with_rolling_extremes`."""
    return RollingExtreme(column, False, rows, dated, within_year)


def rolling_max(
    column: str, rows: int | None = None, dated: bool = False, within_year: bool = False
) -> RollingExtreme:
    """Define a rolling maximum for :func:`with_rolling_extremes`."""
    return RollingExtreme(column, True, rows, dated, within_year)


def with_rolling_extremes(
    df: DataFrame, key: str, date_col: str, extremes: Mapping[str, RollingExtreme]
) -> DataFrame:
    """Add a column per extreme, plus ``<name>_date`` for those with ``dated`` set.

    ``df`` must have at most one row per key and date. Nulls count towards the frame size but are otherwise
    ignored, and an all-null frame yields null.
    """
    input_cols = df.columns
    schema = StructType(list(df.schema))
    for name, extreme in extremes.items():
        schema.add(name, DoubleType())
        if extreme.dated:
            schema.add(f"{name}_date", DateType())
    max_lookback = max(
        [_MAX_ROWS_PER_YEAR, *[extreme.rows or 0 for extreme in extremes.values()]]
    )

    def add_extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*lookback_batches, batch])
            extreme_cols = [
                column[len(table) - len(batch) :]
                for column in _compute_rolling_extremes(table, date_col, extremes)
            ]
            yield pa.record_batch(
                [*batch.select(input_cols).columns, *extreme_cols], names=schema.names
            )
            lookback_batches = table[-max_lookback:].to_batches()

    numbered_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY `{key}` ORDER BY `{date_col}`) - 1 AS _rows_before",
        f"add_months(`{date_col}`, -12) AS _year_before",
    )
    return numbered_df.sortWithinPartitions(key, date_col).mapInArrow(
        add_extremes, schema
    )


def _compute_rolling_extremes(
    table: pa.Table, date_col: str, extremes: Mapping[str, RollingExtreme]
) -> Iterator[pa.Array]:
    """Yield the output columns for each extreme. ``table`` must be sorted by series, then date."""
    indices = np.arange(len(table))
    series_starts = np.maximum(indices - table["_rows_before"].to_numpy(), 0)
    # Pack the series start into the upper bits so that the keys sort by series, then date.
    date_keys, year_ago_keys = (
        (series_starts << 32)
        + table[name].cast(pa.int32()).fill_null(-(2**31)).to_numpy()
        for name in (date_col, "_year_before")
    )
    year_starts = np.searchsorted(date_keys, year_ago_keys)
    for extreme in extremes.values():
        values = table[extreme.column].to_numpy().astype(float)
        frame_starts = (
            year_starts
            if extreme.rows is None
            else np.maximum(indices - extreme.rows + 1, series_starts)
        )
        extreme_indices = _rolling_argmin(
            -values if extreme.highest else values, frame_starts
        )
        null_mask = np.isnan(values[extreme_indices])
        yield pa.array(values[extreme_indices], mask=null_mask)
        if extreme.dated:
            first_indices = (
                _find_first_occurrence(values, extreme_indices, year_starts)
                if extreme.within_year
                else extreme_indices
            )
            yield table[date_col].combine_chunks().take(
                pa.array(first_indices, mask=null_mask | (first_indices > indices))
            )


def _rolling_argmin(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each index ``i``, return the index of the first minimum from ``starts[i]`` through ``i``. NaN ranks last.

    Uses the sparse table technique: any frame is covered by two overlapping spans of power-of-two length.
    """

    def pairwise_argmin(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        right_values = values[right]
        return np.where(
            (values[left] <= right_values) | np.isnan(right_values), left, right
        )

    result = np.arange(len(values))
    span_argmin = np.arange(len(values))
    span = 1
    lengths = result - starts + 1
    while 2 * span <= lengths.max(initial=0):
        span_argmin = pairwise_argmin(span_argmin[:-span], span_argmin[span:])
        span = 2 * span
        ends = np.flatnonzero((span <= lengths) & (lengths < 2 * span))
        result[ends] = pairwise_argmin(
            span_argmin[starts[ends]], span_argmin[ends - span + 1]
        )
    return result


def _find_first_occurrence(
    values: np.ndarray, target_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the first index of each target's value at or after its start, or an index past the end if not found."""
    count = len(values)
    offsets = np.unique(values, return_inverse=True)[1] * count
    sorted_keys = np.append(np.sort(offsets + np.arange(count)), count * count)
    return (
        sorted_keys[np.searchsorted(sorted_keys, offsets[target_indices] + starts)]
        - offsets[target_indices]
    )
