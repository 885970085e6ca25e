"""Find the most correlated peers of each daily time series using tiled matrix multiplication.

Self-joining returns by day would produce a row for every pair and day. Instead, each pool of series is
hash-partitioned into blocks of bounded size. A task correlates one pair of blocks (a tile) and returns only
the top peers of each series. A skewed pool, such as one with a third of all series, simply has more tiles.

Each series is shuffled once per block in its pool, so blocks are large and tasks process them in chunks.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, size

from tapemart.operators.aggregates import keep_top_n_per_key
from tapemart.operators.skew import spread_out
from tapemart.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round correlations for ranking so that floating-point summation order cannot break a tie.
_RANKING_DECIMALS = 6

# A variance this small relative to its sum of squares indicates catastrophic cancellation,
# so it is recomputed with a two-pass algorithm.
_CANCELLATION_THRESHOLD = 1e-4

# Number of series multiplied with the other block at a time, which bounds matrix sizes in each task.
_SERIES_PER_CHUNK = 256

_PAIRS_SCHEMA = "name string, peer string, shared_days bigint, correlation double"


def find_top_correlations(
    series: DataFrame, count: int, min_shared_days: int, block_series: int = 4096
) -> DataFrame:
    """Return the top ``count`` Pearson correlations of each series within its ``pool``, excluding its ``family``.

    Each series has a unique ``name`` and ``points``, an array of structs with a ``day`` number and a ``value``.
    A pair is correlated over its shared days, and dropped if there are fewer than ``min_shared_days`` or either
    series is constant on them. Returns ``name``, ``peer``, ``shared_days``, ``correlation`` and ``place``; ties
    are broken by ascending peer name.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("name")
        values = _pivot_by_day(tile["days"], tile["values"])
        block_ids = tile["block"].to_numpy()
        left_indices, right_indices = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low_block", "high_block")
        )
        family_ids = (
            tile["family"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        right_moments = _build_moment_matrices(values[right_indices])
        candidates = []
        for left_chunk in np.split(
            left_indices, range(_SERIES_PER_CHUNK, len(left_indices), _SERIES_PER_CHUNK)
        ):
            shared_days, correlations = _compute_correlations(
                _build_moment_matrices(values[left_chunk]),
                right_moments,
                min_shared_days,
            )
            correlations[family_ids[left_chunk, None] == family_ids[right_indices]] = (
                np.nan
            )
            rows, columns = _top_k_per_row(correlations, count)
            candidates.append(
                (
                    left_chunk[rows],
                    right_indices[columns],
                    shared_days[rows, columns],
                    correlations[rows, columns],
                )
            )
            if tile["low_block"][0] != tile["high_block"][0]:
                columns, rows = _top_k_per_row(correlations.T, count)
                candidates.append(
                    (
                        right_indices[columns],
                        left_chunk[rows],
                        shared_days[rows, columns],
                        correlations[rows, columns],
                    )
                )

        names, peers, shared_days, correlations = map(np.concatenate, zip(*candidates))
        columns = [
            tile["name"].take(names),
            tile["name"].take(peers),
            shared_days,
            correlations,
        ]
        pairs = pa.table(columns, ["name", "peer", "shared_days", "correlation"])
        return pairs.take(_top_k_per_name(names, peers, correlations, count))

    eligible_series = series.filter(size("points") >= min_shared_days)
    # Two primitive arrays take less than half the space of one array of structs.
    packed = eligible_series.selectExpr(
        "pool", "family", "name", "points.day AS days", "points.value AS values"
    )
    series = materialize(packed, "series")
    block_counts = materialize(
        series.groupBy("pool").agg(ceil(F.count("*") / block_series).alias("blocks")),
        "pool_sizes",
    )
    replicated = series.join(block_counts, "pool").selectExpr(
        "*",
        "pmod(xxhash64(name), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        "*", "least(block, other) AS low_block", "greatest(block, other) AS high_block"
    )
    tile_keys = ("pool", "low_block", "high_block")
    pairs = (
        spread_out(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(correlate_tile, _PAIRS_SCHEMA)
    )
    return keep_top_n_per_key(
        pairs,
        ["name"],
        [F.round("correlation", _RANKING_DECIMALS).desc(), "peer"],
        count,
    )


def _pivot_by_day(days: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    """Pivot to a matrix with one row per series and one column per distinct day, with NaN for missing values."""
    days = days.combine_chunks()
    values = values.combine_chunks()
    distinct_days = days.flatten().unique().sort()
    columns = pc.index_in(days.flatten(), distinct_days).to_numpy()
    matrix = np.full((len(days), len(distinct_days)), np.nan)
    matrix[pc.list_parent_indices(days).to_numpy(), columns] = (
        values.flatten().to_numpy()
    )
    return matrix


def _build_moment_matrices(values: np.ndarray) -> np.ndarray:
    """Stack the validity mask, values and squared values, with 0 for missing or non-finite entries."""
    is_finite = np.isfinite(values)
    filled = np.where(is_finite, values, 0)
    with np.errstate(over="ignore"):
        return np.stack([is_finite, filled, filled**2])


def _compute_correlations(
    left: np.ndarray, right: np.ndarray, min_shared_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared-day count and the correlation over those days for every pair of rows.

    Both inputs come from :func:`_build_moment_matrices`. The correlation is NaN where it is undefined or
    the pair has fewer than ``min_shared_days`` shared days.
    """
    (has_x, x, x_squared), (has_y, y, y_squared) = left, right
    with np.errstate(all="ignore"):
        shared_days = has_x @ has_y.T
        sum_x = x @ has_y.T
        sum_y = has_x @ y.T
        sum_sq_x = x_squared @ has_y.T
        sum_sq_y = has_x @ y_squared.T
        centered_ss_x = sum_sq_x - sum_x**2 / shared_days
        centered_ss_y = sum_sq_y - sum_y**2 / shared_days
        correlations = (
            (x @ y.T - sum_x * sum_y / shared_days)
            / np.sqrt(centered_ss_x)
            / np.sqrt(centered_ss_y)
        )
        is_valid = (shared_days >= min_shared_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
        is_unstable = is_valid & (
            (centered_ss_x < _CANCELLATION_THRESHOLD * sum_sq_x)
            | (centered_ss_y < _CANCELLATION_THRESHOLD * sum_sq_y)
        )
        for row, column in zip(*np.nonzero(is_unstable)):
            pair = np.stack([x[row], y[column]])[:, has_x[row] * has_y[column] > 0]
            correlations[row, column] = np.corrcoef(pair - pair[:, :1])[0, 1]
    return shared_days.astype(np.int64), np.where(
        is_valid, np.clip(correlations, -1, 1), np.nan
    )


def _top_k_per_row(
    correlations: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top correlations, breaking ties by lowest column index."""
    top_columns = np.argsort(
        -correlations.round(_RANKING_DECIMALS), axis=1, kind="stable"
    )[:, :count]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(correlations, top_columns, axis=1))
    )
    return rows, top_columns[rows, ranks]


def _top_k_per_name(
    names: np.ndarray, peers: np.ndarray, correlations: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each name's top correlations in a list of pairs, breaking ties by lowest peer."""
    order = np.lexsort((peers, -correlations.round(_RANKING_DECIMALS), names))
    return order[
        np.arange(len(order)) - np.searchsorted(names[order], names[order]) < count
    ]
