"""Point-in-time and overlap joins against history tables.

All joins expect the key columns to have the same names on both sides. Every history column except
the keys and the validity interval is added to the output, so select the required columns first. An
as-of join first counts the versions per key, so the history should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    least,
    lit,
    pmod,
    to_date,
    xxhash64,
)

from tapemart.functions.times import epoch_seconds, ceil_to_date
from tapemart.functions.validity import (
    END,
    VALID_FROM,
    has_nonempty_interval,
    is_valid_at,
)
from tapemart.operators.skew import detect_hot_keys, prepare_for_skew_join, spread_out

# Time bin widths as log2(seconds): about 9 minutes, 9 hours, 24 days and effectively unbounded.
_BIN_WIDTH_BITS = (9, 15, 21, 40)

# Up to this many versions, comparing a row with each is cheaper than shuffling it to the narrower bins.
_MAX_SHORT_HISTORY_VERSIONS = 256

# Target number of members of one key per salt bucket in a salted join.
_LANE_MEMBERS = 64


def _cell(seconds_col: str, bits: int) -> str:
    """Return SQL for the ID of the time bin containing an epoch second. IDs are unique across bin widths."""
    return f"shiftright({seconds_col}, {bits}) * 64 + {bits}"


def _detect_long_histories(history: DataFrame, keys: Sequence[str]) -> Column | None:
    return detect_hot_keys(
        history.filter(has_nonempty_interval()), keys, _MAX_SHORT_HISTORY_VERSIONS
    )


def _assign_timestamp_bins(
    df: DataFrame, ts_col: str, use_fine_bins: Column
) -> DataFrame:
    """Explode rows by timestamp bin (``_cell``): one per width if ``use_fine_bins``, else only the widest."""
    bin_exprs = [_cell("_second", bits) for bits in _BIN_WIDTH_BITS]
    epoch_df = df.withColumns(
        {"_second": epoch_seconds(ts_col), "_fine": use_fine_bins}
    )
    bin_array = f"if(_fine, array({', '.join(bin_exprs)}), array({bin_exprs[-1]}))"
    return epoch_df.selectExpr("*", f"explode({bin_array}) AS _cell").drop(
        "_second", "_fine"
    )


def _assign_interval_bins(history: DataFrame, use_fine_bins: Column) -> DataFrame:
    """Explode versions by overlapping bin: at the narrowest width that fits if ``use_fine_bins``, else the widest."""
    end_bins = {
        bits: f"array({_cell('_first', bits)}, {_cell('_last', bits)})"
        for bits in _BIN_WIDTH_BITS
    }
    fine_cases = " ".join(
        f"WHEN _fine AND _last - _first < {2**bits} THEN {end_bins[bits]}"
        for bits in _BIN_WIDTH_BITS[:-1]
    )
    bin_array = (
        f"array_distinct(CASE {fine_cases} ELSE {end_bins[_BIN_WIDTH_BITS[-1]]} END)"
    )
    temp_cols = {
        "_first": epoch_seconds(VALID_FROM),
        "_last": epoch_seconds(END),
        "_fine": use_fine_bins,
    }
    return (
        history.filter(has_nonempty_interval())
        .withColumns(temp_cols)
        .selectExpr("*", f"explode({bin_array}) AS _cell")
        .drop(*temp_cols)
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every version of its key that is valid at the timestamp in ``ts_col``.

    Keys with a short history are joined on the key alone. For a long history that would compare every
    row with every version, so a range join with four bin widths is used instead. Each version is assigned
    to bins about as wide as its interval, and each row probes one bin per width. This keeps the number
    of non-matching candidates low, however long or bursty the history is.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    is_hot_key = _detect_long_histories(history, keys)
    if is_hot_key is None:
        return _join_on_key(df, history, keys, ts_col, how)
    if how == "inner":
        return _binned_range_join(
            _assign_timestamp_bins(df, ts_col, is_hot_key),
            _assign_interval_bins(history, is_hot_key),
            keys,
            ts_col,
        )
    # A direct left join would emit an unmatched row per bin, so look up the distinct timestamps first.
    timestamps_df = _assign_timestamp_bins(
        df.filter(is_hot_key).select(*keys, ts_col).distinct(), ts_col, lit(True)
    )
    matches_df = _binned_range_join(
        timestamps_df,
        _assign_interval_bins(history.filter(is_hot_key), lit(True)),
        keys,
        ts_col,
    )
    non_hot_df = _join_on_key(
        df.filter(~is_hot_key), history.filter(~is_hot_key), keys, ts_col, how
    )
    return non_hot_df.unionByName(
        df.filter(is_hot_key).join(
            prepare_for_skew_join(matches_df), [*keys, ts_col], how
        )
    )


def join_many_as_of(
    df: DataFrame, history: DataFrame, key: str, ts_col: str, member: str
) -> DataFrame:
    """Run an inner as-of join in which a row matches many ``member`` histories, such as all of an issuer's symbols.

    Adaptive query execution (AQE) sees a join's input size but not its fan-out. The members of each key
    are therefore hashed into salt buckets (``_lane``) of bounded size, and each row is replicated per
    bucket. Both sides are repartitioned, so the join stays parallel whichever side Spark broadcasts.
    """
    salt_counts = prepare_for_skew_join(
        history.groupBy(key).agg(
            ceil(count_distinct(member) / _LANE_MEMBERS).alias("_lanes")
        )
    )
    salted_history = (
        history.join(salt_counts, key)
        .withColumn("_lane", pmod(xxhash64(member), "_lanes"))
        .drop("_lanes")
    )
    salted_df = spread_out(df.join(salt_counts, key), *df.columns)
    salted_df = salted_df.withColumn(
        "_lane", expr("explode(sequence(0, _lanes - 1))")
    ).drop("_lanes")

    keys = [key, "_lane"]
    is_hot_key = _detect_long_histories(salted_history, keys)
    use_fine_bins = lit(False) if is_hot_key is None else is_hot_key
    sides = (
        _assign_timestamp_bins(salted_df, ts_col, use_fine_bins),
        _assign_interval_bins(salted_history, use_fine_bins),
    )
    return _binned_range_join(
        *[spread_out(side, *keys, "_cell") for side in sides], keys, ts_col
    ).drop("_lane")


def _binned_range_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    candidates = df.join(
        versions.withColumnsRenamed({VALID_FROM: "_start", END: "_end"}),
        [*keys, "_cell"],
    )
    return candidates.filter(is_valid_at(ts_col, "_start", "_end")).drop(
        "_cell", "_start", "_end"
    )


def _join_on_key(
    df: DataFrame, history: DataFrame, keys: Sequence[str], ts_col: str, how: str
) -> DataFrame:
    aliases = {column: f"_{column}" for column in (*keys, VALID_FROM, END)}
    versions = history.filter(has_nonempty_interval()).withColumnsRenamed(aliases)
    key_conditions = [expr(f"`{key}` = `_{key}`") for key in keys]
    return df.join(
        versions,
        [*key_conditions, is_valid_at(ts_col, aliases[VALID_FROM], aliases[END])],
        how,
    ).drop(*aliases.values())


def join_as_of_day(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the version of its key that is valid at the start (midnight) of ``date_col``.

    Only versions valid at some midnight are considered, so a key has at most one per calendar day
    regardless of feed size. This allows a join on the key alone, which reuses the partitioning of a
    preceding window over daily rows.

    Daily rows far outnumber versions, so a shuffle hash join is used to avoid sorting them: the versions
    are the build side and the daily rows are streamed.
    """
    daily_history = history.withColumns(
        {VALID_FROM: ceil_to_date(VALID_FROM), END: to_date(END)}
    )
    return _join_on_key(df, daily_history.hint("shuffle_hash"), keys, date_col, how)


def join_overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two histories on key and overlapping validity. Each result is valid for the intersection.

    When two intervals overlap, one starts inside the other, so two point-in-time joins find all
    pairs without comparing non-overlapping versions.
    """
    left_starts_within = _join_starts_within(left, right, keys)
    right_starts_within = _join_starts_within(right, left, keys).filter(
        f"{VALID_FROM} > _outer_start"
    )
    return (
        left_starts_within.unionByName(right_starts_within)
        .withColumn(END, least(END, "_outer_end"))
        .drop("_outer_start", "_outer_end")
    )


def _join_starts_within(
    inner: DataFrame, outer: DataFrame, keys: Sequence[str]
) -> DataFrame:
    outer_with_bounds = outer.withColumns(
        {"_outer_start": col(VALID_FROM), "_outer_end": col(END)}
    )
    return join_as_of(
        spread_out(inner.filter(has_nonempty_interval()), *keys, VALID_FROM),
        outer_with_bounds,
        keys,
        VALID_FROM,
    )
