"""Silver price tables: one bar per symbol and day, with its 52-week low and high."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from tapemart.functions.parsing import finite_or_null
from tapemart.functions.validity import END, VALID_FROM
from tapemart.operators.aggregates import keep_max_per_key
from tapemart.operators.intervals import join_as_of_day
from tapemart.operators.rolling import rolling_max, rolling_min, with_rolling_extremes
from tapemart.operators.skew import (
    detect_hot_keys,
    range_partition_by_row_count,
    repartition_by_row_count,
)
from tapemart.plans.bronze import BAR_COLUMNS

SYMBOL = "dm_s_symb"
DAY = "dm_date"

# Deduplication keeps the bar per symbol and day with the highest values in these columns, compared in order.
BAR_PRECEDENCE = ("dm_vol", "dm_close", "dm_high", "dm_low")

# The published 52-week window is row-based: this many bars, regardless of the calendar time they span.
WINDOW_BARS = 365

# A twelve-month window covers up to 367 days, so a bar this far back can still supply the date of a low or high.
LOOKBACK_BARS = 366

# A symbol with more raw bars than this is a hot key and is pre-aggregated before the shuffle.
FLOOD_BARS = 20_000

LOW = "fifty_two_week_low"
HIGH = "fifty_two_week_high"
MARKET_COLUMNS = (LOW, HIGH, *BAR_COLUMNS, f"{LOW}_date", f"{HIGH}_date")

SYMBOL_DAY_WINDOW = f"PARTITION BY {SYMBOL} ORDER BY {DAY}"


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    return bars.withColumns(
        {column: finite_or_null(col(column)) for column in BAR_PRECEDENCE}
    )


def clean_bars(daily_market: DataFrame) -> DataFrame:
    """Drop bars with a null symbol or date, and replace non-finite values with null."""
    return nullify_non_finite(
        daily_market.filter(f"{SYMBOL} IS NOT NULL AND {DAY} IS NOT NULL")
    )


def daily_bars(
    daily_market: DataFrame, count_as: str | None = None, by: str | None = None
) -> DataFrame:
    """Deduplicate repeated and revised bars to one per symbol and day.

    Hot symbols are pre-aggregated map-side to one bar per day, before any shuffle.
    ``count_as`` names an extra column holding the number of raw bars before deduplication.

    ``by`` partitions the output so the next step can reuse the single shuffle: ``"symbol"`` for per-symbol
    windows, or ``"month"`` for a write partitioned by month. Setting it triggers a count of the input to
    bound the partition size, so the input should be cheap to rescan.
    """
    if by not in (None, "symbol", "month"):
        raise ValueError(f"by must be None, 'symbol' or 'month', not {by!r}")
    bars = clean_bars(daily_market)
    if by is None:
        deduped = keep_max_per_key(bars, [DAY, SYMBOL], BAR_PRECEDENCE, count_as)
    else:
        deduped = _deduplicate_daily_bars(
            _deduplicate_hot_symbols(bars, count_as), daily_market.count(), by, count_as
        )
    return deduped.select(*BAR_COLUMNS, *([count_as] if count_as else []))


def _deduplicate_hot_symbols(bars: DataFrame, count_as: str | None) -> DataFrame:
    """Deduplicate bars for hot symbols only. The ``count_as`` column holds the raw bar count for each row."""
    raw_bars = bars.selectExpr(
        *BAR_COLUMNS, *([f"1L AS `{count_as}`"] if count_as else [])
    )
    is_hot_symbol = detect_hot_keys(bars, [SYMBOL], FLOOD_BARS)
    if is_hot_symbol is None:
        return raw_bars
    deduped_hot_bars = keep_max_per_key(
        bars.filter(is_hot_symbol), [DAY, SYMBOL], BAR_PRECEDENCE, count_as
    )
    return raw_bars.filter(~is_hot_symbol).unionByName(deduped_hot_bars)


def _deduplicate_daily_bars(
    bars: DataFrame, row_count: int, by: str, count_as: str | None
) -> DataFrame:
    if by == "symbol":
        partition_cols = SYMBOL
        bars = repartition_by_row_count(bars, row_count, SYMBOL)
    else:
        with_month = bars.withColumn("_month", trunc(DAY, "month"))
        partition_cols = f"_month, {SYMBOL}"
        bars = range_partition_by_row_count(with_month, row_count, "_month", SYMBOL)
    window_spec = (
        f"PARTITION BY {partition_cols} ORDER BY {DAY}, {', '.join(BAR_PRECEDENCE)}"
    )
    bars = bars.withColumn("_next_day", expr(f"lead({DAY}) OVER ({window_spec})"))
    if count_as:
        bars = bars.withColumn(
            count_as,
            expr(f"sum(`{count_as}`) OVER (PARTITION BY {partition_cols}, {DAY})"),
        )
    return bars.filter(f"_next_day IS DISTINCT FROM {DAY}")


def with_52_week_extremes(bars: DataFrame) -> DataFrame:
    """Add the rolling low and high over the last 365 bars, and the earliest date of each in the last 12 months.

    365 weekday bars span about 17 months, so a low or high can be more than twelve months old.
    In that case its date is null and ``has_extreme_dates`` is false.
    """
    extremes = {
        LOW: rolling_min("dm_low", WINDOW_BARS, dated=True, within_year=True),
        HIGH: rolling_max("dm_high", WINDOW_BARS, dated=True, within_year=True),
    }
    has_extreme_dates = expr(
        f"{LOW}_date IS NOT NULL AND {HIGH}_date IS NOT NULL AS has_extreme_dates"
    )
    with_extremes = with_rolling_extremes(bars, SYMBOL, DAY, extremes)
    return with_extremes.select(
        *bars.columns, LOW, HIGH, f"{LOW}_date", f"{HIGH}_date", has_extreme_dates
    )


def build_52_week_rows(bars: DataFrame) -> DataFrame:
    """Build the published 52-week rows from already deduplicated bars."""
    return (
        with_52_week_extremes(bars).filter("has_extreme_dates").select(*MARKET_COLUMNS)
    )


def market_52_week(daily_market: DataFrame, frame: str = "bars") -> DataFrame:
    """Return deduplicated bars with their 52-week low and high and the earliest date of each.

    With ``frame="bars"`` (the published table), the window is 365 bars and a bar is dropped if its low
    or high did not occur in the last twelve months. With ``frame="calendar"``, the window is the last
    twelve months and all bars are kept.
    """
    bars = daily_bars(daily_market, by="symbol")
    if frame == "bars":
        return build_52_week_rows(bars)
    if frame == "calendar":
        extremes = {
            LOW: rolling_min("dm_low", dated=True),
            HIGH: rolling_max("dm_high", dated=True),
        }
        return with_rolling_extremes(bars, SYMBOL, DAY, extremes).select(
            *MARKET_COLUMNS
        )
    raise ValueError(f"frame must be 'bars' or 'calendar', not {frame!r}")


def with_security_version(
    bars: DataFrame, securities: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """As-of join each bar to the security version valid at the start of its day (00:00), adding ``columns``."""
    versions = securities.select(col("symbol").alias(SYMBOL), *columns, VALID_FROM, END)
    return join_as_of_day(bars, versions, [SYMBOL], DAY, how)
