"""Split-adjusted price histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tapemart.operators.rolling import rolling_max, rolling_min, with_rolling_extremes
from tapemart.plans.prices import DAY, WINDOW_BARS, HIGH, LOW, SYMBOL, daily_bars
from tapemart.quality.deliveries import split_adjustments


def split_adjusted_history(daily_market: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one bar per symbol and day, split-adjusted to match ``incoming``, with the rolling 365-bar low and high.

    An incoming bar replaces the existing bar for the same symbol and day and is never adjusted. For a symbol
    with a split, the remaining bars before the end of the redelivered date range have their prices divided,
    and their volume multiplied, by ``applied_factor``. Existing bars are never modified in storage, so
    reruns are idempotent and cannot adjust a bar twice.
    """
    tagged_inputs = [
        daily_bars(df).withColumn("is_landed", lit(df is daily_market))
        for df in (daily_market, incoming)
    ]
    is_replaced = f"lag({DAY}) OVER (PARTITION BY {SYMBOL} ORDER BY {DAY}, is_landed) <=> {DAY} AS is_replaced"
    bars = (
        tagged_inputs[0]
        .union(tagged_inputs[1])
        .selectExpr("*", is_replaced)
        .filter("NOT is_replaced")
    )
    splits = split_adjustments(daily_market, incoming).select(
        SYMBOL, "last_date", "factor"
    )
    adjusted = (
        bars.join(splits, SYMBOL, "left")
        .withColumn(
            "applied_factor", expr(f"if(is_landed AND {DAY} < last_date, factor, 1D)")
        )
        .selectExpr(
            DAY,
            SYMBOL,
            *[
                f"try_divide({price_col}, applied_factor) AS {price_col}"
                for price_col in ("dm_close", "dm_high", "dm_low")
            ],
            "dm_vol * applied_factor AS dm_vol",
            "applied_factor",
        )
    )
    extremes = {
        LOW: rolling_min("dm_low", WINDOW_BARS),
        HIGH: rolling_max("dm_high", WINDOW_BARS),
    }
    return with_rolling_extremes(adjusted, SYMBOL, DAY, extremes)
