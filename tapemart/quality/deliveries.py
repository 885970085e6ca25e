"""Data quality checks on how an incoming batch affects previously ingested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tapemart.operators.joins import semi_join
from tapemart.plans import bronze, layouts
from tapemart.plans.prices import DAY, SYMBOL, daily_bars

# A redelivered close that differs from the existing one by at least this factor is not an ordinary correction.
MIN_SPLIT_FACTOR = 1.25
MIN_SPLIT_BARS = 5

# Relative tolerance on the split factor. Prices are rounded, so the ratio varies between bars of the same split.
SPLIT_TOLERANCE = 0.05


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Count late-arriving lines per batch and record type.

    A line is late if it was posted before the latest posting time of any earlier batch, so it rewrites history.
    ``max_days_late`` is the largest such lag, and therefore the minimum delay a watermark would have to allow.
    """
    records = bronze.parse_line_headers(lines).filter(
        col("rec_type").isin(*layouts.LAYOUTS_BY_TAG)
    )
    counts_by_timestamp = records.groupBy("batch_no", "rec_type", "pts").agg(
        count("*").alias("copies")
    )
    prior_batches_window = (
        "ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    high_watermarks = (
        records.groupBy("batch_no")
        .agg(F.max("pts").alias("latest"))
        .selectExpr("batch_no", f"max(latest) OVER ({prior_batches_window}) AS reached")
    )
    return (
        counts_by_timestamp.join(high_watermarks, "batch_no")
        .groupBy("batch_no", "rec_type")
        .agg(
            expr("sum(copies) AS line_count"),
            expr("sum(if(pts < reached, copies, 0)) AS late_count"),
            expr(
                "bigint(max(datediff(date(reached), date(pts))) FILTER (WHERE pts < reached)) AS max_days_late"
            ),
        )
    )


def split_adjustments(daily_market: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Detect symbols whose historical closes were redelivered at a different scale, as after a stock split.

    Their 52-week lows and highs mix adjusted and unadjusted prices until the old bars leave the window.
    ``factor`` is the median ratio of existing close to incoming close, e.g. 2 for a two-for-one split.
    To rule out isolated errors, at least five bars must match the factor, and they must be the majority
    of the bars redelivered between ``first_date`` and ``last_date``.
    """
    existing_bars = daily_bars(semi_join(daily_market, incoming_bars, [SYMBOL, DAY]))
    new_closes = daily_bars(incoming_bars).selectExpr(
        SYMBOL, DAY, "dm_close AS new_close"
    )
    is_rescaled = f"greatest(dm_close, new_close) >= {MIN_SPLIT_FACTOR} * least(dm_close, new_close)"
    symbol_window = f"OVER (PARTITION BY {SYMBOL})"
    return (
        existing_bars.join(new_closes, [SYMBOL, DAY])
        .filter("dm_close > 0 AND new_close > 0")
        .selectExpr(
            SYMBOL, DAY, f"if({is_rescaled}, dm_close / new_close, NULL) AS ratio"
        )
        .selectExpr("*", f"median(ratio) {symbol_window} AS factor")
        .selectExpr(
            "*",
            f"if(abs(ratio - factor) <= {SPLIT_TOLERANCE} * factor, {DAY}, NULL) AS agreed",
        )
        .selectExpr(
            "*",
            f"min(agreed) {symbol_window} AS first_date",
            f"max(agreed) {symbol_window} AS last_date",
        )
        .filter(f"{DAY} BETWEEN first_date AND last_date")
        .groupBy(SYMBOL, "first_date", "last_date", "factor")
        .agg(expr("count(agreed) AS bars"), expr("count(*) AS resent"))
        .filter(f"bars >= {MIN_SPLIT_BARS} AND 2 * bars > resent")
        .select(SYMBOL, "bars", "first_date", "last_date", "factor")
    )
