"""Price series analytics: rolling extremes, returns and exchange-level aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from tapemart.operators.rolling import rolling_max, rolling_min, with_rolling_extremes
from tapemart.plans.prices import (
    SYMBOL_DAY_WINDOW,
    DAY,
    WINDOW_BARS,
    SYMBOL,
    with_security_version,
)
from tapemart.session import materialize

# Window sizes in bars: a trading month, a trading quarter and the published 52-week window.
WINDOW_SIZES = (20, 65, WINDOW_BARS)
VOLATILITY_WINDOW_SIZE = 20
MIN_BETA_RETURNS = 30
INDEX_BASE = 100
DAYS_IN_52_WEEKS = 364


def rolling_extremes(bars: DataFrame) -> DataFrame:
    """Compute the rolling low and high over each symbol's last 20, 65 and 365 bars."""
    extremes = {}
    for window_size in WINDOW_SIZES:
        extremes[f"low_{window_size}"] = rolling_min("dm_low", window_size)
        extremes[f"high_{window_size}"] = rolling_max("dm_high", window_size)
    return with_rolling_extremes(bars, SYMBOL, DAY, extremes).select(
        SYMBOL, DAY, *extremes
    )


def with_daily_returns(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive close and add the previous close and the daily return."""
    return (
        bars.filter("dm_close > 0")
        .selectExpr(
            SYMBOL,
            DAY,
            "dm_close",
            f"lag(dm_close) OVER ({SYMBOL_DAY_WINDOW}) AS previous_close",
        )
        .withColumn(
            "daily_return", expr("(dm_close - previous_close) / previous_close")
        )
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, volatility over the last 20 returns and drawdown from the peak of the last 365 closes."""
    volatility_window = (
        f"OVER ({SYMBOL_DAY_WINDOW} ROWS {VOLATILITY_WINDOW_SIZE - 1} PRECEDING)"
    )
    oldest_return = (
        f"lag(daily_return, {VOLATILITY_WINDOW_SIZE - 1}) OVER ({SYMBOL_DAY_WINDOW})"
    )
    returns = with_daily_returns(bars).withColumn(
        "volatility",
        expr(
            f"if({oldest_return} IS NULL, NULL, stddev_samp(daily_return) {volatility_window})"
        ),
    )
    peaks = with_rolling_extremes(
        returns, SYMBOL, DAY, {"peak": rolling_max("dm_close", WINDOW_BARS)}
    )
    return peaks.withColumn("drawdown", expr("(peak - dm_close) / peak")).drop("peak")


def symbol_beta(bars: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily return on the mean return of all symbols."""
    returns = (
        with_daily_returns(bars)
        .filter("daily_return IS NOT NULL")
        .select(SYMBOL, DAY, "daily_return")
    )
    returns = materialize(returns, "returns")
    market_returns = returns.groupBy(DAY).agg(
        avg("daily_return").alias("market_return")
    )
    regression_stats = (
        returns.join(market_returns, DAY)
        .groupBy(SYMBOL)
        .agg(
            expr("count(*) AS observations"),
            expr("min(market_return) < max(market_return) AS market_moves"),
            expr(
                "if(min(daily_return) = max(daily_return), min(daily_return), NULL) AS constant"
            ),
            expr("regr_intercept(daily_return, market_return) AS alpha"),
            expr("regr_slope(daily_return, market_return) AS beta"),
            expr("regr_r2(daily_return, market_return) AS r_squared"),
        )
    )
    return regression_stats.filter(
        f"observations >= {MIN_BETA_RETURNS} AND market_moves"
    ).selectExpr(
        SYMBOL,
        "observations",
        "coalesce(constant, alpha) AS alpha",
        "if(constant IS NULL, beta, 0) AS beta",
        "if(constant IS NULL, r_squared, NULL) AS r_squared",
    )


def new_highs_and_lows(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Count the bars that set a new high or low against the symbol's previous 364 bars, per exchange and day."""
    lagged = bars.selectExpr(
        "*",
        f"lag(dm_high) OVER ({SYMBOL_DAY_WINDOW}) AS high_before",
        f"lag(dm_low) OVER ({SYMBOL_DAY_WINDOW}) AS low_before",
    )
    prior_extremes = {
        "high": rolling_max("high_before", WINDOW_BARS - 1),
        "low": rolling_min("low_before", WINDOW_BARS - 1),
    }
    return (
        with_security_version(
            with_rolling_extremes(lagged, SYMBOL, DAY, prior_extremes),
            securities,
            "exchange_id",
        )
        .groupBy("exchange_id", DAY)
        .agg(
            expr("count(*) AS symbols"),
            expr("count_if(dm_high > high) AS new_highs"),
            expr("count_if(dm_low < low) AS new_lows"),
        )
    )


def exchange_index(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute a chain-linked, value-weighted price index per exchange, with its level 52 weeks earlier."""
    returns = with_daily_returns(bars).filter("previous_close IS NOT NULL")
    constituents = securities.filter("shares_outstanding > 0")
    daily_growth = (
        with_security_version(
            returns, constituents, "exchange_id", "shares_outstanding"
        )
        .groupBy("exchange_id", DAY)
        .agg(
            expr("count(*) AS members"),
            expr(
                "sum(dm_close * shares_outstanding) / sum(previous_close * shares_outstanding) AS growth"
            ),
        )
    )
    window_prefix = (
        f"PARTITION BY exchange_id ORDER BY {DAY} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    levels = daily_growth.selectExpr(
        "*",
        f"{INDEX_BASE} * exp(sum(ln(growth)) OVER ({window_prefix} CURRENT ROW)) AS index_level",
    )
    prior_year_level = (
        f"last(index_level) OVER ({window_prefix} {DAYS_IN_52_WEEKS} PRECEDING)"
    )
    return levels.selectExpr("*", f"{prior_year_level} AS level_52_weeks_ago")
