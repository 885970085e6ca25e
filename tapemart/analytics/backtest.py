"""Backtest of proximity to the 52-week high as a trading signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from tapemart.operators.aggregates import with_group_positions
from tapemart.plans.prices import DAY, HIGH, SYMBOL, with_security_version
from tapemart.session import materialize

NUM_PORTFOLIOS = 10
INDEX_BASE = 100


def backtest_52_week_high(
    market: DataFrame, securities: DataFrame, num_portfolios: int = NUM_PORTFOLIOS
) -> DataFrame:
    """Rank active securities into equal-sized portfolios at each month end and compute next-month performance.

    Portfolio 1 holds the securities that closed furthest below their 52-week high. ``growth`` is the mean
    ratio of the next month-end close to the current one. A holding with no close in the next month is
    counted as ``unpriced`` and treated as unchanged, so that delistings do not introduce survivorship
    bias. The last month is excluded because it has no forward return.
    """
    symbol_window = f"OVER (PARTITION BY {SYMBOL} ORDER BY {DAY})"
    next_close = f"if(lead(month_start) {symbol_window} = add_months(month_start, 1), lead(dm_close) {symbol_window}, NULL)"
    month_ends = materialize(
        market.filter("dm_close > 0")
        .withColumn("month_start", trunc(DAY, "month"))
        .selectExpr(
            "*", f"lead(month_start) {symbol_window} <=> month_start AS month_goes_on"
        )
        .filter("NOT month_goes_on")
        .selectExpr(
            SYMBOL,
            DAY,
            "month_start",
            "dm_close",
            HIGH,
            f"{next_close} / dm_close AS ratio",
        ),
        "month_ends",
    )
    is_before_last_month = (
        col("month_start") < month_ends.agg(F.max("month_start")).scalar()
    )
    candidates = month_ends.filter(is_before_last_month & (col(HIGH) > 0))
    holdings = with_security_version(candidates, securities.filter("status = 'Active'"))
    holdings = holdings.selectExpr(
        "month_start", f"dm_close / {HIGH} AS nearness", SYMBOL, "ratio"
    )
    cumulative_window = "OVER (PARTITION BY portfolio ORDER BY month_start)"
    return (
        with_group_positions(holdings, ["month_start"], ["nearness", SYMBOL])
        .groupBy(
            "month_start",
            expr(f"1 + {num_portfolios} * position div group_size AS portfolio"),
        )
        .agg(
            expr("count(*) AS holdings"),
            expr("count_if(ratio IS NULL) AS unpriced"),
            expr("avg(coalesce(ratio, 1)) AS growth"),
        )
        .withColumn(
            "index_level",
            expr(f"{INDEX_BASE} * exp(sum(ln(growth)) {cumulative_window})"),
        )
    )
