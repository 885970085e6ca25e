"""Data quality checks on price bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from tapemart.functions.times import weekdays_between
from tapemart.operators.skew import detect_hot_keys, repartition_by_row_count
from tapemart.plans import gold, prices
from tapemart.plans.prices import (
    BAR_PRECEDENCE,
    SYMBOL_DAY_WINDOW,
    DAY,
    SYMBOL,
    with_security_version,
)

# Shorter gaps are assumed to be market holidays.
MIN_MISSING_WEEKDAYS = 3

# One trading week with an unchanged close.
MIN_STALE_BARS = 5

_DEFECT_CONDITIONS = {
    "incomplete": "dm_close IS NULL OR dm_high IS NULL OR dm_low IS NULL OR dm_vol IS NULL",
    "nonpositive": "dm_close <= 0 OR dm_high <= 0 OR dm_low <= 0",
    "inverted": "dm_high < dm_low",
    "close_outside": "dm_close < dm_low OR dm_close > dm_high",
}


def price_bar_quality(daily_market: DataFrame) -> DataFrame:
    """Count bars, trading days, days with conflicting bars, and bars with each defect, per symbol.

    Map-side aggregation by day would hold nearly all of a task's bars in memory without shrinking the shuffle.
    It is therefore used only for hot symbols; the rest are first repartitioned into bounded partitions.
    """
    is_hot_symbol = detect_hot_keys(daily_market, [SYMBOL], prices.FLOOD_BARS)
    non_hot_bars = (
        daily_market if is_hot_symbol is None else daily_market.filter(~is_hot_symbol)
    )
    profiles = _profile_symbols(
        repartition_by_row_count(non_hot_bars, daily_market.count(), SYMBOL)
    )
    return (
        profiles
        if is_hot_symbol is None
        else profiles.union(_profile_symbols(daily_market.filter(is_hot_symbol)))
    )


def _profile_symbols(daily_market: DataFrame) -> DataFrame:
    has_conflict = " OR ".join(
        f"min({c}) < max({c}) OR count({c}) NOT IN (0, count(*))"
        for c in BAR_PRECEDENCE
    )
    daily_stats = (
        prices.nullify_non_finite(daily_market)
        .groupBy(SYMBOL, DAY)
        .agg(
            expr("count(*) AS bars"),
            expr(f"{has_conflict} AS conflicting"),
            *[
                expr(f"count_if({condition}) AS {defect}")
                for defect, condition in _DEFECT_CONDITIONS.items()
            ],
        )
    )
    return daily_stats.groupBy(SYMBOL).agg(
        expr("sum(bars) AS bars"),
        expr(f"sum(if({DAY} IS NULL, bars, 0)) AS undated"),
        expr(f"count({DAY}) AS trading_days"),
        expr(f"count_if({DAY} IS NOT NULL AND conflicting) AS conflicting_days"),
        *[F.sum(defect).alias(defect) for defect in _DEFECT_CONDITIONS],
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Find missing weekdays between a symbol's consecutive bars. Gaps extend the time span of its 365-bar window."""
    date_pairs = bars.selectExpr(
        SYMBOL,
        f"lag({DAY}) OVER ({SYMBOL_DAY_WINDOW}) AS last_before",
        f"{DAY} AS first_after",
    )
    gaps = date_pairs.withColumn(
        "missing_weekdays", weekdays_between(col("last_before"), col("first_after"))
    )
    return gaps.filter(col("missing_weekdays") >= MIN_MISSING_WEEKDAYS)


def stale_prices(bars: DataFrame) -> DataFrame:
    """Find runs of five or more bars with an unchanged close, which indicate an inactive security or a stale feed."""
    return (
        bars.filter("dm_close IS NOT NULL")
        .selectExpr(
            SYMBOL,
            DAY,
            "dm_close",
            f"dm_close != lag(dm_close) OVER ({SYMBOL_DAY_WINDOW}) AS moved",
        )
        .withColumn("run", expr(f"count_if(moved) OVER ({SYMBOL_DAY_WINDOW})"))
        .groupBy(SYMBOL, "run")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.min("dm_close").alias("dm_close"),
            count("*").alias("bars"),
        )
        .filter(col("bars") >= MIN_STALE_BARS)
        .drop("run")
    )


def bar_reconciliation(
    daily_market: DataFrame,
    securities: DataFrame,
    dim_security: DataFrame,
    filing_counts: DataFrame,
) -> DataFrame:
    """Reconcile raw bars with the fact table per year, counting bars dropped at each step and fact rows produced."""
    bars = prices.with_52_week_extremes(
        prices.daily_bars(daily_market, count_as="landed", by="symbol")
    )
    known_symbols = securities.selectExpr(
        f"symbol AS {SYMBOL}", "true AS announced"
    ).distinct()
    bars = bars.join(known_symbols, SYMBOL, "left")
    bars = with_security_version(
        bars, securities.withColumn("listed", lit(True)), "listed", how="left"
    )
    bars = with_security_version(
        bars,
        gold.with_filing_counts(dim_security, filing_counts),
        "filing_count",
        how="left",
    )
    outcome_expr = """
        CASE WHEN NOT has_extreme_dates THEN 'no_extreme_date'
             WHEN announced IS NULL THEN 'unknown_symbol'
             WHEN listed IS NULL THEN 'before_listing'
             WHEN filing_count IS NULL THEN 'no_issuer'
             ELSE 'in_fact' END
    """
    outcomes = bars.selectExpr(
        DAY,
        SYMBOL,
        f"stack(2, {outcome_expr}, 1L, 'superseded', landed - 1) AS (outcome, bars)",
        "filing_count",
    )
    null_key_bars = daily_market.filter(
        f"{SYMBOL} IS NULL OR {DAY} IS NULL"
    ).selectExpr(DAY, SYMBOL, "'no_key'", "1L", "0L")
    return (
        outcomes.filter("bars > 0")
        .union(null_key_bars)
        .groupBy(year(DAY).cast("bigint").alias("bar_year"), "outcome")
        .agg(
            expr("sum(bars) AS bars"),
            expr(f"count(DISTINCT {SYMBOL}) AS symbols"),
            expr(
                f"sum(if(outcome = 'in_fact', {gold.FACT_REPEAT_COUNT_EXPR}, 0)) AS fact_rows"
            ),
        )
    )
