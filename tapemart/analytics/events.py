"""Event studies of a security's closing prices around issuer events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, unix_date

from tapemart.analytics.ratings import rating_periods
from tapemart.functions.market import INVESTMENT_GRADES
from tapemart.functions.validity import END, VALID_FROM
from tapemart.operators.intervals import join_many_as_of
from tapemart.plans.prices import DAY, SYMBOL

DOWNGRADE_WINDOW_DAYS = 30
REACTION_WINDOW_DAYS = 7


def _join_event_window_closes(
    events: DataFrame, time_col: str, securities: DataFrame, bars: DataFrame, days: int
) -> DataFrame:
    """Join each company event to the company's symbols as of the event, and to their closes within ``days`` days.

    ``days_after`` is negative for closes before the event date. Symbols with no matching closes are kept,
    with null bar columns. The range join is binned by date, so each event is matched against two bins
    instead of the symbol's full history.
    """
    issuer_symbols = securities.select("company_id", "symbol", VALID_FROM, END)
    bin_size = 2 * days
    binned_events = (
        join_many_as_of(events, issuer_symbols, "company_id", time_col, member="symbol")
        .withColumn("event_day", unix_date(to_date(time_col)))
        .withColumn("first_block", expr(f"floor((event_day - {days}) / {bin_size})"))
        .withColumn("block", expr("explode(array(first_block, first_block + 1))"))
    )
    closes = bars.filter("dm_close > 0").selectExpr(
        SYMBOL, DAY, "dm_close", f"unix_date({DAY}) AS bar_day"
    )
    join_condition = f"symbol = {SYMBOL} AND block = floor(bar_day / {bin_size}) AND abs(bar_day - event_day) <= {days}"
    return binned_events.join(closes, expr(join_condition), "left").withColumn(
        "days_after", expr("bar_day - event_day")
    )


def downgrade_price_impact(
    companies: DataFrame, securities: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each security's mean close in the 30 days before and after its issuer fell below investment grade."""
    downgrades = (
        rating_periods(companies)
        .filter(col("is_lowgrade") & col("previous_rating").isin(*INVESTMENT_GRADES))
        .selectExpr(
            "company_id",
            f"{VALID_FROM} AS downgraded_at",
            "previous_rating",
            "sp_rating",
        )
    )
    return (
        _join_event_window_closes(
            downgrades, "downgraded_at", securities, bars, DOWNGRADE_WINDOW_DAYS
        )
        .groupBy(*downgrades.columns, "symbol")
        .agg(
            expr("count_if(days_after < 0) AS bars_before"),
            expr("avg(dm_close) FILTER (WHERE days_after < 0) AS close_before"),
            expr("count_if(days_after > 0) AS bars_after"),
            expr("avg(dm_close) FILTER (WHERE days_after > 0) AS close_after"),
        )
    )


def filing_price_reaction(
    filings: DataFrame, securities: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute each security's return from the last close before a filing to the first close after it.

    Both closes must be within a week of the filing date.
    """
    filing_events = filings.selectExpr(
        "company_id", f"{VALID_FROM} AS posted_at"
    ).distinct()
    return (
        _join_event_window_closes(
            filing_events, "posted_at", securities, bars, REACTION_WINDOW_DAYS
        )
        .filter("days_after != 0")
        .groupBy("company_id", "posted_at", "symbol")
        .agg(
            expr(f"max({DAY}) FILTER (WHERE days_after < 0) AS date_before"),
            expr(
                f"max_by(dm_close, {DAY}) FILTER (WHERE days_after < 0) AS close_before"
            ),
            expr(f"min({DAY}) FILTER (WHERE days_after > 0) AS date_after"),
            expr(
                f"min_by(dm_close, {DAY}) FILTER (WHERE days_after > 0) AS close_after"
            ),
        )
        .filter("date_before IS NOT NULL AND date_after IS NOT NULL")
        .withColumn("reaction", expr("(close_after - close_before) / close_before"))
    )
