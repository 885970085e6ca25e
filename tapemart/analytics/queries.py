"""Entry points for the analytics queries, each computed directly from an archive."""

from pyspark.sql import DataFrame, SparkSession

from tapemart.analytics import (
    activity,
    backtest,
    companies,
    events,
    filings,
    peers,
    prices,
    ratings,
    securities,
    yields,
)
from tapemart.operators.history import with_end_as_text
from tapemart.plans.marts import Marts
from tapemart.session import make_scratch_path
from tapemart.sources.tables import INITIAL_STEP, KeyedTable


def rolling_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling lows and highs over each symbol's last 20, 65 and 365 bars."""
    return prices.rolling_extremes(Marts(spark, folder).bars)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily return, volatility and drawdown."""
    return prices.daily_returns(Marts(spark, folder).bars)


def symbol_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's beta against the market return."""
    return prices.symbol_beta(Marts(spark, folder).bars)


def new_highs_and_lows(spark: SparkSession, folder: str) -> DataFrame:
    """Count new 52-week highs and lows per exchange and day."""
    marts = Marts(spark, folder)
    return prices.new_highs_and_lows(marts.bars, marts.issued_securities)


def exchange_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a value-weighted price index per exchange."""
    marts = Marts(spark, folder)
    return prices.exchange_index(marts.bars, marts.issued_securities)


def backtest_52_week_high(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest decile portfolios rebalanced monthly by proximity to the 52-week high."""
    marts = Marts(spark, folder, reuse=["securities"])
    return backtest.backtest_52_week_high(
        marts.calendar_market, marts.issued_securities
    )


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each security's five most correlated peers from other issuers in the same industry."""
    marts = Marts(spark, folder)
    return peers.correlated_peers(marts.bars, marts.securities, marts.companies)


def trailing_eps(spark: SparkSession, folder: str) -> DataFrame:
    """Sum earnings per share over the four filings preceding each filing."""
    marts = Marts(spark, folder)
    return filings.trailing_eps(marts.filings, marts.dim_company)


def price_earnings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price/earnings ratio for every row of the daily fact table."""
    marts = Marts(spark, folder)
    return filings.price_earnings_daily(
        marts.market, marts.issued_securities, marts.filings
    )


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year quarterly revenue growth and trailing four-quarter revenue."""
    summaries = filings.summarize_quarters(Marts(spark, folder).filings)
    return filings.revenue_growth(filings.quarterly_filings(summaries))


def rating_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contiguous periods in which each company's rating was unchanged."""
    return with_end_as_text(ratings.rating_spells(Marts(spark, folder).companies))


def rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count annual rating transitions."""
    return ratings.rating_migration(Marts(spark, folder).companies)


def rating_default_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative default probability per rating for horizons of one to ten years."""
    return ratings.rating_default_odds(rating_migration(spark, folder))


def company_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes that changed between consecutive company versions."""
    return companies.company_attribute_changes(Marts(spark, folder).companies)


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group company IDs by shared names and securities."""
    marts = Marts(spark, folder)
    return companies.company_identity_groups(marts.companies, marts.securities)


def ultimate_successor(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each company's ultimate successor by following security transfers between issuers."""
    return companies.ultimate_successor(
        Marts(spark, folder, reuse=["securities"]).securities
    )


def downgrade_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prices before and after an issuer's downgrade below investment grade."""
    marts = Marts(spark, folder, reuse=["securities"])
    return events.downgrade_price_impact(marts.companies, marts.securities, marts.bars)


def filing_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each security's close around its issuer's filings."""
    marts = Marts(spark, folder, reuse=["securities"])
    return events.filing_price_reaction(marts.filings, marts.securities, marts.bars)


def dim_security_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return security versions split at each issuer version boundary."""
    marts = Marts(spark, folder, reuse=["securities"])
    return with_end_as_text(
        securities.dim_security_split(marts.securities, marts.dim_company)
    )


def rep_sp_rating_on_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 52-week averages grouped by the rating in effect on each trade date."""
    marts = Marts(spark, folder, reuse=["securities"])
    return securities.rep_sp_rating_on_trade_date(
        marts.calendar_market, marts.securities, marts.companies
    )


def industry_market_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-end market value per industry."""
    marts = Marts(spark, folder, reuse=["securities"])
    return securities.industry_market_value(
        marts.bars, marts.securities, marts.companies
    )


def security_master_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot every security with its issuer and latest filing at the start of each quarter."""
    marts = Marts(spark, folder)
    return securities.security_master_snapshots(
        marts.archive.daily_market, marts.securities, marts.companies, marts.financials
    )


def current_security_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active securities with their current rating, earnings and price."""
    marts = Marts(spark, folder)
    return securities.current_security_screen(
        marts.securities, marts.dim_company, marts.financials, marts.bars
    )


def top_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest mean dividend yields per exchange and year."""
    marts = Marts(spark, folder)
    return yields.top_yields(marts.market, marts.dim_security)


def approx_yield_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate dividend yield quantiles per rating and year."""
    marts = Marts(spark, folder)
    return yields.approx_yield_quantiles(
        marts.market_by_symbol, marts.dim_security, marts.dim_company
    )


def approx_traded_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a summary per exchange and month, then estimate distinct traded symbols from the stored summaries alone."""
    marts = Marts(spark, folder)
    path = make_scratch_path(spark, "activity")
    summary_table = KeyedTable(
        spark, path, activity.MONTHLY_SUMMARY_SCHEMA, ["exchange_id", "month"]
    )
    summary_table.upsert(
        INITIAL_STEP, activity.summarize_months(marts.bars, marts.issued_securities)
    )
    return activity.approx_traded_symbols(summary_table.read())
