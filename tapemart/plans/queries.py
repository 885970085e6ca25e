"""Queries for the bronze, silver and gold tables, each computed directly from an archive.

SCD2 tables return ``end_timestamp`` as a string, so that any client can fetch the year-9999 end date.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tapemart.operators.history import with_end_as_text
from tapemart.plans import bronze, gold
from tapemart.plans.marts import Marts
from tapemart.session import materialize


def _load_star_schema(
    spark: SparkSession, folder: str, company_attributes: Collection[str]
) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """Return the report inputs: the daily fact table, both dimensions and the fact row weight expression."""
    marts = Marts(
        spark, folder, reuse=["dim_security"], company_attributes=company_attributes
    )
    return (
        marts.daily_fact,
        marts.dim_company,
        marts.dim_security,
        gold.FACT_REPEAT_COUNT_EXPR,
    )


def finwire_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Return the FINWIRE lines that have a posting timestamp, with that timestamp and their record type."""
    return Marts(spark, folder).shared


def bronze_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return company records parsed into typed columns."""
    return Marts(spark, folder).company


def bronze_company_padded(spark: SparkSession, folder: str) -> DataFrame:
    """Return company records with the fixed-width padding of their text fields preserved."""
    return bronze.bronze_company(Marts(spark, folder).shared, trim=False)


def bronze_security(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed security records parsed into typed columns."""
    return Marts(spark, folder).security


def bronze_financial(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed quarterly filings parsed into typed columns."""
    return Marts(spark, folder).financial


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 company history with status and industry codes decoded."""
    return with_end_as_text(Marts(spark, folder).company_history)


def silver_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 security history with each issuer resolved as of posting time."""
    return with_end_as_text(Marts(spark, folder).securities)


def silver_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings versioned per company, with the company resolved as of posting time."""
    return with_end_as_text(Marts(spark, folder).financials)


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return price bars deduplicated by symbol and day."""
    return Marts(spark, folder).bars


def silver_daily_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars with their rolling 365-bar low and high, where both occurred in the last twelve months."""
    return Marts(spark, folder).market


def market_52_week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return every daily bar with its rolling low and high over the last twelve calendar months."""
    return Marts(spark, folder).calendar_market


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company dimension."""
    return with_end_as_text(gold.dim_company(Marts(spark, folder).company_history))


def dim_security(spark: SparkSession, folder: str) -> DataFrame:
    """Return the security dimension."""
    return with_end_as_text(Marts(spark, folder).dim_security)


def fact_market_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market fact table with one row per symbol and day."""
    return Marts(spark, folder).daily_fact


def fact_market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published market fact table, with each row repeated once per filing of its company version."""
    marts = Marts(spark, folder)
    return gold.fact_market_history(
        marts.market, materialize(marts.security_versions, "security_versions")
    )
