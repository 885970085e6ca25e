"""Queries for the data quality reports, each computed directly from an archive."""

from pyspark.sql import DataFrame, SparkSession

from tapemart.plans import bronze, gold, prices
from tapemart.plans.marts import Marts
from tapemart.quality import bars, deliveries, entities, filings, keys
from tapemart.sources.archive import Archive, keep_first_uploads


def finwire_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed FINWIRE lines with their source location and first invalid field."""
    return bronze.finwire_rejects(Archive(spark, folder).finwire)


def price_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed price lines with their source location and first invalid field."""
    return bronze.price_line_rejects(Archive(spark, folder).price_lines)


def price_bar_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, conflicts, missing values and invalid prices per symbol."""
    return bars.price_bar_quality(Archive(spark, folder).daily_market)


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more weekdays in a symbol's price history."""
    # Deduplicating with a plain aggregate lets Spark prune all four price and volume columns from the scan.
    return bars.price_gaps(prices.daily_bars(Archive(spark, folder).daily_market))


def bar_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw bars with the fact table, with counts per year and outcome."""
    marts = Marts(spark, folder, reuse=["securities"])
    dim_security = gold.dim_security(marts.securities, marts.dim_company)
    return bars.bar_reconciliation(
        marts.archive.daily_market, marts.securities, dim_security, marts.filing_counts
    )


def dropped_company_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return company records dropped because of an unknown status or industry code."""
    marts = Marts(spark, folder)
    return entities.dropped_company_records(
        marts.company,
        marts.archive.status_type,
        marts.archive.industry,
        marts.companies,
    )


def entity_resolution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count security and filing records by year and company resolution outcome."""
    marts = Marts(spark, folder)
    return entities.entity_resolution_audit(
        marts.security, marts.financial, marts.companies
    )


def ambiguous_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names used by two companies at the same time."""
    return entities.ambiguous_company_names(Marts(spark, folder).companies)


def issuer_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest matching company for each misspelled issuer or filer name."""
    marts = Marts(spark, folder)
    return entities.issuer_name_suggestions(
        marts.security, marts.financial, marts.companies
    )


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate surrogate keys in the dimensions and count the fact rows that reference them."""
    marts = Marts(spark, folder, reuse=["dim_security"], company_attributes=[])
    return keys.surrogate_key_collisions(
        marts.daily_fact, marts.dim_company, marts.dim_security
    )


def frequent_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the symbols and issuers that are hot keys in the feeds."""
    marts = Marts(spark, folder)
    return keys.frequent_feed_keys(marts.archive.daily_market, marts.security)


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Find quarters without a filing within a company's reporting history."""
    return filings.missing_filings(Marts(spark, folder).filings)


def filing_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find revenue, earnings and EPS values that were restated after they were first posted."""
    return filings.filing_restatements(Marts(spark, folder).filings)


def stale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more bars in which a symbol's close is unchanged."""
    return bars.stale_prices(Marts(spark, folder).bars)


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of late-arriving records and the maximum lateness for each batch."""
    return deliveries.delivery_lateness(Archive(spark, folder).finwire)


def split_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Detect symbols whose existing closes would be rescaled by the pending price files."""
    archive = Archive(spark, folder)
    return deliveries.split_adjustments(
        archive.daily_market,
        bronze.parse_price_bars(keep_first_uploads(archive.price_lines)),
    )
