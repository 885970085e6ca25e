"""Queries that replay an archive's batches through an incremental job and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tapemart.incremental.histories import (
    CompanyHistory,
    QuarterlyFilings,
    SecurityHistory,
)
from tapemart.incremental.monthly_fact import MonthlyFact
from tapemart.incremental.prices import BarTable, FiftyTwoWeekTable
from tapemart.incremental.star_schema import StarSchema
from tapemart.operators.history import with_end_as_text
from tapemart.plans import bronze, silver
from tapemart.plans.marts import Marts
from tapemart.session import materialize, make_scratch_path
from tapemart.sources.archive import (
    Archive,
    filter_batch,
    list_batch_numbers,
    keep_first_uploads,
)

# Batch number used when all price files are applied as a single batch.
_SINGLE_BATCH_NO = 1


def _load_delivered_bars(archive: Archive) -> DataFrame:
    """Parse bars from the first upload of each price file."""
    return bronze.parse_price_bars(keep_first_uploads(archive.price_lines))


def merge_company_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each batch into the company history and return the final table."""
    archive = Archive(spark, archive_dir)
    history = CompanyHistory(
        spark,
        make_scratch_path(spark, "company_history"),
        archive.status_type,
        archive.industry,
    )
    for batch_no in list_batch_numbers(archive.finwire):
        history.merge(batch_no, filter_batch(archive.finwire, batch_no))
    return with_end_as_text(history.table.read())


def merge_security_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each batch into the security history and return the change log."""
    archive = Archive(spark, archive_dir)
    history = SecurityHistory(
        spark,
        make_scratch_path(spark, "security_history"),
        archive.status_type,
        archive.industry,
    )
    for batch_no in list_batch_numbers(archive.finwire):
        history.merge(batch_no, filter_batch(archive.finwire, batch_no))
    return with_end_as_text(history.change_log.read())


def quarterly_filings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert each batch's filings, resolved against all companies, and return one row per company and quarter."""
    marts = Marts(spark, archive_dir)
    filings_table = QuarterlyFilings(spark, make_scratch_path(spark, "quarters"))
    for batch_no in list_batch_numbers(marts.archive.finwire):
        records = bronze.bronze_financial(
            bronze.finwire_shared(filter_batch(marts.archive.finwire, batch_no))
        )
        filings_table.upsert(batch_no, silver.filings(records, marts.companies))
    return filings_table.read()


def upsert_price_bars(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert each batch of price files into the bar table and return the final table."""
    archive = Archive(spark, archive_dir)
    bar_table = BarTable(spark, make_scratch_path(spark, "bars"))
    bar_table.start(archive.daily_market)
    for batch_no in list_batch_numbers(archive.price_lines):
        bar_table.load(
            batch_no, filter_batch(keep_first_uploads(archive.price_lines), batch_no)
        )
    return bar_table.table.read()


def update_52_week_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply the price files to the 52-week table and return the changed rows."""
    archive = Archive(spark, archive_dir)
    market_table = FiftyTwoWeekTable(spark, make_scratch_path(spark, "market"))
    market_table.start(archive.daily_market)
    market_table.update(_SINGLE_BATCH_NO, _load_delivered_bars(archive))
    return market_table.change_log.read()


def refresh_fact_months(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply the price files to the fact table and report which month partitions were overwritten."""
    marts = Marts(spark, archive_dir)
    versions = materialize(marts.security_versions, "security_versions")
    fact_table = MonthlyFact(spark, make_scratch_path(spark, "fact"), versions)
    fact_table.start(marts.archive.daily_market)
    fact_table.refresh(_SINGLE_BATCH_NO, _load_delivered_bars(marts.archive))
    return fact_table.refresh_report(_SINGLE_BATCH_NO)


def merge_star_schema(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each batch into the star schema and return the rating report as of each batch."""
    archive = Archive(spark, archive_dir)
    star_schema = StarSchema(
        spark,
        make_scratch_path(spark, "star_schema"),
        archive.status_type,
        archive.industry,
    )
    star_schema.start(archive.daily_market)
    new_bars = materialize(_load_delivered_bars(archive), "delivered_bars")
    for batch_no in list_batch_numbers(archive.finwire, archive.price_lines):
        star_schema.merge(
            batch_no,
            filter_batch(archive.finwire, batch_no),
            filter_batch(new_bars, batch_no),
        )
    return star_schema.reports["rep_sp_rating"].read()
