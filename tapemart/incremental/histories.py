"""Incremental updates to the company and security SCD2 histories and restated quarterly filings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapemart import schemas
from tapemart.analytics.filings import (
    QUARTER_KEY,
    merge_quarter_summaries,
    quarterly_filings,
    summarize_quarters,
)
from tapemart.functions.validity import VALIDITY_COLUMNS
from tapemart.operators.changes import diff_row_counts
from tapemart.operators.history import merge_scd2_history
from tapemart.operators.joins import semi_join
from tapemart.plans import bronze, silver
from tapemart.plans.entities import COMPANY_REF, citation, explode_company_refs
from tapemart.session import materialize, run_concurrently
from tapemart.sources.archive import with_batch_no
from tapemart.sources.tables import AppendTable, KeyedTable

_LOGGED_COLUMNS = ("symbol", "company_id", "company_name", *VALIDITY_COLUMNS)
_CHANGE_LOG_SCHEMA = """
    batch_no bigint, symbol string, company_id string, company_name string,
    effective_timestamp timestamp_ntz, end_timestamp timestamp_ntz, is_current boolean, row_change bigint
"""
_FILING_STRUCT = f"struct<effective_timestamp timestamp_ntz, {schemas.FILING_METRICS}>"
_QUARTER_SUMMARY_SCHEMA = f"company_id string, year bigint, quarter bigint, first {_FILING_STRUCT}, latest {_FILING_STRUCT}, filing_count bigint"


def find_affected_symbols(
    records: DataFrame, new_records: DataFrame, changed_companies: DataFrame
) -> DataFrame:
    """Return the symbols that have a new record, or any record that references a changed company.

    ``changed_companies`` holds every version of those companies, so it includes former names.
    """
    referencing_records = semi_join(
        records.withColumn(COMPANY_REF, citation()),
        explode_company_refs(changed_companies),
        [COMPANY_REF],
    )
    return (
        referencing_records.select("symbol")
        .union(new_records.select("symbol"))
        .distinct()
    )


class CompanyHistory:
    """SCD2 company history table. ``last_batch_no`` is the batch that last updated each company."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status_type: DataFrame,
        industry: DataFrame,
    ) -> None:
        self._lookups = (status_type, industry)
        schema = f"{schemas.COMPANIES}, last_batch_no bigint"
        self.table = KeyedTable(spark, f"{root}/companies", schema, ["company_id"])

    def merge(self, batch_no: int, lines: DataFrame) -> None:
        """Recompute the versions of the companies in a batch and write only their rows."""
        records = silver.decode_companies(
            bronze.bronze_company(bronze.finwire_shared(lines)), *self._lookups
        )
        versions = merge_scd2_history(self.table.read(), records, self.table.keys)
        self.table.replace(
            batch_no,
            records,
            versions.withColumn("last_batch_no", lit(batch_no).cast("bigint")),
        )


class SecurityHistory:
    """SCD2 security history table with a per-batch change log.

    Source records are kept with their unresolved issuer references, because a late-arriving company
    record can change which company an existing reference resolves to.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status_type: DataFrame,
        industry: DataFrame,
    ) -> None:
        self._spark = spark
        self.companies = CompanyHistory(spark, root, status_type, industry)
        self.records = AppendTable(
            spark, f"{root}/security_records", schemas.SECURITY_RECORDS
        )
        self.table = KeyedTable(
            spark, f"{root}/securities", schemas.SECURITIES, ["symbol"]
        )
        self.change_log = AppendTable(
            spark, f"{root}/security_changes", _CHANGE_LOG_SCHEMA
        )

    def merge(self, batch_no: int, lines: DataFrame) -> None:
        """Merge a batch's company and security records and log the changes to the security history."""
        if self.change_log.has(batch_no):
            return
        self.companies.table.require_no_later_step(batch_no)
        run_concurrently(
            self._spark,
            partial(self.companies.merge, batch_no, lines),
            partial(
                self.records.append,
                batch_no,
                bronze.bronze_security(bronze.finwire_shared(lines)),
            ),
        )
        company_table = self.companies.table
        records = self.records.read()
        symbols = find_affected_symbols(
            records, self.records.read_step(batch_no), company_table.read_step(batch_no)
        )
        symbols = materialize(symbols, "symbols")
        versions = silver.securities(
            records.join(symbols, "symbol", "left_semi"), company_table.read()
        )
        self.table.replace(batch_no, symbols, versions)

        previous_versions = self.table.read(through=batch_no - 1).join(
            symbols, "symbol", "left_semi"
        )
        changes = diff_row_counts(
            previous_versions, self.table.read_step(batch_no), _LOGGED_COLUMNS
        )
        self.change_log.append(batch_no, with_batch_no(changes, batch_no))


class QuarterlyFilings:
    """Table with one filing per company and quarter."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            spark, f"{root}/quarterly_filings", _QUARTER_SUMMARY_SCHEMA, QUARTER_KEY
        )

    def upsert(self, batch_no: int, filings: DataFrame) -> None:
        """Upsert resolved filings by quarter. A late-arriving older filing is counted but does not replace the latest."""
        if self.table.has(batch_no):
            return
        new_summaries = materialize(summarize_quarters(filings), "new_quarters")
        existing_summaries = self.table.read().join(
            new_summaries, self.table.keys, "left_semi"
        )
        self.table.upsert(
            batch_no,
            merge_quarter_summaries(new_summaries.unionByName(existing_summaries)),
        )

    def read(self) -> DataFrame:
        """Return the latest restatement for each company and quarter."""
        return quarterly_filings(self.table.read())
