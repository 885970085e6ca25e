"""Incremental updates to the entire gold layer, one batch at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from tapemart import schemas
from tapemart.functions.validity import CURRENT, END, VALID_FROM
from tapemart.incremental.histories import find_affected_symbols
from tapemart.incremental.prices import DeduplicatedBarTable, get_earliest_dates
from tapemart.operators.aggregates import ROW_COUNT, average_by
from tapemart.operators.changes import diff_row_counts
from tapemart.operators.history import merge_scd2_history
from tapemart.operators.joins import semi_join
from tapemart.plans import bronze, gold, reports, silver
from tapemart.plans.entities import resolve_entity
from tapemart.plans.prices import DAY, HIGH, LOW
from tapemart.session import materialize, run_concurrently
from tapemart.sources.archive import with_batch_no
from tapemart.sources.tables import INITIAL_STEP, AppendTable, KeyedTable

_FILING_REFERENCES_SCHEMA = "pts timestamp_ntz, cik bigint, company_name string"
_FILING_COUNTS_SCHEMA = "company_id string, sk_company_id string, filing_count bigint"
_FACT_TOTALS_SCHEMA = f"""
    symbol string, month date, sk_security_id string, sk_company_id string, {ROW_COUNT} bigint,
    {HIGH} double, {LOW} double
"""

# Security version columns that fact rows depend on.
_FACT_INPUT_COLUMNS = (
    "symbol",
    "sk_security_id",
    "sk_company_id",
    "dividend",
    "filing_count",
    VALID_FROM,
    END,
)


def _find_change_start_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symbol of each changed security version and the first date on which it can affect fact rows.

    If only a version's end timestamp changed, its rows stay valid up to the earlier of the old and new ends.
    """
    grouped_changes = diff_row_counts(before, after, _FACT_INPUT_COLUMNS).groupBy(
        *[column for column in _FACT_INPUT_COLUMNS if column != END]
    )
    start_date = expr(
        f"date(if(sum(row_change) = 0, min({END}), {VALID_FROM})) AS since"
    )
    return grouped_changes.agg(start_date).select("symbol", "since")


class StarSchema:
    """Both dimensions, the fact table and both reports, plus the source records needed to update them.

    Each batch rewrites the versions of the companies it contains, then those of the securities that
    are in the batch or reference those companies. It then rewrites each symbol's fact rows from the
    first month in which its versions, filing counts or bars changed, along with their averages per
    version and month. The reports are computed from these aggregates alone, one snapshot per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status_type: DataFrame,
        industry: DataFrame,
    ) -> None:
        self._spark = spark
        self._lookups = (status_type, industry)
        self.bars = DeduplicatedBarTable(spark, root)
        self.security_records = AppendTable(
            spark, f"{root}/security_records", schemas.SECURITY_RECORDS
        )
        self.filing_citations = AppendTable(
            spark, f"{root}/filing_citations", _FILING_REFERENCES_SCHEMA
        )
        self.filing_counts = KeyedTable(
            spark, f"{root}/filing_counts", _FILING_COUNTS_SCHEMA, ["company_id"]
        )
        self.dim_company = KeyedTable(
            spark, f"{root}/dim_company", schemas.DIM_COMPANY, ["company_id"]
        )
        self.dim_security = KeyedTable(
            spark, f"{root}/dim_security", schemas.DIM_SECURITY, ["symbol"]
        )
        self.fact = KeyedTable(
            spark,
            f"{root}/fact_market_history",
            f"symbol string, {schemas.MARKET_FACT}",
            ["symbol"],
            "sk_date_id",
        )
        self.fact_totals = KeyedTable(
            spark, f"{root}/fact_totals", _FACT_TOTALS_SCHEMA, ["symbol"], "month"
        )
        self.reports = {
            name: AppendTable(
                spark,
                f"{root}/{name}",
                f"batch_no bigint, {group_col} string, {schemas.REPORT_MEASURES}",
            )
            for name, group_col in reports.REPORT_GROUPS.items()
        }

    def start(self, daily_market: DataFrame) -> None:
        """Run the initial load of the bars that predate the first batch."""
        self.bars.add(INITIAL_STEP, daily_market)

    def has(self, batch_no: int) -> bool:
        """Return whether a batch has been fully processed, including the reports."""
        return all(report.has(batch_no) for report in self.reports.values())

    def merge(self, batch_no: int, lines: DataFrame, bars: DataFrame) -> None:
        """Merge one batch of FINWIRE lines and price bars into the dimensions, fact table and reports."""
        if self.has(batch_no):
            return
        self.dim_company.require_no_later_step(batch_no)
        finwire_records = bronze.finwire_shared(lines)
        run_concurrently(
            self._spark,
            partial(
                self._merge_companies, batch_no, bronze.bronze_company(finwire_records)
            ),
            partial(
                self.security_records.append,
                batch_no,
                bronze.bronze_security(finwire_records),
            ),
            partial(
                self.filing_citations.append,
                batch_no,
                bronze.bronze_financial(finwire_records),
            ),
            partial(self.bars.add, batch_no, bars),
        )
        run_concurrently(
            self._spark,
            partial(self._merge_securities, batch_no),
            partial(self._recount_filings, batch_no),
        )
        self._merge_fact(batch_no)
        self._refresh_reports(batch_no)

    def _merge_companies(self, batch_no: int, company_records: DataFrame) -> None:
        records = silver.decode_companies(company_records, *self._lookups)
        versions = merge_scd2_history(
            self.dim_company.read(), records, self.dim_company.keys
        )
        self.dim_company.replace(batch_no, records, gold.dim_company(versions))

    def _merge_securities(self, batch_no: int) -> None:
        records = self.security_records.read()
        companies = self.dim_company.read()
        symbols = find_affected_symbols(
            records,
            self.security_records.read_step(batch_no),
            self.dim_company.read_step(batch_no),
        )
        symbols = materialize(symbols, "symbols")
        versions = silver.securities(
            records.join(symbols, "symbol", "left_semi"), companies, "sk_company_id"
        )
        self.dim_security.replace(
            batch_no, symbols, gold.dim_security(versions, companies)
        )

    def _recount_filings(self, batch_no: int) -> None:
        """Recount all filings for changed companies and increment the counts for the rest.

        Filings are matched to each company independently, so the two groups can be processed separately.
        """

        def count_filings(filing_refs: DataFrame, companies: DataFrame) -> DataFrame:
            return gold.filing_counts(
                resolve_entity(filing_refs, companies, "sk_company_id", how="inner"),
                companies,
            )

        changed_companies = self.dim_company.read_step(batch_no)
        changed_ids = changed_companies.filter(CURRENT).select("company_id")
        new_counts = materialize(
            count_filings(
                self.filing_citations.read_step(batch_no), self.dim_company.read()
            ),
            "new_counts",
        )
        recomputed_counts = count_filings(
            self.filing_citations.read(through=batch_no - 1), changed_companies
        )
        unchanged_counts = self.filing_counts.read().join(
            changed_ids, "company_id", "left_anti"
        )
        totals = (
            new_counts.union(recomputed_counts)
            .union(semi_join(unchanged_counts, new_counts, ["company_id"]))
            .groupBy("company_id", "sk_company_id")
            .agg(F.sum("filing_count").alias("filing_count"))
        )
        self.filing_counts.replace(
            batch_no, changed_ids.union(new_counts.select("company_id")), totals
        )

    def _versions(self, as_of_batch: int) -> DataFrame:
        return gold.with_filing_counts(
            self.dim_security.read(as_of_batch), self.filing_counts.read(as_of_batch)
        )

    def _merge_fact(self, batch_no: int) -> None:
        versions = materialize(
            self._versions(batch_no).selectExpr(*_FACT_INPUT_COLUMNS),
            "security_versions",
        )
        version_change_dates = _find_change_start_dates(
            self._versions(batch_no - 1), versions
        )
        start_dates = get_earliest_dates(
            self.bars.delivered.read_step(batch_no).union(version_change_dates)
        )
        start_dates = materialize(
            start_dates.withColumn(DAY, trunc(DAY, "month")), "stale_months"
        )
        facts = gold.repeat_facts_per_filing(
            self.bars.revised_52_week_rows(start_dates), versions
        )
        self.fact.replace(batch_no, start_dates.toDF("symbol", "sk_date_id"), facts)

        facts_with_month = self.fact.read_step(batch_no).withColumn(
            "month", trunc("sk_date_id", "month")
        )
        monthly_averages = average_by(
            facts_with_month,
            ["symbol", "month", "sk_security_id", "sk_company_id"],
            {HIGH: HIGH, LOW: LOW},
        )
        self.fact_totals.replace(
            batch_no, start_dates.toDF("symbol", "month"), monthly_averages
        )

    def _refresh_reports(self, batch_no: int) -> None:
        dimensions = (self.dim_company.read(), self.dim_security.read())
        totals = materialize(
            reports.report_totals(self.fact_totals.read(), *dimensions, ROW_COUNT),
            "report_totals",
        )

        def write_report(name: str) -> None:
            report = reports.ranked_report(totals, reports.REPORT_GROUPS[name])
            self.reports[name].append(batch_no, with_batch_no(report, batch_no))

        run_concurrently(
            self._spark, *[partial(write_report, name) for name in self.reports]
        )
