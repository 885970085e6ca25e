"""Wire all table models together over an archive, for queries that do not need a persisted warehouse."""

from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemart.functions.validity import VALID_FROM
from tapemart.operators.skew import repartition_by_row_count
from tapemart.plans import bronze, gold, prices, silver
from tapemart.plans.entities import resolve_entity
from tapemart.session import materialize, run_concurrently
from tapemart.sources.archive import Archive


class Marts:
    """Bronze, silver and gold tables, each built lazily on first access.

    Spark re-plans a DataFrame every time it is referenced. To avoid recomputation, the company history and
    the typed records versioned against it are materialized once to the shared folder, as in a warehouse.
    Queries that also reference ``securities`` or ``dim_security`` several times should list them in
    ``reuse``. Price tables are by far the largest and are never materialized.

    Queries that join to companies only by surrogate key should list the ``company_attributes`` they read,
    so the remaining columns are pruned before the shuffle and the write; see :func:`silver.companies`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reuse: Collection[str] = (),
        company_attributes: Collection[str] = silver.COMPANY_ATTRIBUTES,
    ) -> None:
        self.archive = Archive(spark, folder)
        self._reuse = reuse
        self._company_attributes = company_attributes

    def _reusable(self, name: str, table: DataFrame) -> DataFrame:
        return materialize(table, name) if name in self._reuse else table

    @cached_property
    def shared(self) -> DataFrame:
        """FINWIRE lines with their posting timestamp and record type."""
        return bronze.finwire_shared(self.archive.finwire)

    @cached_property
    def company(self) -> DataFrame:
        """Bronze company records."""
        return bronze.bronze_company(self.shared)

    @cached_property
    def security(self) -> DataFrame:
        """Bronze security records."""
        return bronze.bronze_security(self.shared)

    @cached_property
    def financial(self) -> DataFrame:
        """Bronze filings."""
        return bronze.bronze_financial(self.shared)

    @cached_property
    def company_history(self) -> DataFrame:
        """SCD2 company history, not materialized, for queries that read it only once."""
        return silver.companies(
            self.company,
            self.archive.status_type,
            self.archive.industry,
            self._company_attributes,
        )

    @cached_property
    def companies(self) -> DataFrame:
        """Materialized SCD2 company history."""
        return materialize(self.company_history, "companies")

    @cached_property
    def _dated_companies(self) -> DataFrame:
        return self.companies.withColumn(gold.COMPANY_START, col(VALID_FROM))

    def _stored_with_companies(self, records: DataFrame) -> DataFrame:
        return run_concurrently(
            self.archive.spark,
            lambda: materialize(records, "records"),
            lambda: self.companies,
        )[0]

    @cached_property
    def _stored_security(self) -> DataFrame:
        return self._stored_with_companies(self.security)

    @cached_property
    def securities(self) -> DataFrame:
        """SCD2 security history."""
        return self._reusable(
            "securities", silver.securities(self._stored_security, self.companies)
        )

    @cached_property
    def issued_securities(self) -> DataFrame:
        """Security versions with a resolved issuer, i.e. the dimension rows without surrogate keys."""
        return self.securities.filter("company_id IS NOT NULL")

    @cached_property
    def filings(self) -> DataFrame:
        """Filings of known companies, with the company version's surrogate key but no validity interval."""
        return silver.filings(self.financial, self.dim_company, "sk_company_id")

    @cached_property
    def financials(self) -> DataFrame:
        """SCD2 history of all filings."""
        return silver.financials(
            self._stored_with_companies(self.financial), self.companies
        )

    @cached_property
    def bars(self) -> DataFrame:
        """Price bars deduplicated by symbol and day."""
        return prices.daily_bars(self.archive.daily_market, by="symbol")

    @cached_property
    def market(self) -> DataFrame:
        """Daily bars with the rolling low and high over the last 365 bars."""
        return prices.market_52_week(self.archive.daily_market)

    @cached_property
    def market_by_symbol(self) -> DataFrame:
        """``market`` repartitioned by symbol into bounded partitions, so a join on symbol reuses the shuffle."""
        return repartition_by_row_count(
            self.market, self.archive.daily_market.count(), prices.SYMBOL
        )

    @cached_property
    def calendar_market(self) -> DataFrame:
        """Daily bars with the rolling low and high over the last twelve months."""
        return prices.market_52_week(self.archive.daily_market, frame="calendar")

    @cached_property
    def dim_company(self) -> DataFrame:
        """The company dimension."""
        return gold.dim_company(self.companies)

    @cached_property
    def dim_security(self) -> DataFrame:
        """The security dimension."""
        resolved = silver.securities(
            self._stored_security, self._dated_companies, gold.COMPANY_START
        )
        return self._reusable(
            "dim_security",
            gold.dim_security(gold.with_company_key(resolved), self.dim_company),
        )

    @cached_property
    def filing_counts(self) -> DataFrame:
        """Filing count per company version."""
        materialize_refs = partial(
            materialize,
            self.financial.select("pts", "cik", "company_name"),
            "citations",
        )
        company_refs, _ = run_concurrently(
            self.archive.spark, materialize_refs, lambda: self._stored_security
        )
        resolved = resolve_entity(
            company_refs, self._dated_companies, gold.COMPANY_START, how="inner"
        )
        return gold.filing_counts(gold.with_company_key(resolved), self.dim_company)

    @cached_property
    def security_versions(self) -> DataFrame:
        """The security dimension with the filing count of each row's company version."""
        counts = self.filing_counts
        return gold.with_filing_counts(self.dim_security, counts)

    @cached_property
    def daily_fact(self) -> DataFrame:
        """The market fact table without the per-filing row duplication."""
        return gold.build_daily_fact_from_bars(self.bars, self.security_versions)
