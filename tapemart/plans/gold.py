"""Gold layer: the company and security dimensions and the market fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tapemart.functions.keys import version_surrogate_key
from tapemart.functions.market import dividend_yield, is_low_grade
from tapemart.functions.validity import END, VALID_FROM, VALIDITY_COLUMNS
from tapemart.operators.intervals import join_as_of
from tapemart.operators.joins import COPIES_PER_CHUNK, repeat_rows
from tapemart.plans.prices import with_52_week_extremes, with_security_version
from tapemart.plans.silver import COMPANY_ATTRIBUTES

# Number of times each daily fact row appears in the published fact table.
FACT_REPEAT_COUNT_EXPR = "greatest(filing_count, 1)"

# Start time of the company version to which a security or filing was resolved.
COMPANY_START = "company_start"

_SECURITY_FACT_COLUMNS = ("sk_security_id", "sk_company_id", "dividend")


def dim_company(companies: DataFrame) -> DataFrame:
    """Return every company version with its surrogate key and, if the history has ratings, its low-grade flag."""
    attributes = [name for name in COMPANY_ATTRIBUTES if name in companies.columns]
    flags = (
        [is_low_grade(col("sp_rating")).alias("is_lowgrade")]
        if "sp_rating" in attributes
        else []
    )
    surrogate_key = version_surrogate_key("company_id").alias("sk_company_id")
    return companies.select(
        surrogate_key, "company_id", *attributes, *flags, *VALIDITY_COLUMNS
    )


def with_company_key(resolved_df: DataFrame) -> DataFrame:
    """Replace ``COMPANY_START`` with the surrogate key of that company version.

    Hashes do not compress, so it is cheaper to shuffle the start time and compute the key afterwards.
    """
    return resolved_df.withColumn(
        "sk_company_id", version_surrogate_key("company_id", COMPANY_START)
    ).drop(COMPANY_START)


def with_company_version(
    df: DataFrame, dim_company: DataFrame, column: str = "sk_company_id"
) -> DataFrame:
    """Add ``column`` from the company version valid at each row's start time, dropping unmatched rows.

    The join is skipped if the column was already added during entity resolution.
    """
    if column in df.columns:
        return df.filter("company_id IS NOT NULL")
    return join_as_of(
        df,
        dim_company.select("company_id", column, VALID_FROM, END),
        ["company_id"],
        VALID_FROM,
    )


def dim_security(securities: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Return every security version with a known issuer, pinned to the issuer version valid at its start time."""
    keyed_df = with_company_version(securities, dim_company).withColumn(
        "sk_security_id", version_surrogate_key("symbol")
    )
    return keyed_df.selectExpr(
        "sk_security_id",
        "symbol",
        "issue_type AS issue",
        "status",
        "name",
        "exchange_id",
        "sk_company_id",
        "shares_outstanding",
        "first_trade_date",
        "first_exchange_date",
        "dividend",
        *VALIDITY_COLUMNS,
    )


def filing_counts(financials: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Count the filings posted during each company version. Versions without filings are omitted."""
    filings_df = with_company_version(financials, dim_company)
    return filings_df.groupBy("company_id", "sk_company_id").agg(
        count("*").alias("filing_count")
    )


def with_filing_counts(dim_security: DataFrame, filing_counts: DataFrame) -> DataFrame:
    """Add to each security version the ``filing_count`` of its company version.

    The count is denormalized onto the dimension to avoid shuffling the much larger fact table by company.
    """
    joined_df = dim_security.join(
        filing_counts.select("sk_company_id", "filing_count"), "sk_company_id", "left"
    )
    return joined_df.fillna(0, ["filing_count"])


def build_market_facts(
    market: DataFrame, dim_security: DataFrame, *columns: str
) -> DataFrame:
    """Build one fact row per 52-week bar that matches a security version, including its ``symbol`` and ``columns``."""
    return _select_fact_columns(
        with_security_version(market, dim_security, *_SECURITY_FACT_COLUMNS, *columns),
        *columns,
    )


def _select_fact_columns(bars: DataFrame, *columns: str) -> DataFrame:
    return bars.withColumn(
        "yield", dividend_yield(col("dividend"), col("dm_close"))
    ).selectExpr(
        "dm_s_symb AS symbol",
        "sk_security_id",
        "sk_company_id",
        "dm_date AS sk_date_id",
        "yield",
        "fifty_two_week_high",
        "fifty_two_week_high_date AS sk_fifty_two_week_high_date",
        "fifty_two_week_low",
        "fifty_two_week_low_date AS sk_fifty_two_week_low_date",
        "dm_close AS closeprice",
        "dm_high AS dayhigh",
        "dm_low AS daylow",
        "dm_vol AS volume",
        *columns,
    )


def fact_market_daily(market: DataFrame, security_versions: DataFrame) -> DataFrame:
    """Build the daily fact: one row per symbol and day, with ``filing_count`` from :func:`with_filing_counts`."""
    return build_market_facts(market, security_versions, "filing_count")


def build_daily_fact_from_bars(
    bars: DataFrame, security_versions: DataFrame
) -> DataFrame:
    """Build the same rows as :func:`fact_market_daily` from final bars that have no 52-week extremes yet.

    After the extremes are added, Spark no longer knows that the bars are partitioned by symbol and would
    reshuffle them for a join, so the security versions are joined first. Unmatched bars are dropped only
    afterwards, because they still contribute to the extremes of other bars.
    """
    versioned_bars = with_security_version(
        bars, security_versions, *_SECURITY_FACT_COLUMNS, "filing_count", how="left"
    )
    market = with_52_week_extremes(versioned_bars).filter(
        "has_extreme_dates AND sk_security_id IS NOT NULL"
    )
    return _select_fact_columns(market, "filing_count")


def repeat_facts_per_filing(
    market: DataFrame, security_versions: DataFrame
) -> DataFrame:
    """Return each fact row, with its ``symbol``, once per filing of its company version and at least once.

    ``security_versions`` is the output of :func:`with_filing_counts`. It is also scanned for very high
    counts, so it should be materialized.
    """
    has_large_counts = not security_versions.filter(
        col("filing_count") > COPIES_PER_CHUNK
    ).isEmpty()
    return repeat_rows(
        fact_market_daily(market, security_versions),
        FACT_REPEAT_COUNT_EXPR,
        has_large_counts,
    ).drop("filing_count")


def fact_market_history(
    market: DataFrame, security_versions: DataFrame, repeat_per_filing: bool = True
) -> DataFrame:
    """Build the published fact table: bars keyed to security and company versions, with yield and extremes.

    A bar appears once per filing of its company version, which weights the reports towards
    companies that file often. With ``repeat_per_filing=False``, each bar appears once.
    """
    facts = (
        repeat_facts_per_filing(market, security_versions)
        if repeat_per_filing
        else build_market_facts(market, security_versions)
    )
    return facts.drop("symbol")
