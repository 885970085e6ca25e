"""Point-in-time analyses of securities joined to their issuers.

The published dimension links each security version to the issuer version in effect at its start. The
analyses here also reflect later changes to the issuer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, trunc

from tapemart.functions.keys import version_surrogate_key
from tapemart.functions.validity import CURRENT, END, VALID_FROM
from tapemart.operators.aggregates import ROW_COUNT, average_by
from tapemart.operators.history import expand_to_daily_snapshots
from tapemart.operators.intervals import join_overlapping
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.plans.prices import DAY, HIGH, LOW, SYMBOL, with_security_version
from tapemart.plans.reports import MEANS, with_ranks


def _split_by_issuer_version(
    securities: DataFrame, companies: DataFrame, *issuer_columns: str
) -> DataFrame:
    """Split security versions at each issuer version boundary and add the given issuer columns."""
    issuers = companies.select(
        "company_id",
        *issuer_columns,
        col(CURRENT).alias("issuer_is_current"),
        VALID_FROM,
        END,
    )
    return join_overlapping(securities, issuers, ["company_id"])


def dim_security_split(securities: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Build a security dimension with a new version for every change to the security or its issuer."""
    return _split_by_issuer_version(
        securities, dim_company, "sk_company_id", "sp_rating"
    ).select(
        version_surrogate_key("symbol").alias("sk_security_id"),
        "symbol",
        "exchange_id",
        "dividend",
        "sk_company_id",
        "sp_rating",
        VALID_FROM,
        END,
        expr(f"{CURRENT} AND issuer_is_current AS {CURRENT}"),
    )


def rep_sp_rating_on_trade_date(
    market: DataFrame, securities: DataFrame, companies: DataFrame
) -> DataFrame:
    """Build the rating report using the rating in effect on each trade date, counting every bar once."""
    versions = _split_by_issuer_version(securities, companies, "sp_rating")
    rated_bars = with_security_version(
        market, versions, "sp_rating", "shares_outstanding"
    )
    return with_ranks(
        average_by(rated_bars, ["sp_rating"], MEANS).withColumnRenamed(
            ROW_COUNT, "bars"
        )
    )


def industry_market_value(
    bars: DataFrame, securities: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute each industry's market value and share of the monthly total, using each symbol's last close of the month."""
    priced_bars = bars.filter("dm_close > 0").withColumn(
        "month_start", trunc(DAY, "month")
    )
    month_ends = priced_bars.groupBy(SYMBOL, "month_start").agg(
        F.max(DAY).alias(DAY), max_by("dm_close", DAY).alias("dm_close")
    )
    versions = _split_by_issuer_version(securities, companies, "industry")
    return (
        with_security_version(
            month_ends, versions, "company_id", "industry", "shares_outstanding"
        )
        .groupBy("month_start", "industry")
        .agg(
            expr("count(*) AS securities"),
            expr("count(DISTINCT company_id) AS companies"),
            expr("sum(dm_close * shares_outstanding) AS market_value"),
        )
        .withColumn(
            "share",
            expr(
                "try_divide(market_value, sum(market_value) OVER (PARTITION BY month_start))"
            ),
        )
    )


def security_master_snapshots(
    daily_market: DataFrame,
    securities: DataFrame,
    companies: DataFrame,
    financials: DataFrame,
) -> DataFrame:
    """Snapshot every security with its issuer and latest filing at the start of each quarter that has prices.

    All three history tables are snapshotted on those dates first, so only equi-joins remain. Securities
    are joined last and only once, so that adaptive query execution can split a skewed issuer's partition.
    """
    snapshot_dates = daily_market.select(trunc(DAY, "quarter").alias("snapshot_date"))

    def build_snapshots(history: DataFrame, *columns: str) -> DataFrame:
        return expand_to_daily_snapshots(
            history.selectExpr(*columns, VALID_FROM, END), snapshot_dates
        ).drop(VALID_FROM, END)

    security_cols = (
        "symbol",
        "status",
        "exchange_id",
        "shares_outstanding",
        "company_id",
    )
    join_keys = ["company_id", "snapshot_date"]
    issuers = build_snapshots(
        companies, "company_id", "name AS company_name", "industry", "sp_rating"
    )
    issuers = issuers.join(
        build_snapshots(financials, "company_id", "eps"), join_keys, "left"
    )
    snapshots = build_snapshots(securities, *security_cols).join(
        prepare_for_skew_join(issuers), join_keys, "left"
    )
    return snapshots.select(
        "snapshot_date", *security_cols, "company_name", "industry", "sp_rating", "eps"
    )


def _latest_quotes(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest positive close, with the low and high of the twelve months ending on that date."""
    last_date = f"max(if(dm_close > 0, {DAY}, NULL)) OVER (PARTITION BY {SYMBOL})"
    return (
        bars.withColumn("last_date", expr(last_date))
        .filter(f"{DAY} BETWEEN add_months(last_date, -12) AND last_date")
        .groupBy(col(SYMBOL).alias("symbol"), "last_date")
        .agg(
            max_by("dm_close", DAY).alias("last_close"),
            F.min("dm_low").alias(LOW),
            F.max("dm_high").alias(HIGH),
        )
    )


def current_security_screen(
    securities: DataFrame,
    dim_company: DataFrame,
    financials: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """Return each active security with its issuer, latest filing, latest close and position in its 52-week range."""
    active_securities = securities.filter(f"{CURRENT} AND status = 'Active'").select(
        "symbol", "exchange_id", "company_id"
    )
    issuers = dim_company.filter(CURRENT).selectExpr(
        "company_id", "name AS company_name", "sp_rating", "is_lowgrade"
    )
    earnings = financials.filter(CURRENT).select("company_id", "eps")
    detail_cols = (
        "company_name",
        "sp_rating",
        "is_lowgrade",
        "eps",
        "last_date",
        "last_close",
        LOW,
        HIGH,
    )
    return (
        active_securities.join(
            prepare_for_skew_join(issuers.join(earnings, "company_id", "left")),
            "company_id",
            "left",
        )
        .join(_latest_quotes(bars), "symbol", "left")
        .select(*active_securities.columns, *detail_cols)
        .withColumn(
            "range_position",
            expr(f"if({HIGH} > {LOW}, (last_close - {LOW}) / ({HIGH} - {LOW}), NULL)"),
        )
    )
