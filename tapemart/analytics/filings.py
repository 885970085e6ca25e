"""Quarterly filing analytics: trailing earnings, restatements and derived metrics.

Throughout this module, ``filings`` contains only filings that resolved to a known company.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tapemart.functions.times import ceil_to_date
from tapemart.functions.validity import END, VALID_FROM, version_end
from tapemart.operators.aggregates import keep_max_per_key
from tapemart.operators.history import start_hour
from tapemart.operators.intervals import join_as_of_day
from tapemart.operators.neighbours import WindowOrdering, with_trailing_sum
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.plans.gold import with_company_version
from tapemart.plans.prices import DAY, with_security_version
from tapemart.plans.silver import FILING_METRICS, FILING_PERIOD
from tapemart.session import materialize

QUARTER_KEY = ("company_id", *FILING_PERIOD)
TRAILING_FILINGS = 4
EPS_DECIMALS = 6

_FILING_ORDER = ("quarter_start_date", VALID_FROM, "eps")


def _with_trailing_eps(filings: DataFrame, *passthrough_cols: str) -> DataFrame:
    projected = materialize(
        filings.select(*passthrough_cols, "company_id", *_FILING_ORDER), "filings"
    )
    ordering = WindowOrdering(
        ["company_id"],
        _FILING_ORDER,
        [col("quarter_start_date"), start_hour()],
        ties=_FILING_ORDER,
    )
    summed = with_trailing_sum(projected, ordering, "eps", TRAILING_FILINGS, "total")
    return summed.withColumn("sum_basic_eps", F.round("total", EPS_DECIMALS)).drop(
        "total"
    )


def trailing_eps(filings: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Return each filing with the sum of earnings per share (EPS) over the company's previous four filings.

    The window counts filings, not quarters: a restatement counts as a row and a missing quarter does not.
    """
    return _with_trailing_eps(
        with_company_version(filings, dim_company), "sk_company_id"
    ).drop("ends_ties")


def price_earnings_daily(
    market: DataFrame, securities: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute the P/E ratio of each daily fact row from the trailing EPS of the issuer's latest quarter as of that day."""
    posted_filings = (
        _with_trailing_eps(filings)
        .filter("ends_ties")
        .withColumn("known_on", ceil_to_date(VALID_FROM))
    )
    latest_per_day = keep_max_per_key(
        posted_filings, ["company_id", "known_on"], [*_FILING_ORDER, "sum_basic_eps"]
    )
    company_window = "OVER (PARTITION BY company_id ORDER BY known_on)"
    eps_history = (
        latest_per_day.selectExpr(
            "*", f"max(quarter_start_date) {company_window} AS latest_quarter"
        )
        .filter("quarter_start_date = latest_quarter")
        .selectExpr("*", f"lead({VALID_FROM}) {company_window} AS replaced_at")
        .select(
            "company_id",
            "sum_basic_eps",
            VALID_FROM,
            version_end("replaced_at").alias(END),
        )
    )
    bars = with_security_version(market, securities, "company_id")
    return join_as_of_day(
        bars, prepare_for_skew_join(eps_history), ["company_id"], DAY, "left"
    ).selectExpr(
        "dm_s_symb AS symbol",
        "dm_date AS sk_date_id",
        "company_id",
        "dm_close AS closeprice",
        "sum_basic_eps",
        "try_divide(dm_close, sum_basic_eps) AS pe_ratio",
    )


def summarize_quarters(filings: DataFrame) -> DataFrame:
    """Return the ``first`` and ``latest`` filing by posting time and the filing count, per company and quarter."""
    filing = struct(VALID_FROM, *FILING_METRICS)
    partial_summaries = filings.select(
        *QUARTER_KEY,
        filing.alias("first"),
        filing.alias("latest"),
        expr("1L AS filing_count"),
    )
    return merge_quarter_summaries(partial_summaries)


def merge_quarter_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries per company and quarter. The merge is associative and commutative."""
    return summaries.groupBy(*QUARTER_KEY).agg(
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.sum("filing_count").alias("filing_count"),
    )


def quarterly_filings(summaries: DataFrame) -> DataFrame:
    """Return the latest filing per company and quarter, with the original filing's posting time and EPS."""
    return summaries.selectExpr(
        *QUARTER_KEY,
        *[f"latest.{column}" for column in (*FILING_METRICS, VALID_FROM)],
        "filing_count",
        f"first.{VALID_FROM} AS first_posted",
        "first.eps AS first_eps",
    )


def aggregate_over_quarters(agg_expr: str, start_lag: int, end_lag: int) -> Column:
    """Apply a SQL aggregate per company over a window from ``start_lag`` to ``end_lag`` quarters ago."""
    frame = f"RANGE BETWEEN {start_lag} PRECEDING AND {end_lag} PRECEDING"
    return expr(
        f"{agg_expr} OVER (PARTITION BY company_id ORDER BY quarter_no {frame})"
    )


def with_quarter_index(quarterly: DataFrame) -> DataFrame:
    """Filter to quarters 1 to 4 and add the sequential ``quarter_no`` that :func:`aggregate_over_quarters` requires."""
    return quarterly.filter("quarter BETWEEN 1 AND 4").withColumn(
        "quarter_no", expr("year * 4 + quarter")
    )


def revenue_growth(quarterly: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth and, if all four quarters were filed, trailing four-quarter revenue."""
    windowed = with_quarter_index(quarterly).select(
        *QUARTER_KEY,
        "revenue",
        aggregate_over_quarters("max(revenue)", 4, 4).alias("prior_year_revenue"),
        aggregate_over_quarters("sum(revenue)", 3, 0).alias("total"),
        aggregate_over_quarters("count(*)", 3, 0).alias("filed"),
    )
    return windowed.selectExpr(
        *QUARTER_KEY,
        "revenue",
        "prior_year_revenue",
        "if(prior_year_revenue > 0, (revenue - prior_year_revenue) / prior_year_revenue, NULL) AS growth",
        "if(filed = 4, total, NULL) AS trailing_revenue",
    )
