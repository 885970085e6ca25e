"""Data quality checks on quarterly filings."""

from pyspark.sql import DataFrame

from tapemart.analytics.filings import QUARTER_KEY, summarize_quarters
from tapemart.functions.validity import VALID_FROM

_HEADLINE_METRICS = ("revenue", "earnings", "eps")


def missing_filings(filings: DataFrame) -> DataFrame:
    """Find gaps of one or more calendar quarters between each company's filings.

    Trailing earnings use a window of filings rather than quarters, so each gap extends the period they cover.
    """
    filed_quarters = filings.selectExpr(
        "company_id", "trunc(quarter_start_date, 'quarter') AS filed"
    ).distinct()
    return (
        filed_quarters.selectExpr(
            "*",
            "lag(filed) OVER (PARTITION BY company_id ORDER BY filed) AS filed_before",
        )
        .selectExpr(
            "company_id",
            "add_months(filed_before, 3) AS first_missing",
            "add_months(filed, -3) AS last_missing",
            "(year(filed) - year(filed_before)) * 4L + quarter(filed) - quarter(filed_before) - 1 AS quarters",
        )
        .filter("quarters > 0")
    )


def filing_restatements(filings: DataFrame) -> DataFrame:
    """Return one row per company, quarter and headline metric whose latest value differs from the original."""
    stack_args = ", ".join(
        f"'{metric}', first.{metric}, latest.{metric}" for metric in _HEADLINE_METRICS
    )
    unpivoted = summarize_quarters(filings).selectExpr(
        *QUARTER_KEY,
        f"first.{VALID_FROM} AS first_posted",
        f"latest.{VALID_FROM} AS restated_at",
        f"stack({len(_HEADLINE_METRICS)}, {stack_args}) AS (figure, first_value, restated_value)",
    )
    return unpivoted.filter("first_value != restated_value")
