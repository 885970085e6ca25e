"""Silver layer: build SCD2 histories of companies, securities and filings from typed records."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapemart.functions.market import SECURITY_STATUSES, decode_codes
from tapemart.functions.validity import VALID_FROM
from tapemart.operators.history import build_scd2_history
from tapemart.operators.joins import decode_with_lookup
from tapemart.plans.entities import resolve_entity

COMPANY_ATTRIBUTES = (
    "status",
    "name",
    "industry",
    "ceo",
    "address_line1",
    "address_line2",
    "postal_code",
    "city",
    "state_province",
    "country",
    "description",
    "founding_date",
    "sp_rating",
)
FILING_PERIOD = ("year", "quarter")
FILING_METRICS = (
    "quarter_start_date",
    "posting_date",
    "revenue",
    "earnings",
    "eps",
    "diluted_eps",
    "margin",
    "inventory",
    "assets",
    "liabilities",
    "sh_out",
    "diluted_sh_out",
)


def decode_companies(
    company: DataFrame, status_type: DataFrame, industry: DataFrame
) -> DataFrame:
    """Decode status and industry codes using the lookup tables, dropping records with an unknown code."""
    decoded = decode_with_lookup(company, "status", status_type, "st_id", "st_name")
    decoded = decode_with_lookup(decoded, "industry_id", industry, "in_id", "in_name")
    renames = {
        "cik": "company_id",
        "company_name": "name",
        "industry_id": "industry",
        "ceo_name": "ceo",
        "pts": VALID_FROM,
    }
    return decoded.withColumnsRenamed(renames).selectExpr(
        "company_id", *COMPANY_ATTRIBUTES, VALID_FROM
    )


def companies(
    company: DataFrame,
    status_type: DataFrame,
    industry: DataFrame,
    attributes: Collection[str] = COMPANY_ATTRIBUTES,
) -> DataFrame:
    """Build the SCD2 history of each company, with its status, name and the given ``attributes``.

    Codes are decoded before versioning, so when a record is dropped the previous version remains valid.

    Omitted attributes are pruned before the shuffle. Every record still produces a version, and the effective
    status and name are unaffected, because timestamp ties are broken by those columns first. Any remaining ties
    are broken by the other attributes, so callers that need to know which tied record is valid must keep them all.
    """
    unused_columns = [
        name
        for name in COMPANY_ATTRIBUTES
        if name not in ("status", "name", *attributes)
    ]
    records = decode_companies(company, status_type, industry).drop(*unused_columns)
    return build_scd2_history(
        records, ["company_id"], census=company.selectExpr("cik AS company_id")
    )


def securities(
    security: DataFrame, companies: DataFrame, *issuer_columns: str
) -> DataFrame:
    """Build the SCD2 history of each symbol, with the issuer of each version, or nulls if it is unresolved.

    ``issuer_columns`` are additional columns to select from the matched company version.
    """
    resolved = resolve_entity(security, companies, *issuer_columns)
    records = resolved.withColumn(
        "status", decode_codes(col("status"), SECURITY_STATUSES)
    ).selectExpr(
        "symbol",
        "issue_type",
        "status",
        "name",
        "ex_id AS exchange_id",
        "sh_out AS shares_outstanding",
        "first_trade_date",
        "first_exchange_date",
        "dividend",
        "company_name",
        "company_id",
        *issuer_columns,
        f"pts AS {VALID_FROM}",
    )
    return build_scd2_history(records, ["symbol"], census=security)


def filings(
    financial: DataFrame, companies: DataFrame, *filer_columns: str, how: str = "inner"
) -> DataFrame:
    """Join filings to their company without versioning them. A left join keeps unmatched filings.

    ``filer_columns`` are additional columns to select from the matched company version.
    """
    return resolve_entity(financial, companies, *filer_columns, how=how).selectExpr(
        *FILING_PERIOD,
        *FILING_METRICS,
        "company_name",
        "company_id",
        *filer_columns,
        f"pts AS {VALID_FROM}",
    )


def financials(financial: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the SCD2 history of each company's filings. Unmatched filings share one history under a null key."""
    return build_scd2_history(filings(financial, companies, how="left"), ["company_id"])
