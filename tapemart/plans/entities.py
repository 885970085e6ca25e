"""Resolve the company that a security or filing references, by ID or name, as of its posting time.

IDs and names are both encoded in one string join key, ``COMPANY_REF``, so a single join handles both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, explode, expr, isnotnull, lit, trim

from tapemart.functions.parsing import to_integer
from tapemart.functions.validity import END, VALID_FROM
from tapemart.operators.intervals import join_as_of

COMPANY_REF = "citation"


def citation() -> Column:
    """Return the join key by which a bronze security or filing references its company."""
    return expr("coalesce(concat('id:', cik), concat('name:', company_name))")


def explode_company_refs(companies: DataFrame) -> DataFrame:
    """Explode each company row into one row per join key: its name and, if numeric, its ID."""
    id_key = concat(lit("id:"), to_integer(trim("company_id")))
    join_keys = explode(array(id_key, expr("concat('name:', name)")))
    return companies.withColumn(COMPANY_REF, join_keys).filter(isnotnull(COMPANY_REF))


def resolve_entity(
    records: DataFrame, companies: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Replace each record's company reference with ``company_name``, ``company_id`` and ``columns`` as of its ``pts``.

    A former name does not match, and a name shared by two companies produces a row for each. An
    unmatched record is kept as one row with nulls, or dropped if ``how`` is "inner".
    """
    versions = explode_company_refs(companies).selectExpr(
        COMPANY_REF, "name AS company_name", "company_id", *columns, VALID_FROM, END
    )
    keyed_records = records.withColumn(COMPANY_REF, citation()).drop(
        "cik", "company_name"
    )
    return join_as_of(keyed_records, versions, [COMPANY_REF], "pts", how).drop(
        COMPANY_REF
    )
