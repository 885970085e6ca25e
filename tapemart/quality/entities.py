"""Data quality checks on companies and the records that reference them."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, struct, translate

from tapemart.functions.validity import END, VALID_FROM
from tapemart.operators.fuzzy import find_fuzzy_matches
from tapemart.operators.history import collapse_unchanged_versions
from tapemart.operators.intervals import join_as_of, join_many_as_of
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.plans.entities import COMPANY_REF, citation, explode_company_refs
from tapemart.session import materialize


def dropped_company_records(
    company: DataFrame,
    status_type: DataFrame,
    industry: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return company records dropped for an unknown code, with the start time of the version that remains valid."""
    statuses = status_type.selectExpr(
        "st_id AS status", "true AS status_known"
    ).distinct()
    industries = industry.selectExpr(
        "in_id AS industry_id", "true AS industry_known"
    ).distinct()
    reason_expr = "CASE WHEN industry_known THEN 'status' WHEN status_known THEN 'industry' ELSE 'both' END AS reason"
    dropped = (
        company.join(statuses, "status", "left")
        .join(industries, "industry_id", "left")
        .filter("status_known IS NULL OR industry_known IS NULL")
        .selectExpr("cik", "pts", "company_name", "status", "industry_id", reason_expr)
    )
    versions = companies.selectExpr(
        "company_id AS cik", f"{VALID_FROM} AS standing_since", VALID_FROM, END
    )
    return join_as_of(dropped, versions, ["cik"], "pts", "left")


def entity_resolution_audit(
    security: DataFrame, financial: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count records that match one, multiple or no companies, with unmatched records broken down by reason."""
    refs_by_type = [
        records.select(
            lit(rec_type).alias("rec_type"), citation().alias(COMPANY_REF), "cik", "pts"
        )
        for rec_type, records in (("SEC", security), ("FIN", financial))
    ]
    refs = (
        refs_by_type[0]
        .union(refs_by_type[1])
        .groupBy("rec_type", COMPANY_REF, "cik", "pts")
        .agg(count("*").alias("records"))
    )
    refs = materialize(refs, "citations")
    candidates = explode_company_refs(companies).select(COMPANY_REF, VALID_FROM, END)
    earliest_starts = prepare_for_skew_join(
        candidates.groupBy(COMPANY_REF).agg(F.min(VALID_FROM).alias("first_start"))
    )
    match_counts = (
        join_as_of(refs, candidates, [COMPANY_REF], "pts")
        .groupBy("rec_type", COMPANY_REF, "pts")
        .agg(count("*").alias("matches"))
    )
    outcome_expr = """
        CASE WHEN matches = 1 THEN 'resolved'
             WHEN matches > 1 THEN 'ambiguous'
             WHEN first_start IS NULL THEN 'unknown'
             WHEN first_start > pts THEN 'too_early'
             ELSE 'lapsed' END AS outcome
    """
    return (
        refs.join(match_counts, ["rec_type", COMPANY_REF, "pts"], "left")
        .join(earliest_starts, COMPANY_REF, "left")
        .groupBy(
            "rec_type",
            expr("bigint(year(pts)) AS posting_year"),
            expr("if(cik IS NULL, 'name', 'id') AS reference_kind"),
            expr(outcome_expr),
        )
        .agg(
            expr("sum(records) AS record_count"),
            expr("sum(records * coalesce(matches, 1)) AS silver_rows"),
        )
    )


def ambiguous_company_names(companies: DataFrame) -> DataFrame:
    """Find pairs of companies that had the same name at the same time, which duplicates records joined on that name.

    Each company is matched only at the start of each name interval, against the companies using that name at the time.
    """
    name_history = materialize(
        collapse_unchanged_versions(companies, ["company_id"], "name").drop("previous"),
        "names",
    )
    candidates = name_history.withColumnsRenamed(
        {"company_id": "holder", "is_current": "still_holds"}
    )
    return (
        join_many_as_of(name_history, candidates, "name", VALID_FROM, member="holder")
        .filter("company_id != holder")
        .groupBy(
            "name",
            least("company_id", "holder").alias("company_id_a"),
            greatest("company_id", "holder").alias("company_id_b"),
        )
        .agg(
            F.min(VALID_FROM).alias("first_shared"),
            expr("any(is_current AND still_holds) AS still_shared"),
        )
    )


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def issuer_name_suggestions(
    security: DataFrame, financial: DataFrame, companies: DataFrame
) -> DataFrame:
    """Suggest the closest company name within edit distance 2, ignoring ASCII case, for each unknown name."""
    referenced_names = security.select("company_name").union(
        financial.select("company_name")
    )
    all_names = companies.select("name", "company_id").union(
        referenced_names.withColumn("company_id", lit(None))
    )
    names = (
        all_names.filter("name != ''")
        .groupBy("name")
        .agg(F.min("company_id").alias("company_id"), count("*").alias("record_count"))
        .withColumn("folded", _ascii_lower("name"))
    )
    names = materialize(names, "names")
    unknown = names.filter("company_id IS NULL").selectExpr(
        "name AS unknown_name", "record_count", "folded AS cited"
    )
    known = names.filter("company_id IS NOT NULL").selectExpr(
        "name AS suggested_name", "company_id", "folded AS held"
    )
    return (
        find_fuzzy_matches(unknown.select("cited"), known.select("held"))
        .join(known, "held")
        .groupBy("cited")
        .agg(F.min(struct("distance", "suggested_name", "company_id")).alias("nearest"))
        .join(unknown, "cited")
        .select(
            "unknown_name",
            "nearest.suggested_name",
            "nearest.company_id",
            "nearest.distance",
            "record_count",
        )
    )
