"""Data quality checks for surrogate key collisions in the dimensions and hot keys in the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tapemart.functions.validity import VALID_FROM
from tapemart.plans.gold import FACT_REPEAT_COUNT_EXPR

# Tracking this many keys bounds the sketch's per-key count error to 0.1% of the rows.
_MAX_TRACKED_KEYS = 4096
_MERGE_GROUPS = 256

# Midpoint of the required bounds: keys at or above 1% must be reported, and keys below 0.5% must not be.
MIN_FREQUENT_KEY_SHARE = 0.0075


def surrogate_key_collisions(
    daily_fact: DataFrame, dim_company: DataFrame, dim_security: DataFrame
) -> DataFrame:
    """Find duplicate surrogate keys in the dimensions and count the fact rows that would fan out in a star join."""
    keys = dim_company.selectExpr(
        "'dim_company' AS dimension",
        "sk_company_id AS surrogate_key",
        "company_id AS natural_key",
        VALID_FROM,
    ).union(
        dim_security.selectExpr(
            "'dim_security'", "sk_security_id", "symbol", VALID_FROM
        )
    )
    collisions = (
        keys.groupBy(*keys.columns).agg(count("*").alias("copies")).filter("copies > 1")
    )
    fact_row_counts = (
        daily_fact.groupBy("sk_company_id", "sk_security_id")
        .agg(expr(f"sum({FACT_REPEAT_COUNT_EXPR}) AS fact_rows"))
        .selectExpr(
            "stack(2, 'dim_company', sk_company_id, 'dim_security', sk_security_id) AS (dimension, surrogate_key)",
            "fact_rows",
        )
        .groupBy("dimension", "surrogate_key")
        .agg(F.sum("fact_rows").alias("fact_rows"))
    )
    return collisions.join(
        fact_row_counts, ["dimension", "surrogate_key"], "left"
    ).fillna(0, ["fact_rows"])


def frequent_feed_keys(daily_market: DataFrame, security: DataFrame) -> DataFrame:
    """Find symbols and issuers that account for about 1% or more of their feed, with estimated row counts.

    Each scan task builds a fixed-size frequent-items sketch, and the sketches are merged in two
    stages. This scans the feeds once and avoids shuffling by key.
    """
    keys = daily_market.selectExpr(
        "'daily_market' AS source", "dm_s_symb AS key"
    ).union(security.selectExpr("'security'", "coalesce(string(cik), company_name)"))
    top_k = round(1 / MIN_FREQUENT_KEY_SHARE) * 2
    return (
        keys.filter("key IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("source", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS}) AS sketch"),
            expr("count(*) AS rows"),
        )
        .groupBy("source")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
            expr("sum(rows) AS source_rows"),
        )
        .selectExpr(
            "source",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, estimated_rows)",
            "source_rows",
        )
        .filter(f"estimated_rows >= source_rows * {MIN_FREQUENT_KEY_SHARE}")
    )
