"""Test that sketch-based queries stay within their error bounds of the exact results."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tapemart.analytics import activity, queries
from tapemart.quality import keys
from tapemart.quality.queries import frequent_feed_keys
from tests.compare import connect_duckdb, query_reference_sql


def test_symbol_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    bars_df = spark.range(300_000).selectExpr(
        "string(id div 2) AS dm_s_symb",
        "add_months(DATE '2020-12-01', int(id % 3)) AS dm_date",
        "1 AS dm_vol",
    )
    securities_df = spark.range(150_000).selectExpr(
        "string(id) AS symbol",
        "'X' AS exchange_id",
        "TIMESTAMP_NTZ '2020-01-01' AS effective_timestamp",
        "TIMESTAMP_NTZ '2030-01-01' AS end_timestamp",
    )
    summaries_df = activity.summarize_months(bars_df, securities_df)
    assert summaries_df.agg(F.max(length("symbols"))).first()[0] < 17_000
    for row in activity.approx_traded_symbols(summaries_df).collect():
        exact_count = 150_000 if row.period in ("2021", "all") else 100_000
        assert abs(row.symbols - exact_count) < 0.03 * exact_count


def assert_frequent_keys(rows, source, exact_counts):
    total = exact_counts.total()
    rows_by_key = {row.key_value: row for row in rows if row.source == source}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= rows_by_key.keys()
    for key, row in rows_by_key.items():
        assert row.source_rows == total and exact_counts[key] >= 0.005 * total
        assert abs(row.estimated_rows - exact_counts[key]) <= 0.005 * total


def test_finds_frequent_keys_in_both_feeds(spark, odd_archive):
    rows = frequent_feed_keys(spark, odd_archive).collect()
    with connect_duckdb(odd_archive) as connection:
        symbols = connection.sql(
            "SELECT dm_s_symb FROM daily_market WHERE dm_s_symb IS NOT NULL"
        ).fetchall()
    issuers = query_reference_sql(
        odd_archive,
        "bronze_security",
        "SELECT coalesce(cik::VARCHAR, company_name) FROM result",
    )
    assert_frequent_keys(rows, "daily_market", Counter(key for (key,) in symbols))
    assert_frequent_keys(rows, "security", Counter(key for (key,) in issuers))


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "if(id % 100 = 0, 'warm', if(id % 250 = 1, 'cool', if(id % 3 = 0, 'hot', string(id))))"
    bars_df = spark.range(120_000, numPartitions=5).selectExpr(
        f"{symbol_expr} AS dm_s_symb"
    )
    empty_securities_df = spark.range(0).selectExpr("id AS cik", "'' AS company_name")
    rows = keys.frequent_feed_keys(bars_df, empty_securities_df).collect()
    assert {row.key_value for row in rows} == {"hot", "warm"}
    assert_frequent_keys(
        rows, "daily_market", Counter(bars_df.toArrow()["dm_s_symb"].to_pylist())
    )
