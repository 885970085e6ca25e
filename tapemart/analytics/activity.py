"""Approximate distinct counts of traded securities, from monthly summaries that roll up to longer periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from tapemart.plans.prices import DAY, SYMBOL, with_security_version

MONTHLY_SUMMARY_SCHEMA = "exchange_id string, month date, bars bigint, symbols binary"

# 2^14 HyperLogLog buckets: at most 16 KB per summary, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def summarize_months(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Count the bars with positive volume and build an HLL sketch of their symbols, per exchange and month."""
    # Hash first: the sketch ignores empty strings, but an empty symbol must be counted like any other.
    symbol_sketch = hll_sketch_agg(xxhash64(SYMBOL), _HLL_LG_CONFIG_K)
    return (
        with_security_version(bars.filter("dm_vol > 0"), securities, "exchange_id")
        .groupBy("exchange_id", trunc(DAY, "month").alias("month"))
        .agg(count("*").alias("bars"), symbol_sketch.alias("symbols"))
    )


def approx_traded_symbols(summaries: DataFrame) -> DataFrame:
    """Return bar counts and approximate distinct symbol counts per exchange, by month, by year and overall."""
    periods = expr(
        "explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
    )
    return (
        summaries.withColumn("period", periods)
        .groupBy("exchange_id", "period")
        .agg(
            F.sum("bars").alias("bars"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbols"),
        )
    )
