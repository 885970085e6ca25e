"""Dividend yield analytics, in the same units as the daily fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, percentile_approx

from tapemart.functions.validity import has_nonempty_interval
from tapemart.operators.aggregates import keep_top_n_per_key
from tapemart.plans.gold import build_market_facts

TOP_N = 10
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Round means to this many decimals before ranking, so that floating-point summation order cannot break a tie.
_RANKING_DECIMALS = 12

# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def _yearly_yields(
    market: DataFrame, security_versions: DataFrame, group_col: str
) -> DataFrame:
    facts = build_market_facts(market, security_versions, group_col).filter(
        "yield IS NOT NULL"
    )
    return facts.selectExpr(
        group_col, "bigint(year(sk_date_id)) AS trade_year", "symbol", "yield"
    )


def top_yields(
    market: DataFrame, dim_security: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` symbols by mean yield per exchange and year."""
    group_cols = ["exchange_id", "trade_year"]
    mean_yields = (
        _yearly_yields(market, dim_security, "exchange_id")
        .groupBy(*group_cols, "symbol")
        .agg(avg("yield").alias("mean_yield"), count("*").alias("bars"))
    )
    top_symbols = keep_top_n_per_key(
        mean_yields,
        group_cols,
        [F.round("mean_yield", _RANKING_DECIMALS).desc(), "symbol"],
        top_n,
    )
    return top_symbols.select(*group_cols, "place", "symbol", "mean_yield", "bars")


def approx_yield_quantiles(
    market: DataFrame, dim_security: DataFrame, dim_company: DataFrame
) -> DataFrame:
    """Estimate yield quantiles per rating and year using mergeable sketches of bounded size.

    A task that sees many groups falls back to sort-based aggregation, so ``market`` should be partitioned
    by symbol into partitions of bounded size.
    """
    ratings = dim_company.filter(has_nonempty_interval()).select(
        "sk_company_id", "sp_rating"
    )
    estimates = percentile_approx("yield", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        _yearly_yields(market, dim_security.join(ratings, "sk_company_id"), "sp_rating")
        .groupBy("sp_rating", "trade_year")
        .agg(
            count("*").alias("bars"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
        )
    )
