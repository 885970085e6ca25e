"""Peer securities ranked by correlation of daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, unix_date

from tapemart.analytics.prices import with_daily_returns
from tapemart.functions.validity import CURRENT
from tapemart.operators.correlation import find_top_correlations
from tapemart.plans.prices import DAY, SYMBOL
from tapemart.session import materialize

NUM_PEERS = 5
MIN_OVERLAP_DAYS = 60


def correlated_peers(
    bars: DataFrame,
    securities: DataFrame,
    companies: DataFrame,
    num_peers: int = NUM_PEERS,
) -> DataFrame:
    """Return each symbol's top peers by daily return correlation, among other issuers in the same industry.

    Issuer and industry come from the current versions. A pair needs at least 60 overlapping days of returns,
    and neither series may be constant over those days. A symbol with no eligible peer gets a single row
    with ``place`` 0.
    """
    industries = companies.filter(f"{CURRENT} AND industry IS NOT NULL").select(
        "company_id", "industry"
    )
    issuers = securities.filter(CURRENT).select("symbol", "company_id")
    listings = materialize(issuers.join(industries, "company_id"), "listed")
    returns = with_daily_returns(bars).filter("daily_return IS NOT NULL")
    points = collect_list(
        struct(unix_date(DAY).alias("day"), col("daily_return").alias("value"))
    )
    series = (
        returns.groupBy(col(SYMBOL).alias("symbol"))
        .agg(points.alias("points"))
        .join(listings, "symbol")
    )
    series = series.selectExpr(
        "industry AS pool", "company_id AS family", "symbol AS name", "points"
    )
    top_peers = find_top_correlations(
        series, num_peers, MIN_OVERLAP_DAYS
    ).withColumnRenamed("name", "symbol")
    return listings.join(top_peers, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(place, 0) AS place",
        "peer AS peer_symbol",
        "industry",
        "shared_days",
        "correlation",
    )
