"""K-means clustering of symbols by intraday price range and trading volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from tapemart.operators.clustering import CLUSTER, assign_ntile_clusters, run_kmeans
from tapemart.plans.prices import SYMBOL
from tapemart.session import materialize

NUM_CLUSTERS = 4
MIN_BARS = 30

_FEATURE_EXPRESSIONS = {
    "mean_range": "avg((dm_high - dm_low) / dm_high)",
    "mean_log_volume": "avg(ln(dm_vol))",
}

# Differences between means beyond this precision are floating-point noise from summation order.
_FEATURE_DECIMALS = 11


def symbol_clusters(bars: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster symbols with at least 30 valid bars using k-means on standardized features.

    Clusters are initialized from volume quantiles, the usual split into liquidity classes. This needs
    no random seed, and the final within-cluster variance never exceeds that of the initial split.
    """
    features = (
        bars.filter("dm_low > 0 AND dm_vol > 0 AND dm_high >= dm_low")
        .groupBy(SYMBOL)
        .agg(
            expr("count(*) AS bars"),
            *[
                expr(f"{expression} AS {name}")
                for name, expression in _FEATURE_EXPRESSIONS.items()
            ],
        )
        .filter(f"bars >= {MIN_BARS}")
    )
    features = materialize(features, "symbol_traits")
    feature_stats = features.select(
        *[
            array(avg(name), stddev_pop(name)).alias(name)
            for name in _FEATURE_EXPRESSIONS
        ]
    ).first()
    scaled_cols = {
        f"scaled_{name}": _standardize(name, *feature_stats[name])
        for name in _FEATURE_EXPRESSIONS
    }
    initial_clusters = assign_ntile_clusters(
        features.withColumns(scaled_cols),
        ["scaled_mean_log_volume", SYMBOL],
        num_clusters,
    )
    return run_kmeans(
        materialize(initial_clusters, "points"), list(scaled_cols)
    ).select(SYMBOL, *_FEATURE_EXPRESSIONS, CLUSTER)


def _standardize(feature_col: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or round(stddev, _FEATURE_DECIMALS) == 0:
        return lit(0.0)
    return F.round((col(feature_col) - mean) / stddev, _FEATURE_DECIMALS)
