"""Per-symbol anomaly detection for price bars that look like feed errors.

Each bar has four log-scale signals. A symbol's profile holds the median and spread of each signal,
estimated from quartiles to be robust to errors in the training data. A bar's anomaly score is the
largest absolute robust z-score among its signals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapemart.plans.bronze import BAR_COLUMNS
from tapemart.plans.prices import SYMBOL_DAY_WINDOW, SYMBOL

ANOMALY_THRESHOLD = 8.0
MIN_PROFILE_BARS = 20

# Compare each close with the median of this many prior closes, so up to two consecutive errors mask nothing.
_PRICE_WINDOW_BARS = 5

# A price move counts as real once this many later closes are available and their median confirms it.
_CONFIRMATION_BARS = 3

# Signal -> (minimum spread, default spread). The minimum keeps a flat symbol's first price change
# from being flagged; the default applies to symbols without a profile.
_SIGNAL_SCALES = {
    "price_spike": (0.02, 0.05),
    "close_off_range": (0.01, 0.04),
    "unusual_range": (0.02, 0.06),
    "unusual_volume": (0.4, None),
}

# Conditions that make a bar invalid regardless of the symbol's profile.
_INVALID_BAR_RULES = {
    "nonpositive_price": "least(dm_close, dm_high, dm_low) <= 0",
    "high_below_low": "dm_high < dm_low",
    "negative_volume": "dm_vol < 0",
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _with_anomaly_signals(bars: DataFrame) -> DataFrame:
    """Add the anomaly signals. ``price_spike`` needs only earlier bars, so the latest bar is scored too.

    ``taken_back`` is the fraction of the move that later closes reverse: 0 for a split or a real crash,
    and 1 until enough later closes are available.
    """
    log_close = "ln(dm_close)"

    def sorted_neighbors_expr(offset_func: str) -> str:
        neighbors = [
            f"{offset_func}({log_close}, {offset}) IGNORE NULLS OVER ({SYMBOL_DAY_WINDOW})"
            for offset in range(1, _PRICE_WINDOW_BARS + 1)
        ]
        return f"sort_array(array_compact(array({', '.join(neighbors)})))"

    def median_deviation_expr(array_col: str, min_size: int) -> str:
        median = f"(get({array_col}, int((size({array_col}) - 1) / 2)) + get({array_col}, int(size({array_col}) / 2))) / 2"
        return f"if(size({array_col}) >= {min_size}, {log_close} - {median}, NULL)"

    with_neighbors = bars.selectExpr(
        "*",
        f"{sorted_neighbors_expr('lag')} AS earlier",
        f"{sorted_neighbors_expr('lead')} AS later",
    )
    deviations = with_neighbors.selectExpr(
        "*",
        f"{median_deviation_expr('earlier', 1)} AS rise",
        f"{median_deviation_expr('later', _CONFIRMATION_BARS)} AS fall",
    )
    return deviations.selectExpr(
        *BAR_COLUMNS,
        "rise AS price_spike",
        "greatest(0, least(1, try_divide(fall, rise))) AS taken_back",
        f"{log_close} - (ln(dm_high) + ln(dm_low)) / 2 AS close_off_range",
        "ln(dm_high) - ln(dm_low) AS unusual_range",
        "ln(dm_vol) AS unusual_volume",
    )


def fit_profiles(bars: DataFrame) -> DataFrame:
    """Fit a profile for each symbol with at least 20 final bars; one bar per day bounds the group size."""
    quartiles = [
        expr(f"percentile({signal}, array(0.25, 0.5, 0.75)) AS {signal}")
        for signal in _SIGNAL_SCALES
    ]
    symbol_stats = (
        _with_anomaly_signals(bars)
        .groupBy(SYMBOL)
        .agg(expr("count(*) AS bars"), *quartiles)
    )
    profile_exprs = []
    for signal in _SIGNAL_SCALES:
        profile_exprs.append(f"{signal}[1] AS {signal}_median")
        profile_exprs.append(
            f"({signal}[2] - {signal}[0]) / {_NORMAL_IQR} AS {signal}_spread"
        )
    return symbol_stats.filter(f"bars >= {MIN_PROFILE_BARS}").selectExpr(
        SYMBOL, *profile_exprs
    )


def score_bars(
    bars: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` to every final bar, with a ``reason`` for flagged bars."""
    signal_scores = []
    for signal, (min_spread, default_spread) in _SIGNAL_SCALES.items():
        spread = f"nvl2({signal}_spread, greatest({signal}_spread, {min_spread}), {default_spread or 'NULL'})"
        score = f"coalesce(abs({signal} - coalesce({signal}_median, 0)) / {spread}, 0)"
        signal_scores.append(f"struct({score} AS score, '{signal}' AS signal)")
    invalid_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _INVALID_BAR_RULES.items()
    )
    return (
        _with_anomaly_signals(bars)
        .withColumn("price_spike", expr("price_spike * taken_back"))
        .join(profiles, SYMBOL, "left")
        .selectExpr(
            *BAR_COLUMNS, f"inline(array(greatest({', '.join(signal_scores)})))"
        )
        .withColumn(
            "reason",
            expr(f"CASE {invalid_cases} WHEN score >= {threshold} THEN signal END"),
        )
        .selectExpr(
            *BAR_COLUMNS,
            "score AS anomaly_score",
            "reason IS NOT NULL AS is_anomaly",
            "reason",
        )
    )
