"""Autoregressive forecast of quarterly earnings per share (EPS) from a company's previous four quarters."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit

from tapemart.analytics.filings import (
    QUARTER_KEY,
    with_quarter_index,
    aggregate_over_quarters,
)
from tapemart.functions.parsing import finite_or_null
from tapemart.learning.linear import LinearModel

LAGS = {f"eps_{lag}_back": lag for lag in (1, 2, 3, 4)}
_PREVIOUS_EPS_COLUMN = "eps_1_back"

# A small ridge penalty keeps the normal equations solvable when the lag features are collinear.
_REGULARIZATION = 1e-4

# Quarters whose scaled EPS exceeds this magnitude are treated as feed errors and excluded from training.
_MAX_SCALED_CHANGE = 5


def build_lag_features(quarterly: DataFrame) -> DataFrame:
    """Add lagged EPS features, keeping only quarters whose previous four quarters were all filed."""
    lag_cols = [
        aggregate_over_quarters("max(eps)", lag, lag).alias(name)
        for name, lag in LAGS.items()
    ]
    return (
        with_quarter_index(quarterly)
        .select(*QUARTER_KEY, "eps", *lag_cols)
        .dropna(subset=list(LAGS))
    )


def fit_eps_forecast(examples: DataFrame) -> LinearModel:
    """Fit a pooled autoregression across companies. With no examples, it predicts the previous quarter's EPS.

    Each example is scaled by its largest absolute lag (at least 1), so that a few companies with very high
    EPS do not dominate the fit. A single aggregation computes the normal equations. If they are underdetermined,
    as with constant earnings or a single example, regularization favors the previous quarter's EPS.
    """
    scale = greatest(lit(1.0), *[F.abs(lag) for lag in LAGS])
    scaled = examples.select(
        *[(col(name) / scale).alias(name) for name in (*LAGS, "eps")]
    )
    mean_products = [
        coalesce(avg(col(lag) * col(name)), lit(0.0))
        for lag in LAGS
        for name in (*LAGS, "eps")
    ]
    moments = np.array(
        scaled.filter(F.abs("eps") <= _MAX_SCALED_CHANGE).agg(*mean_products).first()
    ).reshape(len(LAGS), -1)
    ridge = _REGULARIZATION * np.eye(len(LAGS))
    return LinearModel.rounded(
        0.0,
        list(LAGS),
        np.linalg.solve(moments[:, :-1] + ridge, moments[:, -1] + ridge[0]),
    )


def forecast_eps(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual, previous and forecast EPS for each example."""
    forecast = coalesce(finite_or_null(model.prediction()), col(_PREVIOUS_EPS_COLUMN))
    return examples.select(
        *QUARTER_KEY,
        "eps",
        col(_PREVIOUS_EPS_COLUMN).alias("previous_eps"),
        forecast.alias("forecast_eps"),
    )
