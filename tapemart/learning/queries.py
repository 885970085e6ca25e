"""Queries that fit each model on an archive, persist it and apply the persisted copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemart.analytics.filings import quarterly_filings, summarize_quarters
from tapemart.learning import anomalies, clusters, earnings, lowgrade
from tapemart.learning.linear import LinearModel
from tapemart.plans.marts import Marts
from tapemart.session import materialize, make_scratch_path

# Filing models train on earlier years and score this year onward.
FIRST_TEST_YEAR = 2024


def _train_test_split_by_year(
    examples: DataFrame, first_test_year: int
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples, "examples")
    return materialized.filter(col("year") < first_test_year), materialized.filter(
        col("year") >= first_test_year
    )


def _stored(spark: SparkSession, model: LinearModel) -> LinearModel:
    folder = make_scratch_path(spark, "model")
    model.save(spark, folder)
    return LinearModel.load(spark, folder)


def lowgrade_model(
    spark: SparkSession, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Score test-period filings with the probability that their company is rated low grade."""
    marts = Marts(spark, folder)
    examples = lowgrade.build_labelled_filings(
        quarterly_filings(summarize_quarters(marts.filings)), marts.dim_company
    )
    train_df, test_df = _train_test_split_by_year(examples, first_test_year)
    return lowgrade.score_lowgrade(
        test_df, _stored(spark, lowgrade.fit_lowgrade(train_df))
    )


def eps_forecast(
    spark: SparkSession, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Forecast earnings per share for each test-period quarter from its previous four quarters."""
    examples = earnings.build_lag_features(
        quarterly_filings(summarize_quarters(Marts(spark, folder).filings))
    )
    train_df, test_df = _train_test_split_by_year(examples, first_test_year)
    return earnings.forecast_eps(
        test_df, _stored(spark, earnings.fit_eps_forecast(train_df))
    )


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into four clusters by daily price range and volume."""
    return clusters.symbol_clusters(Marts(spark, folder).bars)


def price_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every final bar against its symbol's fitted profile and flag likely feed errors."""
    bars = Marts(spark, folder).bars
    return anomalies.score_bars(
        bars, materialize(anomalies.fit_profiles(bars), "profiles")
    )
