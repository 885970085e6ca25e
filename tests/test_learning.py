"""Tests for the ML models, evaluated on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile

from tapemart import schemas
from tapemart.learning import anomalies, clusters, earnings, lowgrade, queries
from tapemart.operators.clustering import assign_ntile_clusters
from tests.compare import assert_same_rows, query_reference_sql
from tests.feeds import (
    make_company_line,
    make_filing_line,
    frame,
    make_upload_rows,
    write_archive,
)


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    margins = scores[labels][:, None] - scores[~labels]
    return ((margins > 0) + 0.5 * (margins == 0)).mean()


@pytest.mark.parametrize("labels", [[], [True, True]])
def test_lowgrade_score_defaults_to_half_without_both_classes(spark, labels):
    schema = "company_id string, year int, quarter int, is_lowgrade boolean"
    model = lowgrade.fit_lowgrade(
        frame(spark, [("1", 2020, 1, label) for label in labels], schema)
    )
    assert (
        lowgrade.score_lowgrade(frame(spark, [("1", 2024, 1, False)], schema), model)
        .first()
        .score
        == 0.5
    )


def test_eps_model_learns_seasonality_deterministically_despite_outlier(spark):
    rng = random.Random(1)
    seasonal_eps = {
        str(company): [rng.uniform(-2, 5) for _ in range(4)] for company in range(60)
    }
    periods = [
        (year, quarter) for year in (2020, 2021, 2022) for quarter in (1, 2, 3, 4)
    ]
    rows = [
        (company, year, quarter, eps[quarter - 1])
        for company, eps in seasonal_eps.items()
        for year, quarter in periods
    ]
    rows.append(("0", 2023, 1, 1e300))
    features_df = earnings.build_lag_features(
        frame(spark, rows, "company_id string, year int, quarter int, eps double")
    )
    model = earnings.fit_eps_forecast(features_df)
    assert list(model.weights.values()) == pytest.approx([0, 0, 0, 1], abs=0.01)
    assert earnings.fit_eps_forecast(features_df.repartition(3)) == model

    baseline_df = earnings.forecast_eps(
        features_df, earnings.fit_eps_forecast(features_df.limit(0))
    )
    assert baseline_df.filter("forecast_eps != previous_eps").isEmpty()


@pytest.mark.parametrize(
    "earned", [range(1, 13), [3] * 12, [0] * 12, range(4, 13)], ids=str
)
def test_eps_forecast_is_accurate_with_low_variance_training_data(
    spark, tmp_path, earned
):
    quarter_starts = [
        f"{year}{month:02}01" for year in (2022, 2023, 2024) for month in (1, 4, 7, 10)
    ][-len(earned) :]
    lines = [
        make_filing_line(f"{start}-080000", "1", start, str(eps))
        for start, eps in zip(quarter_starts, earned)
    ]
    lines.append(make_company_line("20200101-090000", "Acme", "1"))
    archive_path = write_archive(
        tmp_path, finwire=make_upload_rows("wire.txt", 1, lines)
    )
    rows = queries.eps_forecast(spark, archive_path).orderBy("quarter").collect()
    assert [row.forecast_eps for row in rows] == pytest.approx(
        list(earned[-4:]), rel=0.1
    )


def test_clusters_converge_with_lower_inertia_than_volume_quartiles(
    spark, medium_archive
):
    rows = (
        queries.symbol_clusters(spark, medium_archive)
        .orderBy("mean_log_volume", "dm_s_symb")
        .collect()
    )
    features_sql = """
        SELECT dm_s_symb, avg((dm_high - dm_low) / dm_high), avg(ln(dm_vol)) FROM result
        WHERE dm_low > 0 AND dm_vol > 0 AND dm_high >= dm_low GROUP BY ALL HAVING count(*) >= 30
    """
    assert_same_rows(
        [row[:3] for row in rows],
        query_reference_sql(medium_archive, "daily_bars", features_sql),
    )

    points, labels = np.array([row[1:3] for row in rows]), np.array(
        [row.cluster for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    quartile_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 4)
    )
    assert distances[labels, np.arange(len(labels))].sum() < quartile_inertia


@pytest.mark.parametrize("symbols", [0, 7])
def test_symbols_with_identical_features_share_one_cluster(spark, symbols):
    rows = [
        (date(2020, 1, day), str(symbol), 2.0, 3.0, 1.0, 7.0)
        for symbol in range(symbols)
        for day in range(1, 31)
    ]
    clustered_df = clusters.symbol_clusters(frame(spark, rows, schemas.BARS))
    assert [row.cluster for row in clustered_df.collect()] == [0] * symbols


@pytest.mark.parametrize("count", [3, 102])
def test_ntile_clusters_match_spark_ntile(cluster_like, count):
    df = cluster_like.range(count).withColumn("x", col("id") % 3)
    expected_df = df.withColumn("cluster", ntile(4).over(Window.orderBy("x", "id")) - 1)
    assert_same_rows(assign_ntile_clusters(df, ["x", "id"], 4), expected_df)


def test_flags_injected_anomalies_but_not_legitimate_price_moves(spark):
    """Prices are synthetic random walks, with anomalies injected after the training year."""
    rng = random.Random(2)
    bars = {}
    for symbol, volatility in (("CALM", 0.005), ("WILD", 0.08), ("FLAT", 0.0)):
        price = 100.0
        for offset in range(500):
            price *= rng.lognormvariate(0, volatility) * (0.5 if offset == 450 else 1)
            spread = 1 + abs(rng.gauss(0, volatility))
            bars[symbol, offset] = [
                price,
                price * spread,
                price / spread,
                rng.lognormvariate(10, 0.5),
            ]
    bars["NEW", 400] = [100.0, 10.5, 9.5, None]
    bars["NEW", 401] = [None, None, None, None]
    bars["WILD", 400][0] *= 10
    bars["CALM", 410][:3] = [value * 1.3 for value in bars["CALM", 410][:3]]
    bars["WILD", 410][:3] = [value * 1.3 for value in bars["WILD", 410][:3]]
    for spike_key in (("CALM", 499), ("WILD", 499), ("WILD", 470), ("WILD", 471)):
        bars[spike_key][:3] = [value * 10 for value in bars[spike_key][:3]]
    bars["CALM", 420][3] *= 1000
    bars["CALM", 430][0] = 0.0
    bars["WILD", 440][1:3] = reversed(bars["WILD", 440][1:3])

    start_date = date(2020, 1, 1)
    rows = [
        (start_date + timedelta(offset), symbol, *bar)
        for (symbol, offset), bar in bars.items()
    ]
    bars_df = frame(spark, rows, schemas.BARS)
    scored_rows = anomalies.score_bars(
        bars_df, anomalies.fit_profiles(bars_df.filter("year(dm_date) = 2020"))
    ).collect()
    assert len(scored_rows) == len(bars) and all(
        row.anomaly_score >= 0 for row in scored_rows
    )
    assert {
        (row.dm_s_symb, (row.dm_date - start_date).days): row.reason
        for row in scored_rows
        if row.is_anomaly
    } == {
        ("NEW", 400): "close_off_range",
        ("WILD", 400): "close_off_range",
        ("CALM", 410): "price_spike",
        ("CALM", 499): "price_spike",
        ("WILD", 499): "price_spike",
        ("WILD", 470): "price_spike",
        ("WILD", 471): "price_spike",
        ("CALM", 420): "unusual_volume",
        ("CALM", 430): "nonpositive_price",
        ("WILD", 440): "high_below_low",
    }
