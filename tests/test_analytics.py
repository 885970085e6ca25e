"""Test analytics and data quality checks on inputs small enough to verify by hand."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tapemart import schemas
from tapemart.analytics import backtest, filings, prices, ratings, splits
from tapemart.operators.correlation import find_top_correlations
from tapemart.operators.history import build_scd2_history
from tapemart.quality.bars import price_gaps, stale_prices
from tapemart.quality.deliveries import split_adjustments
from tests.compare import assert_same_rows
from tests.feeds import frame

MONDAY = date(2020, 1, 6)


def bars(spark, **closes):
    """Build daily bars for each symbol starting on ``MONDAY``. A close of None skips that day."""
    rows = [
        (MONDAY + timedelta(offset), symbol, float(close), None, None, None)
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
        if close is not None
    ]
    return frame(spark, rows, schemas.BARS)


def securities(spark, **shares):
    schema = (
        "symbol string, shares_outstanding bigint, effective_timestamp timestamp_ntz"
    )
    listings_df = frame(
        spark,
        [(symbol, count, datetime(2019, 1, 1)) for symbol, count in shares.items()],
        schema,
    )
    return build_scd2_history(
        listings_df.selectExpr("*", "'NYSE' AS exchange_id", "'1' AS company_id"),
        ["symbol"],
    )


def test_volatility_requires_twenty_returns_and_is_zero_for_constant_returns(spark):
    rows = (
        prices.daily_returns(bars(spark, A=[3**day for day in range(21)] + [0, 3**19]))
        .orderBy("dm_date")
        .collect()
    )
    assert [row.volatility for row in rows[:21]] == [None] * 20 + [0.0]
    assert (rows[-1].previous_close, rows[-1].drawdown) == (3**20, pytest.approx(2 / 3))


def test_beta_is_zero_for_flat_symbol_and_two_for_its_only_peer(spark):
    betas_df = prices.symbol_beta(
        bars(spark, FLAT=[5] * 32, MOVER=[4, 8] * 16, YOUNG=[None] * 31 + [1])
    )
    assert_same_rows(
        betas_df, [("FLAT", 31, 0.0, 0.0, None), ("MOVER", 31, 0.0, 2.0, 1.0)]
    )


def test_exchange_index_is_cap_weighted_and_looks_back_at_least_52_weeks(spark):
    bars_df = bars(
        spark, BIG=[10, 11, *[None] * 362, 11, 22], SMALL=[10, 5], NONE=[1, 100]
    )
    index_df = prices.exchange_index(bars_df, securities(spark, BIG=9, SMALL=1, NONE=0))
    assert_same_rows(
        index_df.drop("exchange_id", "dm_date"),
        [(2, 1.04, 104.0, None), (1, 1.0, 104.0, None), (1, 2.0, 208.0, 104.0)],
    )


def test_late_filing_for_older_quarter_does_not_replace_latest(spark):
    filing_rows = [
        (date(2019, 7, 1), datetime(2020, 1, 7), 2.0),
        (date(2019, 4, 1), datetime(2020, 1, 8), 1.0),
        (date(2019, 10, 1), datetime(2020, 1, 8, 0, 0, 1), 4.0),
    ]
    schema = "quarter_start_date date, effective_timestamp timestamp_ntz, eps double"
    filings_df = frame(spark, filing_rows, schema).selectExpr("*", "'1' AS company_id")
    ratios_df = filings.price_earnings_daily(
        bars(spark, A=[6] * 4), securities(spark, A=1), filings_df
    )
    assert [row.pe_ratio for row in ratios_df.orderBy("sk_date_id").collect()] == [
        None,
        6.0,
        6.0,
        2.0,
    ]


def test_default_probabilities_match_transition_matrix_powers(spark):
    transitions = [
        ("A", "A", 8),
        ("A", "B", 1),
        ("A", "NR", 1),
        ("B", "A", 1),
        ("B", "D", 1),
        ("D", "A", 5),
        ("", "", 1),
    ]
    probabilities_df = ratings.rating_default_odds(
        frame(
            spark, transitions, "from_rating string, to_rating string, companies int"
        ),
        3,
    )
    states = ["A", "B", "D", "", "NR"]
    matrix = np.eye(5)
    matrix[:2] = [[0.8, 0.1, 0, 0, 0.1], [0.5, 0, 0.5, 0, 0]]
    assert_same_rows(
        probabilities_df,
        [
            (
                state,
                years,
                float(np.linalg.matrix_power(matrix, years)[row, states.index("D")]),
            )
            for row, state in enumerate(states[:4])
            for years in (1, 2, 3)
        ],
    )


def test_price_gaps_ignores_weekends_and_flags_three_missing_weekdays(spark):
    gaps_df = price_gaps(
        bars(
            spark,
            LONG_WEEKEND=[1, 1, 1, 1, *[None] * 4, 1],
            GAP=[1, None, None, None, 1],
        )
    )
    assert_same_rows(gaps_df, [("GAP", MONDAY, MONDAY + timedelta(4), 3)])


def test_stale_price_run_resets_after_price_change(spark):
    runs_df = stale_prices(bars(spark, A=[1] * 4 + [2] + [1] * 5))
    assert_same_rows(
        runs_df, [("A", MONDAY + timedelta(5), MONDAY + timedelta(9), 1.0, 5)]
    )


def test_split_detection_ignores_price_corrections(spark):
    existing_df = bars(spark, SPLIT=[10] * 6, NUDGED=[10] * 6, FIXED=[10] * 5 + [100])
    incoming_df = bars(spark, SPLIT=[5] * 7, NUDGED=[11] * 6, FIXED=[10] * 6)
    assert_same_rows(
        split_adjustments(existing_df, incoming_df),
        [("SPLIT", 6, MONDAY, MONDAY + timedelta(5), 2.0)],
    )


def test_split_detection_ignores_scattered_errors(spark):
    bad_closes = dict.fromkeys(range(5, 200, 35), 100)
    existing_df = bars(
        spark,
        ALIKE=[bad_closes.get(day, 10) for day in range(200)],
        MIXED=[100, 1] * 3,
        SPLIT=[10] * 8 + [100],
    )
    incoming_df = bars(
        spark, ALIKE=[10] * 200, MIXED=[10] * 6, SPLIT=[5, 5, 5, 10, 5, 5, 5, 5, 5]
    )
    assert_same_rows(
        split_adjustments(existing_df, incoming_df),
        [("SPLIT", 7, MONDAY, MONDAY + timedelta(7), 2.0)],
    )


def test_split_adjustment_rescales_only_existing_bars_before_split_end(spark):
    def build_bars_with_volume(**closes):
        bars_df = bars(spark, **closes)
        return bars_df.selectExpr(
            "dm_date", "dm_s_symb", *["dm_close"] * 3, "100D"
        ).toDF(*bars_df.columns)

    existing_df = build_bars_with_volume(A=[20] + [10] * 7, B=[3])
    incoming_df = build_bars_with_volume(A=[None, 5, 5, None, 5, 5, 5], C=[4])
    history_df = splits.split_adjusted_history(existing_df, incoming_df).orderBy(
        "dm_s_symb", "dm_date"
    )
    actual_df = history_df.select(
        "dm_close", "dm_vol", "applied_factor", "fifty_two_week_high"
    )
    resent = (5, 100, 1, 10)
    rescaled = (5, 200, 2, 10)
    expected = [
        (10, 200, 2, 10),
        resent,
        resent,
        rescaled,
        resent,
        resent,
        resent,
        (10, 100, 1, 10),
    ]
    assert actual_df.collect() == [*expected, (3, 100, 1, 3), (4, 100, 1, 4)]


def test_backtest_ranks_by_proximity_to_high_and_treats_missing_next_close_as_flat(
    spark,
):
    closes = {"FAR": [2, 4, 8], "NEAR": [10, 5, 5], "HALTED": [10, None, 1]}
    rows = [
        (date(2020, m, 28), s, float(c))
        for s, series in closes.items()
        for m, c in enumerate(series, 1)
        if c
    ]
    rows += [
        (date(2020, 1, 2), "FAR", 9.0),
        (date(2020, 1, 31), "FAR", 0.0),
        (date(2020, 1, 28), "UNLISTED", 1.0),
    ]
    market_df = frame(spark, rows, "dm_date date, dm_s_symb string, dm_close double")
    market_df = market_df.selectExpr("*", "10D AS fifty_two_week_high")
    securities_df = securities(spark, **dict.fromkeys(closes, 1)).selectExpr(
        "*", "'Active' AS status"
    )
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    assert_same_rows(
        backtest.backtest_52_week_high(market_df, securities_df),
        [
            (january, 1, 1, 0, 2.0, 200.0),
            (january, 4, 1, 1, 1.0, 100.0),
            (january, 7, 1, 0, 0.5, 50.0),
            (february, 1, 1, 0, 2.0, 400.0),
            (february, 6, 1, 0, 1.0, 100.0),
        ],
    )


def test_top_correlations_across_many_blocks_match_brute_force(cluster_like):
    rng = random.Random(1)
    days_per_series = [rng.sample(range(30), rng.randint(8, 30)) for _ in range(40)]
    values = {
        f"s{i:02}": {day: rng.gauss(0, 1) for day in days}
        for i, days in enumerate(days_per_series)
    }
    values |= {
        "copy": values["s00"],
        "twin": values["s00"],
        "flat": dict.fromkeys(range(30), 0.1) | {99: 5.0},
    }
    values["offset"] = {day: 1e7 + value for day, value in values["s01"].items()}
    rows = [
        (
            "small" if name == "s39" else "large",
            name[-1],
            name,
            list(values[name].items()),
        )
        for name in values
    ]

    expected = []
    for pool, family, name, _ in rows:
        pairs = []
        for peer in (
            other[2] for other in rows if other[0] == pool and other[1] != family
        ):
            aligned = np.array(
                [
                    (value, values[peer][day])
                    for day, value in values[name].items()
                    if day in values[peer]
                ]
            )
            if len(aligned) >= 10 and np.ptp(aligned, axis=0).all():
                pairs.append(
                    (name, peer, len(aligned), float(np.corrcoef(aligned.T)[0, 1]))
                )
        pairs.sort(key=lambda pair: (-round(pair[3], 6), pair[1]))
        expected += [(*pair, rank) for rank, pair in enumerate(pairs[:3], start=1)]
    schema = "pool string, family string, name string, points array<struct<day int, value double>>"
    series_df = frame(cluster_like, rows, schema)
    assert_same_rows(
        find_top_correlations(series_df, 3, min_shared_days=10, block_series=7),
        expected,
    )
