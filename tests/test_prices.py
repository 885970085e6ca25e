"""Tests for daily bar deduplication and rolling extremes."""

import random
from datetime import date, timedelta

import pytest

from tapemart import schemas
from tapemart.operators.rolling import rolling_max, rolling_min, with_rolling_extremes
from tapemart.plans.prices import daily_bars, market_52_week
from tests.compare import assert_same_rows
from tests.feeds import frame


def subtract_one_year(day):
    return date(
        day.year - 1, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
    )


def find_earliest_extreme(points, sign):
    """Return the minimum (sign=1) or maximum (sign=-1) of (day, value) pairs and its earliest day."""
    value, day = min(
        ((sign * value, day) for day, value in points if value is not None),
        default=(None, None),
    )
    return (None if value is None else sign * value), day


def test_rolling_extremes_match_brute_force(spark):
    rng = random.Random(1)
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(900)]
    series = {
        "ties": [(day, rng.choice([None, 1.0, 2.0, 3.0])) for day in days],
        "rising": [(day, float(offset)) for offset, day in enumerate(days)],
        "sparse": [
            (day, rng.choice([None, rng.random()]))
            for day in sorted(rng.sample(days, 12))
        ],
        "empty": [(day, None) for day in days[:9]],
    }
    df = frame(
        spark,
        [(key, *point) for key in series for point in series[key]],
        "key string, day date, x double",
    )
    window_specs = {
        "low_1": rolling_min("x", 1, dated=True),
        "high_7": rolling_max("x", 7, dated=True),
        "low_365": rolling_min("x", 365, dated=True),
        "low_year": rolling_min("x", dated=True),
        "high_year": rolling_max("x", dated=True),
    }
    expected = []
    for key, points in series.items():
        for count, (day, value) in enumerate(points, start=1):
            history = points[:count]
            trailing_year = [
                point for point in history[-367:] if point[0] >= subtract_one_year(day)
            ]
            row_window_extremes = (
                *find_earliest_extreme(history[-1:], 1),
                *find_earliest_extreme(history[-7:], -1),
                *find_earliest_extreme(history[-365:], 1),
            )
            expected.append(
                (
                    key,
                    day,
                    value,
                    *row_window_extremes,
                    *find_earliest_extreme(trailing_year, 1),
                    *find_earliest_extreme(trailing_year, -1),
                )
            )
    assert_same_rows(with_rolling_extremes(df, "key", "day", window_specs), expected)


def test_deduplication_keeps_entire_row_with_highest_volume(spark):
    day = date(2020, 1, 2)
    raw_bars = [
        (day, "A", 9.0, 9.0, 9.0, 1.0),
        (day, "A", None, 2.0, 1.0, 5.0),
        (day, "A", 1.0, None, float("nan"), 5.0),
        (day, "A", 8.0, 8.0, 8.0, float("inf")),
        (day, "A ", None, None, None, None),
        (day, None, 1.0, 1.0, 1.0, 1.0),
        (None, "A", 1.0, 1.0, 1.0, 1.0),
    ]
    deduplicated_df = daily_bars(frame(spark, raw_bars * 2, schemas.BARS))
    assert_same_rows(
        deduplicated_df,
        [(day, "A", 1.0, None, None, 5.0), (day, "A ", None, None, None, None)],
    )


def test_52_week_low_with_row_based_and_calendar_windows(spark):
    lows = [("STALE", date(2019, 1, 1), 1.0), ("STALE", date(2020, 6, 1), 5.0)]
    lows += [("LEAP", date(2020, 2, 28), 2.0), ("LEAP", date(2021, 2, 28), 2.0)]
    lows += [
        ("FLAT", date(2019, 1, 1) + timedelta(offset), 3.0) for offset in range(731)
    ]
    raw_bars_df = frame(
        spark,
        [(day, symbol, 9.0, 9.0, low, 1.0) for symbol, day, low in lows],
        schemas.BARS,
    )

    def collect_52_week_lows(window_type):
        rows = market_52_week(raw_bars_df, window_type).collect()
        return {
            (row.dm_s_symb, row.dm_date): (
                row.fifty_two_week_low,
                row.fifty_two_week_low_date,
            )
            for row in rows
        }

    row_based_lows = collect_52_week_lows("bars")
    calendar_lows = collect_52_week_lows("calendar")
    assert calendar_lows.keys() - row_based_lows.keys() == {("STALE", date(2020, 6, 1))}
    assert calendar_lows["STALE", date(2020, 6, 1)] == (5.0, date(2020, 6, 1))
    assert row_based_lows["LEAP", date(2021, 2, 28)] == (2.0, date(2020, 2, 28))
    assert row_based_lows["FLAT", date(2020, 6, 1)] == (3.0, date(2019, 6, 1))
    with pytest.raises(ValueError, match="calendar"):
        market_52_week(raw_bars_df, "weeks")
