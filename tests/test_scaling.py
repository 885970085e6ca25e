"""Tests that price bars and fact rows need few shuffles and that task size stays bounded as the input grows."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import input_file_name

from tapemart import schemas
from tapemart.incremental.monthly_fact import MonthlyFact
from tapemart.incremental.prices import filter_bars_since
from tapemart.jobs import refresh
from tapemart.operators import correlation
from tapemart.operators.changes import summarize_changes
from tapemart.plans import prices
from tapemart.plans.marts import Marts
from tapemart.quality.bars import price_bar_quality
from tapemart.session import materialize
from tapemart.sources.archive import Archive
from tests.compare import assert_same_rows
from tests.feeds import (
    make_company_line,
    make_filing_line,
    frame,
    make_security_line,
    make_upload_rows,
    write_archive,
)

DAYS = [date(2020, 4, 1) + timedelta(offset) for offset in range(800)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_52_week_extremes_use_one_sort_and_span_arrow_batches(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    bars, expected = [], []
    for symbol, days in (("DAILY", DAYS), ("SPARSE", DAYS[::2]), ("NEW", DAYS[:1])):
        lows = [float(rng.randrange(200)) for _ in days]
        for count, (day, low) in enumerate(zip(days, lows), start=1):
            min_low, window_start = min(lows[:count][-365:]), day.replace(
                year=day.year - 1
            )
            low_date = min(
                (
                    bar_date
                    for bar_date, value in zip(days, lows)
                    if value == min_low and window_start <= bar_date <= day
                ),
                default=None,
            )
            bars.append((day, symbol, 1.0, 500 - low, low, 1.0))
            expected.append(
                (
                    *bars[-1],
                    min_low,
                    500 - min_low,
                    low_date,
                    low_date,
                    low_date is not None,
                )
            )
    extremes_df = prices.with_52_week_extremes(frame(session, bars, schemas.BARS))
    assert get_physical_plan(extremes_df).count("Sort [") == 1
    assert_same_rows(extremes_df, expected)


@pytest.fixture(scope="module")
def listed_archive(tmp_path_factory):
    """Archive of one issuer with two filings and 40 symbols, each with 30 bars in a single month."""
    symbols = [f"S{number}" for number in range(40)]
    lines = [make_company_line("20200101-090000", "Acme", "1")]
    lines += [
        make_filing_line(posted_at, "1")
        for posted_at in ("20200201-080000", "20200501-080000")
    ]
    lines += [make_security_line("20200301-093000", symbol, "1") for symbol in symbols]
    bars = [
        (day, symbol, 2.0, 3.0, 1.0, 1.0) for symbol in symbols for day in DAYS[:30]
    ]
    return write_archive(
        tmp_path_factory.mktemp("listed"),
        finwire=make_upload_rows("wire.txt", 1, lines),
        daily_market=bars,
    )


@pytest.fixture
def flooded_bars(spark):
    """Bars with duplicates, ties and missing values, skewed toward one hot symbol and null symbols."""
    rng = random.Random(1)
    measure_values = [None, float("nan"), 1.0, 2.0]
    symbols = ["FLOOD"] * 300 + [None] * 200 + ["A", "B"] * 40
    bars = [
        (rng.choice([None, *DAYS[25:35]]), symbol, *rng.choices(measure_values, k=4))
        for symbol in symbols
    ]
    return frame(spark, bars, schemas.BARS)


@pytest.mark.parametrize("by", ["symbol", "month"])
def test_deduplicated_bars_are_independent_of_partitioning(
    flooded_bars, monkeypatch, by
):
    monkeypatch.setattr(prices, "FLOOD_BARS", 100)
    assert_same_rows(
        prices.daily_bars(flooded_bars, "landed", by),
        prices.daily_bars(flooded_bars, "landed"),
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("tapemart.operators.skew.ROWS_PER_TASK", 100)


def test_summarize_changes_compares_groups_in_bounded_tasks(spark, small_tasks):
    before_df = frame(
        spark, [("A", 1.0)] * 400 + [(None, None), ("B", None)], "key string, x double"
    )
    after_df = frame(
        spark,
        [("A", 1.0)] * 397 + [(None, None)] * 2 + [("B", 2.0)],
        "key string, x double",
    )
    changes_df = summarize_changes(before_df, after_df, by=["key"])
    assert re.findall(
        r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(changes_df)
    ) == ["12"]
    assert_same_rows(changes_df, [(402, 4, 2, 400)])


def test_month_with_duplicate_fact_rows_is_written_in_bounded_tasks(
    spark, listed_archive, tmp_path, small_tasks
):
    marts = Marts(spark, listed_archive)
    fact = MonthlyFact(spark, str(tmp_path), materialize(marts.security_versions))
    fact.start(marts.archive.daily_market)
    rows_per_file = [
        row["count"]
        for row in fact.table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2400 and max(rows_per_file) <= 300


def assert_not_hash_partitioned_by_date(plan):
    assert re.search(r"hashpartitioning\(dm_s_symb#\d+, 12\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*dm_date", plan)


def test_top_correlations_shuffle_series_once_and_are_independent_of_block_size(
    spark, monkeypatch
):
    points_expr = "transform(sequence(0, 11), day -> struct(day, double(hash(id % 550, day)) AS value)) AS points"
    series_df = spark.range(600).selectExpr(
        "'all' AS pool", "string(id % 9) AS family", "string(id) AS name", points_expr
    )
    shuffled_row_counts = []
    original_spread_out = correlation.spread_out

    def spy_spread_out(tiles_df, *columns):
        shuffled_row_counts.append(tiles_df.count())
        return original_spread_out(tiles_df, *columns)

    monkeypatch.setattr(correlation, "spread_out", spy_spread_out)
    single_tile_rows = correlation.find_top_correlations(
        series_df, 3, min_shared_days=10
    ).collect()
    assert shuffled_row_counts == [600] and len(single_tile_rows) == 1800
    for block_size in (100, 400):
        assert_same_rows(
            correlation.find_top_correlations(series_df, 3, 10, block_size),
            single_tile_rows,
        )


def test_filter_bars_since_pushes_down_earliest_date(spark, listed_archive):
    bars_df = Archive(spark, listed_archive).daily_market
    schema = "dm_s_symb string, dm_date date"
    filtered_df = filter_bars_since(
        bars_df, frame(spark, [("S1", DAYS[28]), ("S2", DAYS[29])], schema)
    )
    assert re.search(
        r"Filter .*dm_date#\d+ >= 2020-04-29", get_physical_plan(filtered_df)
    )
    assert_same_rows(
        filtered_df.select("dm_s_symb", "dm_date"),
        [("S1", DAYS[28]), ("S1", DAYS[29]), ("S2", DAYS[29])],
    )
    assert filter_bars_since(bars_df, frame(spark, [], schema)).isEmpty()


def test_skew_handling_does_not_change_bar_quality_metrics(flooded_bars, monkeypatch):
    expected = price_bar_quality(flooded_bars).collect()
    monkeypatch.setattr(prices, "FLOOD_BARS", 100)
    assert_same_rows(price_bar_quality(flooded_bars), expected)
