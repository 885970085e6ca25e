"""Test column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tapemart.functions import parsing
from tapemart.functions.keys import surrogate_key, version_surrogate_key
from tapemart.functions.market import (
    SECURITY_STATUSES,
    decode_codes,
    dividend_yield,
    is_low_grade,
)
from tapemart.functions.times import (
    epoch_seconds,
    ceil_to_date,
    format_timestamp,
    weekdays_between,
)
from tests.feeds import frame


def evaluate_column(spark, column, values, data_type="string"):
    """Evaluate ``column`` for each of ``values``, supplied as the input column ``x``."""
    return [
        row[0]
        for row in frame(spark, [(value,) for value in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parsing.to_integer,
            {"0042": 42, "+7": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1},
            ["", "1.0", "1e3", "9223372036854775808", "\t1", "1\n", "٣", "+", "1L"],
        ),
        (
            parsing.to_decimal,
            {
                "5": 5.0,
                "5.": 5.0,
                "-.5": -0.5,
                "1.25E3": 1250.0,
                "1e-2": 0.01,
                "1e308": 1e308,
                "1e-999": 0.0,
            },
            [
                "",
                ".",
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "1d",
                "0x1p3",
                "1,5",
                "1e",
                "1\N{LINE SEPARATOR}",
            ],
        ),
        (
            parsing.to_compact_date,
            {
                "19990315": date(1999, 3, 15),
                "20200229": date(2020, 2, 29),
                "15821010": date(1582, 10, 10),
            },
            ["", "20200230", "20210229", "20201301", "00000101", "2020011", "2020-1-1"],
        ),
        (
            parsing.to_iso_date,
            {"0001-01-01": date(1, 1, 1), "9999-12-31": date(9999, 12, 31)},
            [
                "2020-1-5",
                "2020-02-30",
                "2020",
                "2020-01-05T00",
                "0000-01-01",
                "+2020-01-05",
            ],
        ),
        (
            parsing.to_posting_time,
            {
                "20210314-023000": datetime(2021, 3, 14, 2, 30),
                "20201231-235959": datetime(2020, 12, 31, 23, 59, 59),
            },
            [
                "20200101-240000",
                "20200101-235960",
                "20200230-120000",
                "20200101 120000",
                "20200101-1200",
            ],
        ),
    ],
)
def test_parsers_accept_only_feed_formats(spark, ansi, parse, valid, invalid):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {**valid, **dict.fromkeys([*invalid, None])}
    assert (
        dict(zip(expected, evaluate_column(session, parse(col("x")), expected)))
        == expected
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    texts = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}"]
    assert evaluate_column(spark, parsing.is_blank(col("x")), texts) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_timestamp_functions_ignore_session_dst_gap(spark):
    timestamps = [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 15),
        datetime(9999, 12, 30, 23, 59, 59, 500000),
    ]
    epoch = datetime(1970, 1, 1)
    assert evaluate_column(
        spark, format_timestamp("x"), timestamps, "timestamp_ntz"
    ) == [ts.isoformat(" ", "milliseconds") for ts in timestamps]
    assert evaluate_column(spark, epoch_seconds("x"), timestamps, "timestamp_ntz") == [
        (ts - epoch) // timedelta(seconds=1) for ts in timestamps
    ]
    assert evaluate_column(spark, ceil_to_date("x"), timestamps, "timestamp_ntz") == [
        date(2021, 3, 15)
    ] * 2 + [date.max]


def test_weekdays_between_matches_brute_force(spark):
    days = [date(1969, 12, 22) + timedelta(offset) for offset in range(24)]
    pairs = [(start, end) for start in days for end in days if start < end]
    counts_df = frame(spark, pairs, "a date, b date").select(
        "*", weekdays_between(col("a"), col("b"))
    )
    for start, end, count in counts_df.collect():
        assert count == sum(start < day < end and day.weekday() < 5 for day in days)


def test_surrogate_keys_are_stable_and_distinguish_null_from_empty_string(spark):
    version_df = frame(
        spark,
        [("0000000001", datetime(2020, 1, 1, 9))],
        "id string, effective_timestamp timestamp_ntz",
    )
    assert (
        version_df.select(version_surrogate_key("id")).first()[0]
        == "6532400cb8baf9de5ac4e2be84179fb0"
    )
    key_for_null, key_for_empty = evaluate_column(
        spark, surrogate_key(col("x"), lit(1)), [None, ""]
    )
    assert key_for_null is not None and key_for_null != key_for_empty


def test_decode_codes_is_low_grade_and_dividend_yield(spark):
    x = col("x")
    assert evaluate_column(
        spark, decode_codes(x, SECURITY_STATUSES), ["INAC", "actv", None]
    ) == ["Inactive", None, None]
    assert (
        evaluate_column(
            spark, is_low_grade(x), ["BB+", "D", "BBB-", "bb+", "BB  ", None]
        )
        == [True] * 2 + [False] * 4
    )
    assert evaluate_column(
        spark, dividend_yield(lit(2.0), x), [10.0, 0.0, None], "double"
    ) == [0.002, None, None]
