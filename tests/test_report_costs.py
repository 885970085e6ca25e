"""Tests for report optimizations: shuffling each bar once and pruning unused company columns."""

from datetime import date

import pytest

from tapemart.plans import gold, marts
from tests.compare import assert_same_rows
from tests.feeds import (
    make_company_line,
    make_security_line,
    make_upload_rows,
    write_archive,
)


def test_daily_fact_is_identical_whether_version_join_or_extremes_run_first(
    spark, odd_archive
):
    star_schema = marts.Marts(spark, odd_archive)
    assert_same_rows(
        star_schema.daily_fact,
        gold.fact_market_daily(star_schema.market, star_schema.security_versions),
    )


def test_pre_listing_bar_affects_extremes_but_is_excluded_from_fact(spark, tmp_path):
    lines = [
        make_company_line("20200101-090000", "Acme", "1"),
        make_security_line("20200401-093000", "A", "1"),
    ]
    bars = [
        (date(2020, 4, 1), "A", 5.0, 9.0, 1.0, 1.0),
        (date(2020, 4, 2), "A", 5.0, 6.0, 4.0, 1.0),
    ]
    archive_path = write_archive(
        tmp_path, finwire=make_upload_rows("wire.txt", 1, lines), daily_market=bars
    )
    fact_df = marts.Marts(spark, archive_path).daily_fact.select(
        "sk_date_id", "fifty_two_week_high", "fifty_two_week_low"
    )
    assert_same_rows(fact_df, [(date(2020, 4, 2), 9.0, 1.0)])


def test_pruned_company_dimension_preserves_versions_and_effective_names(
    spark, odd_archive
):
    full_df = marts.Marts(spark, odd_archive).dim_company
    pruned_df = marts.Marts(
        spark, odd_archive, company_attributes=["industry", "sp_rating"]
    ).dim_company
    for columns in (
        ["status", "name", "string(end_timestamp)"],
        ["industry", "sp_rating", "is_lowgrade"],
    ):
        assert_same_rows(
            pruned_df.selectExpr("sk_company_id", *columns),
            full_df.selectExpr("sk_company_id", *columns),
        )
