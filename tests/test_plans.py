"""Tests for the physical plan properties that scalability depends on."""

import pytest

from tapemart.operators import neighbours
from tapemart.operators.joins import semi_join
from tapemart.plans import marts, prices
from tapemart.registry import get_all_queries
from tapemart.session import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, operator_name):
    """Count the operators with the given name in a formatted plan."""
    return sum(
        line.split(") ")[-1].strip() == operator_name
        for line in plan.splitlines()
        if line.startswith("(")
    )


@pytest.mark.parametrize(
    "name", ["bronze_financial", "finwire_rejects", "price_line_rejects"]
)
def test_parsing_does_not_shuffle(spark, odd_archive, plan_of, name):
    assert "Exchange" not in plan_of(get_all_queries()[name](spark, odd_archive))


@pytest.mark.parametrize(
    "name",
    [
        "silver_daily_market",
        "market_52_week_calendar",
        "rolling_extremes",
        "daily_returns",
    ],
)
def test_skewed_bars_are_preaggregated_and_windows_share_one_shuffle(
    spark, odd_archive, plan_of, monkeypatch, name
):
    unskewed_plan = plan_of(get_all_queries()[name](spark, odd_archive))
    assert (nodes(unskewed_plan, "Exchange"), nodes(unskewed_plan, "Sort")) == (1, 1)
    assert "Join" not in unskewed_plan
    assert "PushedFilters: [IsNotNull(dm_s_symb), IsNotNull(dm_date)]" in unskewed_plan

    monkeypatch.setattr(prices, "FLOOD_BARS", 500)
    skewed_plan = plan_of(get_all_queries()[name](spark, odd_archive))
    assert skewed_plan.index("partial_max") < skewed_plan.index(") Exchange")
    assert (nodes(skewed_plan, "Exchange"), nodes(skewed_plan, "Sort")) == (2, 3)
    assert "Join" not in skewed_plan
    assert "PushedFilters: [IsNotNull(dm_s_symb), IsNotNull(dm_date)]" in skewed_plan


def test_scans_prune_unused_columns(spark, odd_archive, plan_of):
    gaps_df = get_all_queries()["price_gaps"](spark, odd_archive)
    assert "ReadSchema: struct<dm_date:date,dm_s_symb:string>" in plan_of(gaps_df)
    assert "ReadSchema: struct<line:string>" in plan_of(
        get_all_queries()["bronze_company"](spark, odd_archive)
    )


def test_semi_join_uses_skew_join_for_hot_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    matched_df = semi_join(df, df.filter("id < 25"), ["key"])
    assert len(matched_df.collect()) == 45_003
    assert "SortMergeJoin(skew=true)" in plan_of(matched_df)


@pytest.mark.parametrize("crowded_rows", [10**6, 30])
def test_filings_are_parsed_once_and_versioned_in_one_shuffle(
    spark, odd_archive, plan_of, monkeypatch, crowded_rows
):
    monkeypatch.setattr(neighbours, "CROWDED_ROWS", crowded_rows)
    materialized_plans = []
    monkeypatch.setattr(
        marts,
        "materialize",
        lambda df, _: materialized_plans.append(plan_of(df)) or materialize(df),
    )
    plan = plan_of(get_all_queries()["silver_financials"](spark, odd_archive))
    assert (
        sum("= FIN)" in upstream_plan for upstream_plan in materialized_plans) == 1
        and "finwire" not in plan
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert (
        sum(
            "liabilities" in exchange and "hashpartitioning(company_id" in exchange
            for exchange in exchanges
        )
        == 1
    )
    assert ("_slice" in plan) == (crowded_rows == 30)
