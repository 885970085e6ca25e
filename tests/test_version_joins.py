"""Tests that bars are sorted once for rolling extremes and not re-sorted for joins to SCD Type 2 versions."""

import re

import pytest

from tapemart.registry import get_all_queries
from tests.test_scaling import get_physical_plan


def assert_bars_sorted_once(plan):
    as_of_join_types = re.findall(r"(\w+Join) .*dm_date#\d+ >=", plan)
    assert set(as_of_join_types) == {"ShuffledHashJoin"}
    assert plan.count("Sort [dm_s_symb#") == 1


@pytest.mark.parametrize(
    "name",
    [
        "price_earnings_daily",
        "surrogate_key_collisions",
    ],
)
def test_as_of_join_does_not_sort_bars_again(cluster_like, odd_archive, name):
    assert_bars_sorted_once(
        get_physical_plan(get_all_queries()[name](cluster_like, odd_archive))
    )


def test_yield_sketch_partition_count_scales_with_bar_count(
    cluster_like, odd_archive, monkeypatch
):
    monkeypatch.setattr("tapemart.operators.skew.ROWS_PER_TASK", 100)
    plan = get_physical_plan(
        get_all_queries()["approx_yield_quantiles"](cluster_like, odd_archive)
    )
    sketch_partitions, extremes_partitions = map(
        int, re.findall(r"hashpartitioning\(dm_s_symb#\d+, (\d+)\)", plan)
    )
    assert (
        sketch_partitions
        == extremes_partitions
        > int(cluster_like.conf.get("spark.sql.shuffle.partitions"))
    )
