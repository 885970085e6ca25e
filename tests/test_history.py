"""Test SCD2 history and window operators against brute-force results, with and without hot-key splitting."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, spark_partition_id

from tapemart.operators import neighbours
from tapemart.operators.history import (
    build_scd2_history,
    merge_scd2_history,
    expand_to_daily_snapshots,
    collapse_unchanged_versions,
)
from tapemart.operators.neighbours import (
    WindowOrdering,
    with_trailing_sum,
    with_lag_lead,
)
from tests.compare import assert_same_rows
from tests.faults import simulate_shuffle_loss
from tests.feeds import frame

RECORDS_SCHEMA = "id string, state int, effective_timestamp timestamp_ntz"
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, 999000)
MILLISECOND = timedelta(milliseconds=1)


@pytest.fixture(params=[10_000, 200, 2], ids=["whole keys", "slices", "floods"])
def crowded_rows(request, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED_ROWS", request.param)


def nulls_first_sort_key(*values):
    return [(value is not None, value) for value in values]


def generate_skewed_records(seed, count=900):
    """Generate records where a third have a null key, plus 150 duplicates of one null-key record."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 20)
    timestamps = [
        start + timedelta(seconds=rng.randrange(9 * 3600)) for _ in range(120)
    ]
    rows = [
        (rng.choice([None, "a", "b"]), rng.choice([None, 1, 2]), rng.choice(timestamps))
        for _ in range(count)
    ]
    rows += [(None, 1, max(timestamps))] * 150 + [("single", None, start)]
    rng.shuffle(rows)
    return rows


def compute_expected_versions(rows):
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first_sort_key(row[0], row[2], row[1])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        *expired, current = history = list(group)
        yield from (
            (*row, next_row[2] - MILLISECOND, False)
            for row, next_row in zip(expired, history[1:])
        )
        yield (*current, OPEN_END, True)


def test_scd2_history_matches_brute_force(any_session, crowded_rows):
    rows = generate_skewed_records(seed=1)
    assert_same_rows(
        build_scd2_history(frame(any_session, rows, RECORDS_SCHEMA), ["id"]),
        compute_expected_versions(rows),
    )


def test_skewed_history_is_recomputed_correctly_after_shuffle_loss(
    cluster_like, crowded_rows
):
    rows = generate_skewed_records(seed=5)
    history_df = build_scd2_history(frame(cluster_like, rows, RECORDS_SCHEMA), ["id"])
    history_df.collect()
    simulate_shuffle_loss(cluster_like)
    assert_same_rows(history_df, compute_expected_versions(rows))


def test_hot_key_is_spread_across_partitions(cluster_like):
    hot_key_df = cluster_like.range(60_000, numPartitions=24).selectExpr(
        "'hot' AS id",
        "TIMESTAMP_NTZ '2020-01-01' + if(id % 2 = 0, 0, id) * INTERVAL 10 SECONDS AS effective_timestamp",
    )
    history_df = build_scd2_history(hot_key_df, ["id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        history_df.groupBy("task")
        .agg(F.count("*").alias("rows"), count_if("is_current").alias("current"))
        .collect()
    )
    assert sum(stats.current for stats in partition_stats) == 1
    assert max(stats.rows for stats in partition_stats) < 0.4 * 60_000


def test_merging_late_records_rebuilds_only_affected_keys(spark):
    existing_rows = generate_skewed_records(seed=2, count=60)
    late_rows = [("a", 7, datetime(1969, 12, 31, 23)), ("new", 1, datetime(2020, 1, 1))]
    merged_df = merge_scd2_history(
        build_scd2_history(frame(spark, existing_rows, RECORDS_SCHEMA), ["id"]),
        frame(spark, late_rows, RECORDS_SCHEMA),
        ["id"],
    )
    assert_same_rows(
        merged_df,
        compute_expected_versions(
            [row for row in existing_rows + late_rows if row[0] in ("a", "new")]
        ),
    )


@pytest.mark.parametrize("stretch_length", [1, 5, 40])
def test_lag_lead_crosses_bucket_boundaries_and_preserves_nulls(
    any_session, monkeypatch, stretch_length
):
    monkeypatch.setattr(neighbours, "CROWDED_ROWS", 100)
    rng = random.Random(3)
    rows = [
        (0, position, rng.choice([None, position]))
        for position in sorted(rng.sample(range(400), 150))
    ]
    ordering = WindowOrdering(
        ["key"], ["position"], [floor(col("position") / stretch_length)]
    )
    offsets = {"back_3": -3, "back_1": -1, "ahead_2": 2}
    actual_df = with_lag_lead(
        frame(any_session, rows, "key int, position int, x int"),
        ordering,
        col("x"),
        offsets,
    )
    values = dict(enumerate(row[2] for row in rows))
    expected = [
        (*row, *[values.get(i + offset) for offset in offsets.values()])
        for i, row in enumerate(rows)
    ]
    assert_same_rows(actual_df, expected)


def test_trailing_sum_includes_duplicates_and_excludes_current_row(
    any_session, crowded_rows
):
    amounts = [1, 2, 3, 4, 5, 6] + [7] * 40 + [30, 31, 31]
    rows = [(0, amount) for amount in random.Random(4).sample(amounts, len(amounts))]
    ordering = WindowOrdering(
        ["key"], ["amount"], [floor(col("amount") / 5)], ties=["amount"]
    )
    actual_df = with_trailing_sum(
        frame(any_session, rows, "key int, amount int"), ordering, "amount", 4, "total"
    )
    assert_same_rows(
        actual_df,
        [
            (0, x, sum(amounts[max(0, i - 4) : i]), amounts[i + 1 : i + 2] != [x])
            for i, x in enumerate(amounts)
        ],
    )


def test_collapse_merges_consecutive_equal_versions_and_skips_empty_intervals(spark):
    days = [datetime(2020, 1, day) for day in (1, 2, 3, 3, 4, 5)]
    history_df = build_scd2_history(
        frame(spark, zip("aaaaaa", [5, 5, 1, 5, None, 5], days), RECORDS_SCHEMA), ["id"]
    )
    assert_same_rows(
        collapse_unchanged_versions(history_df, ["id"], "state").select(
            "state", "previous", "effective_timestamp", "end_timestamp"
        ),
        [
            (5, None, days[0], days[4] - MILLISECOND),
            (None, 5, days[4], days[5] - MILLISECOND),
            (5, None, days[5], OPEN_END),
        ],
    )


def test_daily_snapshots_use_state_as_of_midnight(spark):
    records = [("a", 1, datetime(2020, 1, 1)), ("a", 2, datetime(2020, 4, 1, 9))]
    history_df = build_scd2_history(frame(spark, records, RECORDS_SCHEMA), ["id"])
    days = [
        date(2019, 10, 1),
        date(2020, 1, 1),
        date(2020, 4, 1),
        date(2020, 4, 1),
        date(2020, 7, 1),
        None,
    ]
    snapshots_df = expand_to_daily_snapshots(
        history_df, frame(spark, [(day,) for day in days], "day date")
    )
    assert_same_rows(
        snapshots_df.select("day", "state"), [(days[1], 1), (days[2], 1), (days[4], 2)]
    )
