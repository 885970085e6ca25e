"""Tests for aggregations, lookup joins, row replication and diffs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from tapemart.operators.aggregates import average_by, keep_top_n_per_key, add_ranks
from tapemart.operators.changes import diff_row_counts, diff_by_key
from tapemart.operators.joins import (
    COPIES_PER_CHUNK,
    join_dimensions,
    decode_with_lookup,
    repeat_rows,
)
from tests.compare import assert_same_rows
from tests.feeds import frame


def test_weighted_average_ignores_nulls_but_counts_their_rows(spark):
    df = frame(
        spark,
        [("a", 1, 3), ("a", 5, 1), ("a", None, 9), (None, None, 2)],
        "key string, x int, w int",
    )
    assert_same_rows(
        average_by(df, ["key"], {"mean": "x"}, "w"), [("a", 13, 2.0), (None, 2, None)]
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    ranked_df = add_ranks(
        frame(spark, [(9,), (None,), (4,), (9,)], "x int"),
        {"rank": desc_nulls_last("x")},
    )
    assert_same_rows(ranked_df, [(9, 1), (9, 1), (4, 3), (None, 4)])


def test_top_n_rows_are_numbered_per_key(spark):
    df = frame(spark, [("a", 3), ("a", 1), ("a", 2), (None, 7)], "key string, x int")
    assert_same_rows(
        keep_top_n_per_key(df, ["key"], ["x"], 2),
        [("a", 1, 1), ("a", 2, 2), (None, 7, 1)],
    )


def test_lookup_drops_unmatched_rows_and_fans_out_on_duplicate_codes(spark):
    lookup_df = frame(
        spark,
        [("A", "one"), ("B", "two"), ("B", None), (None, "none")],
        "code string, label string",
    )
    df = frame(spark, [("A",), ("B",), ("a",), (None,)], "status string")
    assert_same_rows(
        decode_with_lookup(df, "status", lookup_df, "code", "label"),
        [("one",), ("two",), (None,)],
    )


def test_duplicate_dimension_keys_multiply_row_count(spark):
    fact_df = frame(spark, [(1, 1, 10), (2, 9, 10)], "a int, b int, row_count int")
    dimensions = {
        "a": frame(spark, [(1, 2), (2, 1)], "a int, row_count int"),
        "b": frame(spark, [(1, 3), (2, 1)], "b int, row_count int"),
    }
    assert_same_rows(join_dimensions(fact_df, dimensions), [(1, 1, 60.0)])


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [0, 1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 200 * COPIES_PER_CHUNK]
    repeated_df = repeat_rows(
        frame(spark, [(count,) for count in counts], "n int"), "n"
    )
    partition_counts_df = repeated_df.groupBy("n", spark_partition_id()).count()
    assert_same_rows(
        partition_counts_df.groupBy("n").sum("count"),
        [(count, count) for count in counts[1:]],
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < counts[-1] / 2


@pytest.fixture
def before_and_after(spark):
    before = [(1, None), (2, "old"), (3, "gone"), (5, "same")]
    after = [(1, None), (2, None), (4, "new"), (5, "same")]
    return frame(spark, before, "id int, x string"), frame(
        spark, after, "id int, x string"
    )


def test_diff_by_key_detects_inserts_updates_and_deletes(before_and_after):
    changes_df = diff_by_key(*before_and_after, ["id"])
    assert_same_rows(
        changes_df, [("update", 2, None), ("delete", 3, "gone"), ("insert", 4, "new")]
    )


def test_diff_row_counts_returns_nonzero_deltas(before_and_after):
    assert_same_rows(
        diff_row_counts(*before_and_after, ["x"]),
        [(None, 1), ("old", -1), ("gone", -1), ("new", 1)],
    )
