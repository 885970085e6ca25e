"""Test point-in-time and interval overlap joins against brute-force results."""

import random
from datetime import datetime, time, timedelta

import pytest

from tapemart.operators.intervals import join_as_of, join_as_of_day, join_overlapping
from tests.compare import assert_same_rows
from tests.feeds import frame

BASE_TIMESTAMP = datetime(1969, 12, 20)
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, 999000)
MILLISECOND = timedelta(milliseconds=1)


def generate_random_versions(seed, count=150):
    """Generate overlapping validity intervals, from empty to open-ended, on both sides of the Unix epoch."""
    rng = random.Random(seed)
    versions = []
    for version_id in range(count):
        start = BASE_TIMESTAMP + rng.choice(
            [
                timedelta(days=rng.randrange(40)),
                timedelta(seconds=rng.randrange(40 * 86400)),
            ]
        )
        duration = timedelta(
            seconds=rng.choice(
                [0, 1, 2**9, 2**15, 2**21, rng.randrange(2 ** rng.randrange(1, 24))]
            )
        )
        end = rng.choice([start + duration - MILLISECOND] * 9 + [OPEN_END])
        versions.append((rng.choice(["a", "b", None]), version_id, start, end))
    return versions


def create_history_df(spark, versions, version_col="version"):
    schema = f"key string, {version_col} int, effective_timestamp timestamp_ntz, end_timestamp timestamp_ntz"
    return frame(spark, versions, schema)


def compute_expected_matches(probes, versions, how, to_timestamp=lambda as_of: as_of):
    for key, as_of in probes:
        matches = [
            v[1]
            for v in versions
            if key and as_of and v[0] == key and v[2] <= to_timestamp(as_of) <= v[3]
        ]
        yield from (
            (key, as_of, match) for match in matches or [None] * (how == "left")
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_as_of_join_matches_only_valid_versions(any_session, how):
    long_history = [
        ("long", *version[1:])
        for version in generate_random_versions(seed=5, count=400)
    ]
    versions = generate_random_versions(seed=1) + long_history
    boundaries = [
        (key, boundary)
        for key, _, *interval in versions
        for boundary in interval
        if boundary != OPEN_END
    ]
    boundary_probes = [
        (key, boundary + offset * MILLISECOND)
        for key, boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    probes = [
        *boundary_probes,
        *boundary_probes[:20],
        ("unknown", BASE_TIMESTAMP),
        ("a", None),
        ("a", OPEN_END),
    ]
    probes_df = frame(any_session, probes, "key string, at timestamp_ntz")
    joined_df = join_as_of(
        probes_df, create_history_df(any_session, versions), ["key"], "at", how
    )
    assert_same_rows(joined_df, compute_expected_matches(probes, versions, how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_as_of_day_join_matches_at_start_of_day(spark, how):
    versions = generate_random_versions(seed=2)
    probes = [
        (key, BASE_TIMESTAMP.date() + timedelta(offset))
        for key in ("a", "b", None)
        for offset in range(-2, 70)
    ]
    joined_df = join_as_of_day(
        frame(spark, probes, "key string, day date"),
        create_history_df(spark, versions),
        ["key"],
        "day",
        how,
    )
    assert_same_rows(
        joined_df,
        compute_expected_matches(
            probes, versions, how, lambda day: datetime.combine(day, time())
        ),
    )


def test_overlap_join_returns_each_pair_once_with_its_intersection(spark):
    left = generate_random_versions(seed=3)
    right = generate_random_versions(seed=4)
    joined_df = join_overlapping(
        create_history_df(spark, left, "one"),
        create_history_df(spark, right, "other"),
        ["key"],
    )
    intersections = [
        (a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if a[0] and a[0] == b[0]
    ]
    assert_same_rows(
        joined_df.select("one", "other", "effective_timestamp", "end_timestamp"),
        [row for row in intersections if row[2] <= row[3]],
    )


def test_as_of_join_avoids_cartesian_product_on_hot_key(cluster_like):
    """A naive join would compare 40 billion row pairs and would not finish."""
    probes_df = cluster_like.range(200_000).selectExpr(
        "0 AS key", "id", "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 SECOND AS at"
    )
    versions_df = probes_df.selectExpr(
        "key",
        "id AS version",
        "at AS effective_timestamp",
        "at + INTERVAL 999 MILLISECONDS AS end_timestamp",
    )
    joined_df = join_as_of(probes_df, versions_df, ["key"], "at")
    assert joined_df.selectExpr("count(*)", "count_if(id = version)").first() == (
        200_000,
        200_000,
    )


def test_as_of_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        join_as_of(spark.range(1), create_history_df(spark, []), ["key"], "at", "full")
