"""Helpers for mitigating data skew caused by hot keys or high fan-out rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Number of rows a task can sort or aggregate in memory.
ROWS_PER_TASK = 750_000

_KEY_BUCKETS = 2**14
_PARTITION_COUNT_UPPER_BOUND = 2**24


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> Column | None:
    """Count rows per key and return a predicate for keys with more than ``threshold`` rows, or None if there are none.

    The predicate also matches the few keys that share a hash bucket with a hot key. Only bucket IDs
    are collected to the driver, so the result size is bounded regardless of the number of hot keys.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(f'string(`{key}`)' for key in keys)}), {_KEY_BUCKETS})"
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(expr(f"count(*) > {threshold} AS _crowded"))
        .filter("_crowded")
    )
    [(hot_buckets,)] = hot_keys_df.selectExpr(f"collect_set({bucket_expr})").collect()
    return (
        expr(f"{bucket_expr} IN ({', '.join(map(str, sorted(hot_buckets)))})")
        if hot_buckets
        else None
    )


def spread_out(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across the cluster before a step with high fan-out or a high per-row cost.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce them while small.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *columns)


def repartition_by_row_count(
    df: DataFrame, estimated_rows: int, *columns: str
) -> DataFrame:
    """Hash-partition into enough partitions to average at most ``ROWS_PER_TASK`` rows, given ``estimated_rows``.

    AQE sizes partitions by compressed bytes, a poor predictor of sort memory. The partition count is a
    multiple of ``spark.sql.shuffle.partitions``, so that each task of a bucketed write writes to a single bucket.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        shuffle_partitions
        * max(ceil(estimated_rows / ROWS_PER_TASK / shuffle_partitions), 1),
        *columns,
    )


def range_partition_by_row_count(
    df: DataFrame, estimated_rows: int, *columns: Column | str
) -> DataFrame:
    """Like :func:`repartition_by_row_count`, but by range, so a write partitioned by the first column creates few files."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(estimated_rows / ROWS_PER_TASK),
    )
    return df.repartitionByRange(num_partitions, *columns)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a DataFrame that may be skewed on that key.

    AQE splits a skewed join only if both sides come directly from a shuffle. Spark would otherwise reuse
    the aggregate's partitioning and send the hot key to a single task. The coalesce hides that
    partitioning from the planner without merging any partitions.
    """
    return aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
