"""Grouped aggregation and ranking. Each operator reduces rows map-side before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from tapemart.session import materialize

ROW_COUNT = "row_count"


def keep_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the maximum row per key, comparing the ``order_by`` columns lexicographically with nulls lowest.

    Returns the key and ordering columns, plus the row count per key in a column named ``count_as``, if given.
    This is an aggregation, so it also works on streaming DataFrames.
    """
    counts = [F.count("*").alias(count_as)] if count_as else []
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("_kept"), *counts)
    return max_rows.select("*", "_kept.*").drop("_kept")


def build_weighted_means(
    measures: Mapping[str, str], weight: str = "1"
) -> list[Column]:
    """Build aggregate expressions for ``row_count`` and the named means, counting each row ``weight`` times.

    ``measures`` maps output names to input columns, and ``weight`` is a SQL expression. Nulls are ignored.
    """
    means = [
        f"try_divide(sum(double(`{column}`) * ({weight})), sum(if(`{column}` IS NULL, 0, {weight}))) AS `{name}`"
        for name, column in measures.items()
    ]
    return [expr(aggregate) for aggregate in (f"sum({weight}) AS {ROW_COUNT}", *means)]


def average_by(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates from :func:`build_weighted_means`."""
    return df.groupBy(*keys).agg(*build_weighted_means(measures, weight))


def add_ranks(report: DataFrame, orderings: Mapping[str, Column]) -> DataFrame:
    """Add a global rank column for each ordering; ties share a rank and leave a gap.

    Ranking runs in a single partition, so use this on aggregated reports rather than detail rows.
    """
    return report.withColumns(
        {
            name: rank().over(Window.orderBy(order)).cast("bigint")
            for name, order in orderings.items()
        }
    )


def keep_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Keep the top ``count`` rows per key and add their row number as ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= count).withColumn(
        "place", col("place").cast("bigint")
    )


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``. Keys must not be null.

    To avoid sorting a whole group in one task, rows are range-partitioned and offset by per-partition counts.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*keys)
    range_size = col("count")
    preceding_rows = F.sum(range_size).over(group_window.orderBy("_range")) - range_size
    offsets = partitioned.groupBy(*keys, "_range").count()
    offsets = offsets.select(
        *keys,
        "_range",
        preceding_rows.alias("_before"),
        F.sum(range_size).over(group_window).alias("group_size"),
    )
    position = (
        col("_before")
        + row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order_by))
        - 1
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns, position.alias("position"), "group_size"
    )
