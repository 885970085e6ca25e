"""Equi-joins with lookup and dimension tables, and row replication without a join.

No broadcast hints are used: Spark broadcasts a side only when its measured size is small,
and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapemart.operators.aggregates import ROW_COUNT
from tapemart.operators.skew import prepare_for_skew_join, spread_out

# Maximum number of copies of a row generated by a single explode.
COPIES_PER_CHUNK = 1024


def decode_with_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Replace the codes in ``column`` with their names from ``lookup_df``.

    Rows with an unknown code are dropped, and duplicate codes in the lookup table produce duplicate rows.
    """
    names_df = lookup_df.select(
        col(code_col).alias(column), col(name_col).alias("_name")
    )
    return df.join(names_df, column).drop(column).withColumnRenamed("_name", column)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key exists in ``other``. Handles hot keys on either side."""
    return df.join(
        prepare_for_skew_join(other.select(*keys).distinct()), list(keys), "left_semi"
    )


def join_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join a pre-aggregated fact to pre-aggregated dimensions, given as a mapping of join key to dimension.

    Each input has a ``row_count`` column with the number of source rows per aggregated row. The counts are
    multiplied, so duplicate keys get the same weight as in a plain join without the fan-out. The
    product is a double to avoid integer overflow.
    """
    for key, dimension in dimensions.items():
        joined = fact.join(
            prepare_for_skew_join(dimension.withColumnRenamed(ROW_COUNT, "_copies")),
            key,
        )
        fact = joined.withColumn(
            ROW_COUNT, expr(f"{ROW_COUNT} * double(_copies)")
        ).drop("_copies")
    return fact


def repeat_rows(df: DataFrame, count_expr: str, handle_skew: bool = True) -> DataFrame:
    """Repeat each row the number of times given by the SQL expression ``count_expr``.

    Counts up to ``COPIES_PER_CHUNK`` are exploded without a shuffle. Larger counts are split into chunks
    and repartitioned first, so that no single task writes all copies of a row. Callers that have
    ruled out such counts can skip that branch of the plan with ``handle_skew=False``.
    """
    counted_df = df.selectExpr("*", f"bigint({count_expr}) AS _times")
    if handle_skew:
        chunks = counted_df.filter(f"_times > {COPIES_PER_CHUNK}").withColumn(
            "_done", expr(f"explode(sequence(0, _times - 1, {COPIES_PER_CHUNK}))")
        )
        chunks = spread_out(chunks, *chunks.columns).withColumn(
            "_times", expr(f"least(_times - _done, {COPIES_PER_CHUNK})")
        )
        counted_df = counted_df.filter(f"_times <= {COPIES_PER_CHUNK}").unionByName(
            chunks.drop("_done")
        )
    return counted_df.selectExpr(
        "*", "explode(array_repeat(0, int(_times))) AS _copy"
    ).drop("_times", "_copy")
