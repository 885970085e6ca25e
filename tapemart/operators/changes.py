"""Diff two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, struct

from tapemart.operators.skew import repartition_by_row_count


def diff_row_counts(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each combination of ``columns`` whose row count changed, for tables without a key.

    ``row_change`` is the count after minus the count before. Comparison is null-safe.
    """
    signed_dfs = [
        df.select(*columns, lit(sign).alias("_sign"))
        for df, sign in ((before, -1), (after, 1))
    ]
    return (
        signed_dfs[0]
        .union(signed_dfs[1])
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("row_change"))
        .filter("row_change != 0")
    )


def summarize_changes(
    before: DataFrame, after: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_removed``, ``rows_added`` and ``rows_after``.

    An updated row counts as both removed and added.

    For large stored tables, ``by`` can give partition keys that define small groups of similar rows. Each group
    is shuffled together, which compresses well, and is compared in a task of bounded size instead of being
    held in memory by the scan tasks.
    """
    combined = before.withColumn("_is_old", lit(True)).union(
        after.withColumn("_is_old", lit(False))
    )
    group_columns = [f"_group_{i}" for i in range(len(by))]
    if group_columns:
        combined = repartition_by_row_count(
            combined.select("*", *by).toDF(*combined.columns, *group_columns),
            combined.count(),
            *group_columns,
        )
    count_exprs = [
        F.expr("count_if(_is_old) AS _old"),
        F.expr("count_if(NOT _is_old) AS _new"),
    ]
    row_counts = (
        combined.groupBy(*group_columns, *before.columns)
        .agg(*count_exprs)
        .withColumn("_kept", least("_old", "_new"))
    )
    total_exprs = {
        "before": "_old",
        "removed": "_old - _kept",
        "added": "_new - _kept",
        "after": "_new",
    }
    return row_counts.selectExpr(
        *[
            f"coalesce(sum({expr}), 0) AS rows_{name}"
            for name, expr in total_exprs.items()
        ]
    )


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changed rows of a keyed table, with a leading ``change`` column: insert, update or delete.

    Deletes carry the old values; inserts and updates carry the new ones. Row comparison is null-safe.
    """
    row = struct(*after.columns)
    joined = before.select(*keys, row.alias("old")).join(
        after.select(*keys, row.alias("new")), list(keys), "full"
    )
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
    )
    changed_rows = joined.filter("NOT old <=> new").select(
        change_type, coalesce("new", "old").alias("row")
    )
    return changed_rows.select("change", "row.*")
