"""Incremental refresh of the month-partitioned market fact table for batches with no dimension changes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from tapemart import schemas
from tapemart.incremental.prices import DeduplicatedBarTable
from tapemart.operators.changes import diff_row_counts
from tapemart.operators.skew import (
    range_partition_by_row_count,
    repartition_by_row_count,
)
from tapemart.plans import gold
from tapemart.plans.prices import DAY, SYMBOL, build_52_week_rows
from tapemart.session import materialize
from tapemart.sources.tables import INITIAL_STEP, MonthPartitionedTable


class MonthlyFact:
    """The published fact table, partitioned by month.

    ``security_versions`` is the security dimension joined with filing counts. It is read several
    times, so it should be materialized.
    """

    def __init__(
        self, spark: SparkSession, root: str, security_versions: DataFrame
    ) -> None:
        self._versions = security_versions
        self.bars = DeduplicatedBarTable(spark, root)
        self.table = MonthPartitionedTable(
            spark, f"{root}/fact_market_history", schemas.MARKET_FACT, "sk_date_id"
        )

    def _facts(self, market: DataFrame) -> DataFrame:
        return gold.fact_market_history(market, self._versions)

    def _store(
        self,
        step: int,
        facts: DataFrame,
        estimated_rows: int,
        clear: Collection[date] = (),
    ) -> None:
        """Write facts, sizing tasks by row count. Duplicates compress so well that sizing by bytes would overload a task."""
        partitioned_facts = range_partition_by_row_count(
            facts, estimated_rows, trunc("sk_date_id", "month"), "sk_security_id"
        )
        self.table.replace(step, partitioned_facts, clear, arranged=True)

    def _by_security(self, months: Collection[date]) -> DataFrame:
        stored_facts = self.table.read(months)
        return repartition_by_row_count(
            stored_facts, stored_facts.count(), "sk_security_id"
        )

    def start(self, daily_market: DataFrame) -> None:
        """Run the initial load of the fact table from the existing market data."""
        if self.table.has(INITIAL_STEP):
            return
        self.bars.add(INITIAL_STEP, daily_market)
        bars = self.bars.table.read(through=INITIAL_STEP)
        [(avg_fanout,)] = self._versions.selectExpr(
            f"coalesce(avg({gold.FACT_REPEAT_COUNT_EXPR}), 1)"
        ).collect()
        self._store(
            INITIAL_STEP,
            self._facts(build_52_week_rows(bars)),
            round(bars.count() * avg_fanout),
        )

    def refresh(self, batch_no: int, new_bars: DataFrame) -> None:
        """Overwrite the month partitions in which ``new_bars`` changes any row.

        Only the rows that the new bars can affect are recomputed and compared with the stored rows.
        """
        if self.table.has(batch_no):
            return
        self.bars.add(batch_no, new_bars)
        start_dates = self.bars.delivered.read_step(batch_no)
        recomputed_facts = materialize(
            self._facts(self.bars.revised_52_week_rows(start_dates)), "fresh_facts"
        )
        affected_ranges = self._versions.join(start_dates, col("symbol") == col(SYMBOL))
        affected_ranges = affected_ranges.selectExpr(
            "sk_security_id AS _security", f"{DAY} AS _since"
        )
        is_affected = expr("sk_security_id = _security AND sk_date_id >= _since")

        first_month = min(self.bars.table.months_of(start_dates), default=date.max)
        candidate_months = [
            month for month in self.table.partitions() if month >= first_month
        ]
        stale_facts = self._by_security(candidate_months).join(
            affected_ranges, is_affected, "left_semi"
        )
        changed_months = self.table.months_of(
            diff_row_counts(stale_facts, recomputed_facts, self.table.columns)
        )
        unaffected_facts = self._by_security(changed_months).join(
            affected_ranges, is_affected, "left_anti"
        )
        facts = unaffected_facts.unionByName(
            recomputed_facts.filter(trunc("sk_date_id", "month").isin(changed_months))
        )
        self._store(
            batch_no,
            facts,
            self.table.read(changed_months).count() + recomputed_facts.count(),
            clear=changed_months,
        )

    def refresh_report(self, batch_no: int) -> DataFrame:
        """Return each month's row count before and after a refresh, and whether its partition was overwritten."""
        old_partitions = self.table.partitions(batch_no - 1)
        new_partitions = self.table.partitions(batch_no)
        replaced_months = [
            month
            for month, folder in new_partitions.items()
            if folder != old_partitions.get(month)
        ]
        before = self.table.read(through=batch_no - 1).selectExpr(
            "sk_date_id", "true AS is_old"
        )
        after = self.table.read(through=batch_no).selectExpr(
            "sk_date_id", "false AS is_old"
        )
        return (
            before.union(after)
            .groupBy(trunc("sk_date_id", "month").alias("month_start"))
            .agg(
                expr("count_if(is_old) AS rows_before"),
                expr("count_if(NOT is_old) AS rows_after"),
            )
            .withColumn("replaced", col("month_start").isin(replaced_months))
        )
