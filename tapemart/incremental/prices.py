"""Incremental updates to the price bar tables and the 52-week table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    isnull,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from tapemart import schemas
from tapemart.operators.changes import diff_by_key
from tapemart.plans import bronze
from tapemart.plans.prices import (
    DAY,
    LOOKBACK_BARS,
    MARKET_COLUMNS,
    SYMBOL,
    daily_bars,
    build_52_week_rows,
    clean_bars,
    with_52_week_extremes,
)
from tapemart.session import materialize, run_concurrently
from tapemart.sources.archive import with_batch_no
from tapemart.sources.tables import (
    INITIAL_STEP,
    AppendTable,
    KeyedTable,
    MonthPartitionedTable,
)

_BAR_COUNTS_SCHEMA = f"{SYMBOL} string, month date, count bigint"


def get_earliest_dates(bars: DataFrame) -> DataFrame:
    """Return each symbol's earliest date in ``bars``. These bars cannot affect rows before that date."""
    return bars.dropna(subset=[SYMBOL, DAY]).groupBy(SYMBOL).agg(F.min(DAY).alias(DAY))


def filter_bars_since(bars: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Keep bars on or after their symbol's start date. Bars before all start dates are dropped before the shuffle."""
    [(min_unix_date,)] = start_dates.select(unix_date(F.min(DAY))).collect()
    recent_bars = bars.filter(col(DAY) >= date_from_unix_date(lit(min_unix_date)))
    bounds = start_dates.selectExpr(f"{SYMBOL} AS _symbol", f"{DAY} AS _since")
    return recent_bars.join(
        bounds, expr(f"{SYMBOL} = _symbol AND {DAY} >= _since"), "left_semi"
    )


class DeduplicatedBarTable:
    """All ingested bars, deduplicated to one per symbol and day and partitioned by month.

    A second table holds bar counts per symbol and month. It identifies the partitions that a 52-week
    window spans without scanning any bars, regardless of how long trading in the symbol was halted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.delivered = AppendTable(
            spark, f"{root}/delivered_days", f"{SYMBOL} string, {DAY} date"
        )
        self.table = MonthPartitionedTable(
            spark, f"{root}/final_bars", schemas.BARS, DAY
        )
        self._counts = KeyedTable(
            spark, f"{root}/bar_counts", _BAR_COUNTS_SCHEMA, [SYMBOL, "month"]
        )

    def add(self, step: int, bars: DataFrame) -> None:
        """Merge a batch into its month partitions and record each symbol's earliest date in ``delivered``."""
        if self.delivered.has(step):
            return
        new_bars = clean_bars(bars).select(*self.table.columns)
        if step != INITIAL_STEP:
            # The initial load reads a stored table, whereas later batches may still need parsing.
            new_bars = materialize(new_bars, "delivered_bars")
        months = self.table.months_of(new_bars)
        self.table.replace(
            step,
            daily_bars(self.table.read(months).union(new_bars), by="month"),
            arranged=True,
        )
        counts = (
            self.table.read(months)
            .groupBy(SYMBOL, trunc(DAY, "month").alias("month"))
            .count()
        )
        self._counts.upsert(step, counts)
        self.delivered.append(step, get_earliest_dates(new_bars))

    def revised_52_week_rows(self, start_dates: DataFrame) -> DataFrame:
        """Recompute the 52-week rows for each symbol in ``start_dates`` from its start date onward.

        Only the month partitions needed for those rows' lookback windows are read.
        """
        monthly_counts = self._counts.read().join(
            start_dates.withColumnRenamed(DAY, "_since"), SYMBOL
        )
        lookback_counts = monthly_counts.withColumn(
            "count", expr("if(month < trunc(_since, 'month'), count, 0)")
        )
        later_bar_count = expr(
            f"sum(count) OVER (PARTITION BY {SYMBOL} ORDER BY month DESC) - count"
        )
        required_months = lookback_counts.withColumn("nearer", later_bar_count).filter(
            col("nearer") < LOOKBACK_BARS
        )
        bound_aggs = [F.min("month").alias("_from"), F.min("_since").alias("_since")]
        # Materialize the bounds so Spark knows their size and can apply them before shuffling the bars.
        bounds = materialize(
            required_months.groupBy(SYMBOL).agg(
                *bound_aggs, collect_set("month").alias("_months")
            ),
            "starts",
        )
        bars = self.table.read(
            self.table.months_of(bounds.select(explode("_months").alias(DAY)))
        )
        required_bars = (
            bars.join(bounds.drop("_months"), SYMBOL)
            .filter(f"{DAY} >= _from")
            .drop("_from")
        )
        return (
            with_52_week_extremes(required_bars)
            .filter(f"has_extreme_dates AND {DAY} >= _since")
            .select(*MARKET_COLUMNS)
        )


class BarTable:
    """Table with one bar per symbol and day, where the latest batch takes precedence regardless of volume.

    ``origin`` records whether a bar was kept from the initial load, replaced an initial bar, or was inserted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.table = MonthPartitionedTable(
            spark,
            f"{root}/bars",
            f"{schemas.BARS}, batch_no bigint, origin string",
            DAY,
        )
        self.quarantine = AppendTable(spark, f"{root}/rejects", schemas.REJECTS)

    def start(self, daily_market: DataFrame) -> None:
        """Run the initial load of deduplicated bars from the existing market data."""
        bars = daily_bars(daily_market).selectExpr(
            "*", "bigint(NULL) AS batch_no", "'kept' AS origin"
        )
        self.table.replace(INITIAL_STEP, bars)

    def load(self, batch_no: int, lines: DataFrame) -> None:
        """Quarantine a batch's malformed price lines and upsert the valid bars."""
        run_concurrently(
            self._spark,
            partial(self.quarantine.append, batch_no, bronze.price_line_rejects(lines)),
            partial(self.upsert, batch_no, bronze.parse_price_bars(lines)),
        )

    def upsert(self, batch_no: int, bars: DataFrame) -> None:
        """Upsert a batch of bars, reading and writing only the affected month partitions."""
        if self.table.has(batch_no):
            return
        new_bars = materialize(
            with_batch_no(daily_bars(bars), batch_no), "delivered_bars"
        )
        existing_bars = self.table.read(self.table.months_of(new_bars)).select(
            SYMBOL, DAY, struct("*").alias("old")
        )
        joined = existing_bars.join(new_bars, [SYMBOL, DAY], "full")
        joined = joined.withColumn(
            "origin", expr("if(old.origin != 'inserted', 'replaced', 'inserted')")
        )
        merged_row = when(isnull("batch_no"), col("old")).otherwise(
            struct(*self.table.columns)
        )
        self.table.replace(
            batch_no, joined.select(merged_row.alias("row")).select("row.*")
        )


class FiftyTwoWeekTable:
    """52-week high/low table with a per-batch change log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.bars = DeduplicatedBarTable(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/market_52_week", schemas.MARKET_52_WEEK, [SYMBOL], since=DAY
        )
        self.change_log = AppendTable(
            spark, f"{root}/market_changes", f"change string, {schemas.MARKET_52_WEEK}"
        )

    def start(self, daily_market: DataFrame) -> None:
        """Run the initial load of the 52-week table from the existing market data."""
        self.bars.add(INITIAL_STEP, daily_market)
        market = build_52_week_rows(self.bars.table.read(through=INITIAL_STEP))
        self.table.replace(
            INITIAL_STEP, self.bars.delivered.read_step(INITIAL_STEP), market
        )

    def update(self, batch_no: int, new_bars: DataFrame) -> None:
        """Replace each symbol's rows from its earliest date in ``new_bars`` onward and log the changes."""
        if self.change_log.has(batch_no):
            return
        self.bars.add(batch_no, new_bars)
        start_dates = self.bars.delivered.read_step(batch_no)
        self.table.replace(
            batch_no, start_dates, self.bars.revised_52_week_rows(start_dates)
        )
        previous_rows = filter_bars_since(
            self.table.read(through=batch_no - 1), start_dates
        )
        self.change_log.append(
            batch_no,
            diff_by_key(previous_rows, self.table.read_step(batch_no), [SYMBOL, DAY]),
        )
