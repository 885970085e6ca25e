"""Streaming jobs over price bars, which may arrive late, duplicated or revised."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    struct,
    trunc,
    when,
)

from tapemart.operators.aggregates import keep_top_n_per_key
from tapemart.operators.joins import semi_join
from tapemart.plans import bronze
from tapemart.plans.prices import (
    BAR_PRECEDENCE,
    DAY,
    WINDOW_BARS,
    SYMBOL,
    daily_bars,
    clean_bars,
    with_security_version,
)
from tapemart.session import materialize
from tapemart.sources.streams import run_available, upsert_updates
from tapemart.sources.tables import KeyedTable

DAYS_PER_WEEK = 7

_EXTREMES_SCHEMA = """
    dm_s_symb string, last_date date, last_close double, frame_bars bigint, frame_low double,
    low_date date, frame_high double, high_date date,
    frame array<struct<dm_date date, dm_vol double, dm_close double, dm_high double, dm_low double>>
"""
_WEEKLY_TOTALS_SCHEMA = (
    "exchange_id string, week_start date, bars bigint, volume double, turnover double"
)
_PRICED_POSTINGS_SCHEMA = (
    "symbol string, pts timestamp_ntz, days_priced bigint, first_bar_date date"
)


class LatestExtremes:
    """Maintains each symbol's latest close and the low and high of its latest 365 bars.

    A revised bar can invalidate a low or high, so the whole window is stored as state in the symbol's
    row. It never exceeds 365 bars, because an evicted bar cannot re-enter the window. Keeping state in
    the table instead of a per-key state function lets skewed symbols be reduced before any shuffle.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._checkpoint = f"{root}/checkpoint"
        self.table = KeyedTable(
            spark, f"{root}/latest_extremes", _EXTREMES_SCHEMA, [SYMBOL]
        )

    def run(self, bars_df: DataFrame) -> None:
        """Update the symbols that have new bars."""
        run_available(bars_df, self._checkpoint, self._store)

    def _store(self, bars_df: DataFrame, batch_id: int) -> None:
        state_df = self.table.read().join(
            bars_df.select(SYMBOL).distinct(), SYMBOL, "left_semi"
        )
        deduplicated_df = daily_bars(
            bars_df.unionByName(state_df.select(SYMBOL, inline("frame")))
        )
        extremes_df = (
            keep_top_n_per_key(deduplicated_df, [SYMBOL], [desc(DAY)], WINDOW_BARS)
            .groupBy(SYMBOL)
            .agg(
                expr(f"max({DAY}) AS last_date"),
                expr(f"max_by(dm_close, {DAY}) AS last_close"),
                expr("count(*) AS frame_bars"),
                expr("min(dm_low) AS frame_low"),
                expr(
                    f"min_by({DAY}, struct(dm_low, {DAY})) FILTER (WHERE dm_low IS NOT NULL) AS low_date"
                ),
                expr("max(dm_high) AS frame_high"),
                expr(
                    f"min_by({DAY}, struct(-dm_high, {DAY})) FILTER (WHERE dm_high IS NOT NULL) AS high_date"
                ),
                collect_list(struct(DAY, *BAR_PRECEDENCE)).alias("frame"),
            )
        )
        self.table.upsert(batch_id, extremes_df)

    def read(self) -> DataFrame:
        """Return one row per symbol, without the window state."""
        return self.table.read().drop("frame")


class ExchangeTurnover:
    """Maintains weekly totals of traded volume and value per exchange.

    The streaming state is one row per symbol and week, holding each weekday's highest-precedence bar.
    Totals for the weeks affected by a micro-batch are recomputed from per-symbol subtotals, so
    revisions do not accumulate floating-point error.
    """

    def __init__(
        self, spark: SparkSession, root: str, securities_df: DataFrame
    ) -> None:
        self._securities = securities_df
        self._checkpoint = f"{root}/checkpoint"
        self.table = KeyedTable(
            spark,
            f"{root}/weekly_totals",
            _WEEKLY_TOTALS_SCHEMA,
            ["exchange_id", "week_start"],
        )
        self._shares = KeyedTable(
            spark,
            f"{root}/symbol_weeks",
            f"{SYMBOL} string, {_WEEKLY_TOTALS_SCHEMA}",
            [SYMBOL, *self.table.keys],
        )

    def run(self, bars_df: DataFrame) -> None:
        """Update the weeks that have new bars."""
        bar = struct(*BAR_PRECEDENCE)
        bars_by_weekday = array(
            *[
                F.max(when(F.weekday(DAY) == weekday, bar))
                for weekday in range(DAYS_PER_WEEK)
            ]
        )
        weekly_df = (
            clean_bars(bars_df)
            .groupBy(trunc(DAY, "week").alias("week_start"), SYMBOL)
            .agg(bars_by_weekday.alias("days"))
        )
        run_available(weekly_df, self._checkpoint, self._store, "update")

    def _store(self, weekly_df: DataFrame, batch_id: int) -> None:
        # Materialize the updates so the streaming state advances even if they match no security.
        bars_df = (
            materialize(weekly_df, "winning_bars")
            .selectExpr(SYMBOL, "week_start", "posexplode(days) AS (weekday, bar)")
            .filter("bar IS NOT NULL")
            .withColumn(DAY, expr("week_start + weekday"))
        )
        subtotals_df = (
            with_security_version(bars_df, self._securities, "exchange_id")
            .groupBy(*self._shares.keys)
            .agg(
                expr("count(*) AS bars"),
                expr("sum(bar.dm_vol) AS volume"),
                expr("sum(bar.dm_close * bar.dm_vol) AS turnover"),
            )
        )
        self._shares.upsert(batch_id, subtotals_df)

        affected_df = semi_join(
            self._shares.read(), self._shares.read_step(batch_id), self.table.keys
        )
        sum_exprs = [
            F.sum(column).alias(column) for column in ("bars", "volume", "turnover")
        ]
        self.table.upsert(
            batch_id, affected_df.groupBy(*self.table.keys).agg(*sum_exprs)
        )


class PricedPostings:
    """Tracks which of the seven days after each posting of an active security have a price bar.

    A stream-stream join would retain every row in state indefinitely. Instead, both streams are unioned
    and aggregated per symbol and week into the distinct posting times (bounded by the number of seconds
    in a week) and a bitmask of the priced days in that week and the next. Partial aggregation
    deduplicates both inputs before the shuffle.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._checkpoint = f"{root}/checkpoint"
        self.table = KeyedTable(
            spark, f"{root}/priced_postings", _PRICED_POSTINGS_SCHEMA, ["symbol", "pts"]
        )

    def run(self, lines_df: DataFrame, bars_df: DataFrame) -> None:
        """Update the postings affected by new feed lines or bars."""
        postings_df = (
            bronze.bronze_security(bronze.finwire_shared(lines_df))
            .filter("status = 'ACTV'")
            .selectExpr(
                "symbol", "trunc(date(pts), 'week') AS week", "pts", "0 AS priced"
            )
        )
        week_start_expr = f"trunc({DAY}, 'week')"
        priced_days_df = (
            clean_bars(bars_df)
            .selectExpr(
                SYMBOL,
                DAY,
                f"explode(array({week_start_expr}, {week_start_expr} - {DAYS_PER_WEEK})) AS week",
            )
            .selectExpr(
                SYMBOL,
                "week",
                "cast(NULL AS timestamp_ntz)",
                f"shiftleft(1, datediff({DAY}, week))",
            )
        )
        days_ahead_expr = f"filter(sequence(1, {DAYS_PER_WEEK}), ahead -> getbit(priced, weekday(date(pts)) + ahead) = 1)"
        priced_postings_df = (
            postings_df.union(priced_days_df)
            .groupBy("symbol", "week")
            .agg(collect_set("pts").alias("postings"), bit_or("priced").alias("priced"))
            .withColumn("pts", explode("postings"))
            .withColumn("days_ahead", expr(days_ahead_expr))
            .selectExpr(
                "symbol",
                "pts",
                "bigint(size(days_ahead)) AS days_priced",
                "date(pts) + get(days_ahead, 0) AS first_bar_date",
            )
        )
        run_available(
            priced_postings_df,
            self._checkpoint,
            partial(upsert_updates, self.table),
            "update",
        )
