"""Test incremental jobs with restarts, replayed batches and late-arriving records."""

from datetime import date, datetime, timedelta

import pytest

from tapemart import schemas
from tapemart.incremental.histories import CompanyHistory, QuarterlyFilings
from tapemart.incremental.monthly_fact import MonthlyFact
from tapemart.incremental.prices import FiftyTwoWeekTable, DeduplicatedBarTable
from tapemart.plans import gold, queries
from tapemart.plans.marts import Marts
from tapemart.plans.prices import market_52_week
from tapemart.session import materialize
from tapemart.sources.tables import MonthPartitionedTable
from tests.compare import assert_same_rows
from tests.feeds import (
    INDUSTRIES,
    STATUSES,
    make_company_line,
    make_filing_line,
    frame,
    make_security_line,
    make_upload_rows,
    write_archive,
)

INITIAL_BATCH = [
    make_company_line("20200101-090000", "Acme", "1"),
    make_company_line("20200101-090000", "Borealis", "2"),
    make_security_line("20200301-093000", "ACM", "Acme"),
    make_security_line("20200301-093000", "AC2", "1"),
    make_security_line("20200301-093000", "BOR", "2"),
    make_filing_line("20200401-080000", "1"),
]

# The rename predates Acme's securities, so ACM no longer matches by name and AC2 resolves to a different issuer version.
LATE_ARRIVING_BATCH = [
    make_company_line("20200201-090000", "Renamed", "1", "BB"),
    make_filing_line("20200402-080000", "Renamed"),
]


@pytest.fixture
def lookups(spark):
    return frame(spark, STATUSES, schemas.STATUS_TYPE), frame(
        spark, INDUSTRIES, schemas.INDUSTRY
    )


def create_lines_df(spark, lines):
    return frame(spark, [(line,) for line in lines], "line string")


def bar(symbol, day, low, volume=1.0):
    return date.fromisoformat(day), symbol, 9.0, 9.0, low, volume


def test_late_company_record_shortens_previous_version(spark, tmp_path, lookups):
    history = CompanyHistory(spark, str(tmp_path), *lookups)
    history.merge(
        1,
        create_lines_df(
            spark, [*INITIAL_BATCH, make_company_line("20200601-090000", "Acme", "1")]
        ),
    )
    for _ in range(2):
        CompanyHistory(spark, str(tmp_path), *lookups).merge(
            2, create_lines_df(spark, LATE_ARRIVING_BATCH)
        )
    assert_same_rows(
        history.table.read().selectExpr("name", "date(end_timestamp)", "last_batch_no"),
        [
            ("Acme", date(2020, 2, 1), 2),
            ("Renamed", date(2020, 6, 1), 2),
            ("Acme", date.max, 2),
            ("Borealis", date.max, 1),
        ],
    )
    assert {row.company_id for row in history.table.read_step(2).collect()} == {"1"}


def test_upsert_counts_late_older_filing_but_keeps_latest(spark, tmp_path):
    feed_lines = [
        INITIAL_BATCH[0],
        make_filing_line("20200901-080000", "1", eps="2"),
        make_filing_line("20200401-080000", "1", eps="1"),
    ]
    filings_df = materialize(
        Marts(
            spark,
            write_archive(
                tmp_path, finwire=make_upload_rows("wire.txt", 1, feed_lines)
            ),
        ).filings
    )
    quarterly_filings = QuarterlyFilings(spark, str(tmp_path))
    for batch_no, eps in ((1, 2), (2, 1), (2, 1)):
        quarterly_filings.upsert(batch_no, filings_df.filter(f"eps = {eps}"))
    actual_df = quarterly_filings.read().select(
        "eps", "filing_count", "first_posted", "first_eps"
    )
    assert_same_rows(actual_df, [(2.0, 2, datetime(2020, 4, 1, 8), 1.0)])


def test_late_bar_inserts_updates_and_deletes_52_week_rows(spark, tmp_path):
    days = ["2018-01-02", "2019-03-01", "2020-06-01"]
    existing_df = frame(
        spark, [bar(symbol, day, 5.0) for symbol in "AB" for day in days], schemas.BARS
    )
    late_df = frame(spark, [bar("A", "2019-02-01", 1.0)], schemas.BARS)
    market = FiftyTwoWeekTable(spark, str(tmp_path))
    market.start(existing_df)
    for _ in range(2):
        market.update(1, late_df)
    assert_same_rows(
        market.change_log.read().selectExpr(
            "change", "dm_s_symb", "string(dm_date)", "fifty_two_week_low"
        ),
        [
            ("insert", "A", "2019-02-01", 1.0),
            ("update", "A", days[1], 1.0),
            ("delete", "A", days[2], 5.0),
        ],
    )
    assert_same_rows(market.table.read(), market_52_week(existing_df.union(late_df)))
    assert market.table.read_step(1).count() == 2


@pytest.fixture
def months_read(monkeypatch):
    """Record the month partitions read from each table, keyed by the last component of its path."""
    months_by_table = {}
    original_read = MonthPartitionedTable.read

    def read_spy(table, months=None, through=None):
        months_by_table.setdefault(table.path.rpartition("/")[2], set()).update(
            table.partitions() if months is None else months
        )
        return original_read(table, months, through)

    monkeypatch.setattr(MonthPartitionedTable, "read", read_spy)
    return months_by_table


def test_batch_reads_only_partitions_in_lookback_window_of_its_symbols(
    spark, tmp_path, months_read
):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(1096)]
    existing_rows = [
        (day, "LIVE", 9.0, 9.0, 2000.0 - i, 1.0) for i, day in enumerate(days)
    ]
    existing_rows += [
        (day, "HALTED", 9.0, 9.0, 1.0 if i == 36 else 5.0, 1.0)
        for i, day in enumerate(days[:400])
    ]
    bar_table = DeduplicatedBarTable(spark, str(tmp_path))
    bar_table.add(0, frame(spark, existing_rows, schemas.BARS))

    # The halted symbol's old low is inside the window frame of its first new bar, but outside that of its second.
    cases = [
        (1, "LIVE", date(2020, 1, 1), 13, 2),
        (2, "HALTED", date(2018, 2, 1), 14, 1),
    ]
    for step, symbol, oldest_month, month_count, row_count in cases:
        months_read.clear()
        incoming_rows = [bar(symbol, day, 5.0) for day in ("2021-01-04", "2021-01-05")]
        bar_table.add(step, frame(spark, incoming_rows, schemas.BARS))
        revised_rows = bar_table.revised_52_week_rows(
            bar_table.delivered.read_step(step)
        ).collect()
        assert (
            min(months_read["final_bars"]),
            len(months_read["final_bars"]),
            len(revised_rows),
        ) == (oldest_month, month_count, row_count)
        full_refresh_df = market_52_week(
            frame(spark, existing_rows + incoming_rows, schemas.BARS)
        )
        assert_same_rows(revised_rows, full_refresh_df.filter("year(dm_date) = 2021"))


def test_refresh_rewrites_only_changed_fact_partitions(spark, tmp_path, months_read):
    existing_rows = [
        bar("BOR", day, 5.0)
        for day in ("2020-04-01", "2020-05-01", "2020-06-01", "2021-09-01")
    ]
    marts = Marts(
        spark,
        write_archive(
            tmp_path,
            finwire=make_upload_rows("wire.txt", 1, INITIAL_BATCH),
            daily_market=existing_rows,
        ),
    )
    fact = MonthlyFact(
        spark,
        str(tmp_path),
        materialize(gold.with_filing_counts(marts.dim_security, marts.filing_counts)),
    )
    fact.start(marts.archive.daily_market)
    late_df = frame(
        spark,
        [existing_rows[1], bar("BOR", "2020-06-01", 1.0, volume=2.0)],
        schemas.BARS,
    )
    for _ in range(2):
        fact.refresh(1, late_df)
    assert min(months_read["fact_market_history"]) == date(2020, 5, 1)
    assert_same_rows(
        fact.refresh_report(1),
        [
            (date(2020, 4, 1), 1, 1, False),
            (date(2020, 5, 1), 1, 1, False),
            (date(2020, 6, 1), 1, 1, True),
            (date(2021, 9, 1), 1, 0, True),
        ],
    )
