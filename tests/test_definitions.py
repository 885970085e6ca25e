"""Test that every query with an exact result matches its reference SQL on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapemart.definitions import is_defined
from tapemart.registry import get_all_queries
from tests.compare import assert_matches_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if is_defined(name)]

# These are tested against error bounds or holdout data instead.
APPROXIMATE_QUERIES = {
    "approx_traded_symbols",
    "approx_yield_quantiles",
    "frequent_feed_keys",
}
ML_QUERIES = {
    "lowgrade_model",
    "eps_forecast",
    "symbol_clusters",
    "price_anomaly_model",
}

# Together these cover every use of the operators that split skewed keys. They also run with broadcast joins disabled.
SKEW_HANDLING_QUERIES = [
    "silver_securities",
    "silver_financials",
    "price_earnings_daily",
    "rating_spells",
    "company_attribute_changes",
    "ultimate_successor",
    "filing_price_reaction",
    "backtest_52_week_high",
    "update_52_week_table",
]
CASES = [("spark", name) for name in QUERIES_WITH_REFERENCE_SQL] + [
    ("cluster_like", name) for name in SKEW_HANDLING_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster_like, odd_archive):
    """Run the selected comparisons concurrently, since one query on such small data leaves most cores idle."""
    sessions = {"spark": spark, "cluster_like": cluster_like}

    def run_comparison(session, name):
        assert_matches_reference_sql(
            QUERIES[name](sessions[session], odd_archive), odd_archive, name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_cases.sort(
        key=lambda case: QUERIES[case["name"]].__module__.split(".")[1]
        not in ("jobs", "incremental")
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["session"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
