"""Tests that joins stay balanced, without broadcasts or tuning, when one issuer or name has a third of the rows."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tapemart import schemas
from tapemart.analytics import events, securities
from tapemart.operators import intervals
from tapemart.quality import entities
from tests.feeds import frame

VALIDITY_EXPRS = (
    "TIMESTAMP_NTZ '2020-01-01' AS effective_timestamp",
    "TIMESTAMP_NTZ '9999-12-31 23:59:59.999' AS end_timestamp",
    "true AS is_current",
)
SKEWED_KEY_EXPR = "string(if(id % 3 = 0, 0, id))"


def generate_skewed_listings(spark, num_rows):
    attribute_exprs = (
        "'Active' AS status",
        "'NYSE' AS exchange_id",
        "1L AS shares_outstanding",
    )
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr(
        "md5(string(id)) AS symbol",
        f"{SKEWED_KEY_EXPR} AS company_id",
        *attribute_exprs,
        *VALIDITY_EXPRS,
    )


@pytest.fixture
def joined_rows_per_task(monkeypatch):
    """Record the per-task output row counts of the fan-out join in the analysis under test."""
    counts = []

    def spy_join_many_as_of(*args, **kwargs):
        joined_df = intervals.join_many_as_of(*args, **kwargs)
        counts.extend(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        return joined_df

    for module in (events, entities):
        monkeypatch.setattr(module, "join_many_as_of", spy_join_many_as_of)
    return counts


def test_event_to_security_join_distributes_hot_issuer_across_tasks(
    cluster_like, joined_rows_per_task
):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 1 DAY AS effective_timestamp"
    )
    filings_df = cluster_like.range(100).selectExpr("'0' AS company_id", timestamp_expr)
    events.filing_price_reaction(
        filings_df,
        generate_skewed_listings(cluster_like, 15_000),
        frame(cluster_like, [], schemas.BARS),
    )
    assert (
        sum(joined_rows_per_task) == 100 * 5000
        and max(joined_rows_per_task) < 0.4 * 100 * 5000
    )


def test_company_self_join_distributes_hot_name_without_losing_pairs(
    cluster_like, joined_rows_per_task
):
    companies_df = cluster_like.range(3600).selectExpr(
        "string(id) AS company_id", f"{SKEWED_KEY_EXPR} AS name", *VALIDITY_EXPRS
    )
    assert entities.ambiguous_company_names(companies_df).count() == 1200 * 1199 // 2
    assert max(joined_rows_per_task) < 0.5 * sum(joined_rows_per_task)


@pytest.mark.parametrize("analysis", ["screen", "snapshots"])
def test_aqe_uses_skew_join_for_hot_issuer(spark, capsys, analysis):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    attribute_exprs = (
        "'' AS name",
        "'' AS industry",
        "'' AS sp_rating",
        "false AS is_lowgrade",
        "1D AS eps",
    )
    issuers_df = session.range(30_000).selectExpr(
        "string(id) AS company_id", *attribute_exprs, *VALIDITY_EXPRS
    )
    bars_df = frame(
        session, [(date(2021, 1, 4), "A", 1.0, 1.0, 1.0, 1.0)], schemas.BARS
    )
    if analysis == "screen":
        result_df = securities.current_security_screen(
            generate_skewed_listings(session, 30_000), issuers_df, issuers_df, bars_df
        )
    else:
        result_df = securities.security_master_snapshots(
            bars_df, generate_skewed_listings(session, 30_000), issuers_df, issuers_df
        )
    assert len(result_df.collect()) == 30_000
    result_df.explain()
    assert "SortMergeJoin(skew=true) [company_id" in capsys.readouterr().out
