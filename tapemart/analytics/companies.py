"""Company attribute changes, entity resolution and successor chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tapemart.functions.times import epoch_seconds
from tapemart.functions.validity import END, VALID_FROM
from tapemart.operators.graphs import connected_components, resolve_pointer_chains
from tapemart.operators.history import with_previous_value
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.plans.silver import COMPANY_ATTRIBUTES


def company_attribute_changes(companies: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions of a company."""
    version_pairs = with_previous_value(
        companies, ["company_id"], struct(*COMPANY_ATTRIBUTES), "old"
    ).filter("old IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in COMPANY_ATTRIBUTES
    )
    return version_pairs.selectExpr(
        "company_id",
        f"{VALID_FROM} AS changed_at",
        f"stack({len(COMPANY_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
    ).filter("NOT old_value <=> new_value")


def company_identity_groups(companies: DataFrame, securities: DataFrame) -> DataFrame:
    """Group company IDs that have ever shared a name or a symbol, directly or transitively."""
    name_edges = companies.filter("name != ''").selectExpr(
        "company_id", "concat('name:', name) AS shared"
    )
    symbol_edges = securities.filter("company_id IS NOT NULL").selectExpr(
        "company_id", "concat('symbol:', symbol)"
    )
    components = connected_components(
        name_edges.union(symbol_edges), "company_id", "shared"
    )
    component_counts = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("others")
    )
    return (
        companies.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .withColumn("group_id", coalesce("component", "company_id"))
        .join(prepare_for_skew_join(component_counts), "group_id", "left")
        .selectExpr("company_id", "group_id", "1 + coalesce(others, 0) AS group_size")
    )


def ultimate_successor(securities: DataFrame) -> DataFrame:
    """Return the direct and ultimate successor of each company that transferred a security to another issuer.

    The direct successor is the recipient of the company's most recent transfer.
    """
    issued_securities = securities.filter("company_id IS NOT NULL").select(
        "symbol", "company_id", VALID_FROM, END
    )
    transfers = with_previous_value(
        issued_securities, ["symbol"], col("company_id"), "giver"
    ).filter("giver != company_id")
    latest_recipient = F.min(struct(-epoch_seconds(VALID_FROM), "company_id"))[
        "company_id"
    ]
    successors = (
        transfers.groupBy("giver")
        .agg(latest_recipient.alias("successor_id"))
        .withColumnRenamed("giver", "company_id")
    )
    return resolve_pointer_chains(
        successors, "company_id", "successor_id"
    ).withColumnRenamed("final", "final_id")
