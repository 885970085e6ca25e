"""Credit rating history, transitions and default probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tapemart.functions.market import DEFAULTED_RATING, is_low_grade
from tapemart.functions.validity import END, VALID_FROM, has_nonempty_interval
from tapemart.operators.history import (
    expand_to_daily_snapshots,
    collapse_unchanged_versions,
)
from tapemart.operators.intervals import join_as_of
from tapemart.session import materialize

HORIZON_YEARS = 10


def rating_periods(companies: DataFrame) -> DataFrame:
    """Collapse consecutive company versions with the same rating into periods, each with its previous rating."""
    return collapse_unchanged_versions(companies, ["company_id"], "sp_rating").select(
        "company_id",
        "sp_rating",
        is_low_grade(col("sp_rating")).alias("is_lowgrade"),
        col("previous").alias("previous_rating"),
        VALID_FROM,
        END,
    )


def rating_spells(companies: DataFrame) -> DataFrame:
    """Return the rating periods with the number of company versions that each spans."""
    periods = materialize(rating_periods(companies), "rating_periods")
    versions = companies.filter(has_nonempty_interval()).select(
        "company_id", VALID_FROM
    )
    period_structs = periods.select(
        "company_id", struct(*periods.columns).alias("period"), VALID_FROM, END
    )
    matched_periods = join_as_of(
        versions, period_structs, ["company_id"], VALID_FROM
    ).select("period.*")
    return matched_periods.groupBy(*periods.columns).agg(count("*").alias("versions"))


def rating_migration(companies: DataFrame) -> DataFrame:
    """Count the companies in each rating transition between consecutive 1 January snapshots."""
    year_starts = companies.selectExpr(
        f"year(min({VALID_FROM})) AS first", f"year(max({VALID_FROM})) AS last"
    ).selectExpr(
        "explode(transform(sequence(first, last + 1), year -> make_date(year, 1, 1))) AS new_year"
    )
    ratings = expand_to_daily_snapshots(
        companies.select("company_id", "sp_rating", VALID_FROM, END), year_starts
    )
    transitions = ratings.selectExpr(
        "bigint(year(new_year)) AS start_year",
        "sp_rating AS from_rating",
        "lead(sp_rating) OVER (PARTITION BY company_id ORDER BY new_year) AS to_rating",
    )
    return (
        transitions.filter("to_rating IS NOT NULL")
        .groupBy("start_year", "from_rating", "to_rating")
        .agg(count("*").alias("companies"))
        .withColumn(
            "share",
            expr(
                "companies / sum(companies) OVER (PARTITION BY start_year, from_rating)"
            ),
        )
    )


def rating_default_odds(migration: DataFrame, years: int = HORIZON_YEARS) -> DataFrame:
    """Compute cumulative default probabilities over 1 to ``years`` years, modeling transitions as a Markov chain.

    Default is an absorbing state. A rating's (n + 1)-year probability is the weighted average of the n-year
    probabilities of the ratings it transitions to, so each additional year takes one join with the
    transition table.
    """
    transitions = (
        migration.withColumn(
            "to_rating",
            expr(f"if(from_rating = '{DEFAULTED_RATING}', from_rating, to_rating)"),
        )
        .groupBy("from_rating", "to_rating")
        .agg(F.sum("companies").alias("companies"))
    )
    transitions = materialize(transitions, "rating_moves")
    horizon_cols = []
    transitions_with_probs = transitions
    for year in range(1, years + 1):
        target_probs = [
            f"int(to_rating = '{DEFAULTED_RATING}')",
            *[f"coalesce({column}, 0)" for column in horizon_cols],
        ]
        horizon_cols.append(f"after_{year}")
        default_probs = transitions_with_probs.groupBy(
            col("from_rating").alias("sp_rating")
        ).agg(
            *[
                expr(f"sum(companies * {prob}) / sum(companies) AS {name}")
                for name, prob in zip(horizon_cols, target_probs)
            ]
        )
        transitions_with_probs = transitions.join(
            default_probs.withColumnRenamed("sp_rating", "to_rating"),
            "to_rating",
            "left",
        )
    stack_args = ", ".join(
        f"{year}L, {column}" for year, column in enumerate(horizon_cols, start=1)
    )
    return default_probs.selectExpr(
        "sp_rating", f"stack({years}, {stack_args}) AS (horizon_years, default_chance)"
    )
