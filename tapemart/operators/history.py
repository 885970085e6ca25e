"""Build slowly changing dimension (SCD Type 2) histories from change logs, and snapshots from histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, floor, struct

from tapemart.functions.times import epoch_seconds, format_timestamp
from tapemart.functions.validity import (
    CURRENT,
    END,
    VALID_FROM,
    has_nonempty_interval,
    is_current,
    version_end,
)
from tapemart.operators.joins import semi_join
from tapemart.operators.neighbours import WindowOrdering, with_lag_lead
from tapemart.session import materialize

SECONDS_PER_HOUR = 3600


def start_hour() -> Column:
    """Return the hour in which a version starts, used to split the history of a hot key into buckets.

    Only two rows per hour reach the pass over the whole key, which is under 18,000 rows per year of history.
    """
    return floor(epoch_seconds(VALID_FROM) / SECONDS_PER_HOUR)


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``end_timestamp`` and ``is_current`` to records that carry an ``effective_timestamp``.

    Every record becomes a version, changed or not. Records of one key and instant are ordered by
    ``tiebreak``, by default all other columns from left to right. All but the last of them end
    before they start, so a key's versions never overlap and exactly one is current. ``census`` is the
    table on which keys are counted, if not ``df``.
    """
    if tiebreak is None:
        tiebreak = [
            column for column in df.columns if column not in (*keys, VALID_FROM)
        ]
    ordering = WindowOrdering(
        keys, [VALID_FROM, *tiebreak], stretch=[start_hour()], ties=[VALID_FROM]
    )
    versions = with_lag_lead(df, ordering, col(VALID_FROM), {"_next": 1}, census)
    return versions.withColumns(
        {END: version_end("_next"), CURRENT: is_current("_next")}
    ).drop("_next")


def merge_scd2_history(
    history: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full rebuilt history of only the keys that appear in ``updates``.

    A late-arriving record is inserted at its effective timestamp and shortens the preceding version.
    """
    affected_history = semi_join(history, updates, keys)
    all_keys = updates.select(*keys).union(history.select(*keys))
    return build_scd2_history(
        updates.union(affected_history.select(*updates.columns)), keys, census=all_keys
    )


def with_previous_value(
    history: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Keep versions with a non-empty validity interval and add the previous version's ``value`` to each."""
    ordering = WindowOrdering(keys, [VALID_FROM], stretch=[start_hour()])
    return with_lag_lead(
        history.where(has_nonempty_interval()), ordering, value, {output_column: -1}
    )


def collapse_unchanged_versions(
    history: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the history of one column, with one version per run of equal values and its ``previous`` value."""
    versions = with_previous_value(
        history.select(*keys, column, VALID_FROM, END), keys, struct(column), "_before"
    )
    run_starts = versions.where(f"NOT _before <=> struct(`{column}`)")
    runs = materialize(
        run_starts.select(
            *keys, column, col("_before")[column].alias("previous"), VALID_FROM
        ),
        "runs",
    )
    return build_scd2_history(runs, keys, [])


def expand_to_daily_snapshots(history: DataFrame, days: DataFrame) -> DataFrame:
    """Explode each version into one row per date in ``days`` on which it is valid at midnight.

    ``days`` has a single date column, which is added to the result. Its distinct values are sent to every
    task as one array, which stays small because it holds at most one entry per calendar day.
    """
    (date_column,) = days.columns
    all_dates = days.distinct().agg(collect_list(date_column)).scalar()
    valid_dates = expr(
        f"filter(_days, day -> cast(day AS timestamp_ntz) BETWEEN {VALID_FROM} AND {END})"
    )
    return (
        history.withColumn("_days", all_dates)
        .withColumn(date_column, explode(valid_dates))
        .drop("_days")
    )


def with_end_as_text(history: DataFrame) -> DataFrame:
    """Format ``end_timestamp`` as a string, for clients such as pandas whose timestamps cannot represent year 9999."""
    return history.withColumn(END, format_timestamp(END))
