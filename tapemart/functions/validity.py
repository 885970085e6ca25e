"""SCD Type 2 validity intervals. Both the start and end timestamps are inclusive."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

VALID_FROM = "effective_timestamp"
END = "end_timestamp"
CURRENT = "is_current"
VALIDITY_COLUMNS = (VALID_FROM, END, CURRENT)

# Sentinel end timestamp for versions that have not been superseded.
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59.999"


def version_end(next_start_col: str) -> Column:
    """Return the next version's start minus one millisecond, or ``OPEN_END_TIMESTAMP`` if there is none."""
    return expr(
        f"coalesce(`{next_start_col}` - INTERVAL 1 MILLISECOND, TIMESTAMP_NTZ '{OPEN_END_TIMESTAMP}')"
    )


def is_current(next_start_col: str) -> Column:
    """Return true if there is no later version."""
    return isnull(next_start_col)


def is_valid_at(
    timestamp_col: str, start_col: str = VALID_FROM, end_col: str = END
) -> Column:
    """Return true if ``timestamp_col`` falls within the validity interval."""
    return expr(
        f"`{timestamp_col}` >= `{start_col}` AND `{timestamp_col}` <= `{end_col}`"
    )


def has_nonempty_interval() -> Column:
    """Return false for a version superseded by another with the same effective timestamp."""
    return expr(f"{VALID_FROM} <= {END}")
