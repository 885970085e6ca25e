"""Hash-based surrogate keys for dimension rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

from tapemart.functions.times import format_timestamp
from tapemart.functions.validity import VALID_FROM

# Substituted for null key columns before hashing.
NULL_PLACEHOLDER = "_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined with hyphens."""
    return md5(
        concat_ws(
            "-",
            *[
                coalesce(column.cast("string"), lit(NULL_PLACEHOLDER))
                for column in columns
            ]
        )
    )


def version_surrogate_key(natural_key: str, start_col: str = VALID_FROM) -> Column:
    """Return the surrogate key of an entity version, deterministic across runs and clusters."""
    return surrogate_key(col(natural_key), format_timestamp(start_col))
