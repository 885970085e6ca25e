"""Credit ratings, status codes and financial ratios for securities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

# The credit rating scale, best to worst.
INVESTMENT_GRADES = ("AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-")
SPECULATIVE_GRADES = (
    "BB+",
    "BB",
    "BB-",
    "B+",
    "B",
    "B-",
    "CCC+",
    "CCC",
    "CCC-",
    "CC",
    "C",
    "D",
)
DEFAULTED_RATING = "D"

# Maps security status codes to their names.
SECURITY_STATUSES = {"ACTV": "Active", "INAC": "Inactive"}


def decode_codes(code: Column, names_by_code: Mapping[str, str]) -> Column:
    """Map a code to its name, returning null for unknown codes."""
    return coalesce(
        *[when(code == known_code, name) for known_code, name in names_by_code.items()]
    )


def is_low_grade(rating: Column) -> Column:
    """Return true for a rating below investment grade and false otherwise, never null."""
    return coalesce(rating.isin(*SPECULATIVE_GRADES), lit(False))


def dividend_yield(dividend: Column, close: Column) -> Column:
    """Return dividend / close, divided by 100 to match the published fact table; null if close is zero."""
    return try_divide(dividend, close) / 100
