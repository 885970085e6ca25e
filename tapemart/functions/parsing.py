"""Parse strings into typed values, returning null for input that does not match the feed formats.

Spark's casts alone are too lenient: they accept ``NaN``, ``1d``, tabs and ``2020-1-5``. Each parser
validates the format with a regex first and leaves range checks, such as 30 February, to the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, nanvl, substring, trim, when

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_COMPACT_DATE_PATTERN = _YEAR_PATTERN + "[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_POSTING_TIME_PATTERN = (
    _COMPACT_DATE_PATTERN + "-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
)

# Start position and width of each field in yyyyMMdd-HHmmss.
_DATE_PARTS = ((1, 4), (5, 2), (7, 2))
_TIME_PARTS = ((10, 2), (12, 2), (14, 2))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _join_substrings(text: Column, separator: str, *parts: tuple[int, int]) -> Column:
    return concat_ws(
        separator, *[substring(text, start, width) for start, width in parts]
    )


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return when(_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a finite number such as ``5``, ``-5.``, ``.5`` or ``1.25E3``."""
    number = when(_full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, so the text is parsed only once.
    return nanvl(number % float("inf"), lit(None))


def to_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``."""
    return when(_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def to_compact_date(text: Column) -> Column:
    """Parse ``yyyyMMdd``."""
    return when(
        _full_match(text, _COMPACT_DATE_PATTERN),
        _join_substrings(text, "-", *_DATE_PARTS).try_cast("date"),
    )


def to_posting_time(text: Column) -> Column:
    """Parse ``yyyyMMdd-HHmmss`` into a ``timestamp_ntz``."""
    iso_text = concat_ws(
        " ",
        _join_substrings(text, "-", *_DATE_PARTS),
        _join_substrings(text, ":", *_TIME_PARTS),
    )
    return when(
        _full_match(text, _POSTING_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
