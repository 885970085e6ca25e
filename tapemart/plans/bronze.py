"""Bronze layer: parse raw lines into typed records. No transformation here requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from tapemart.functions.parsing import is_blank
from tapemart.operators.records import (
    BAD_FIELD,
    LINE,
    validate_fields,
    extract_fields,
    route_records_by_tag,
    parse_delimited_fields,
    split_id_or_name,
)
from tapemart.plans import layouts

BAR_COLUMNS = tuple(layouts.PRICE_BAR)

# Tags whose record body has required fields to validate.
_VALIDATED_TAGS = [
    tag
    for tag, layout in layouts.LAYOUTS_BY_TAG.items()
    if any(field.required for field in layout)
]


def parse_line_headers(lines: DataFrame) -> DataFrame:
    """Add ``rec_type`` and ``pts``, dropping lines that do not start with a valid posting time."""
    return extract_fields(lines, layouts.HEADER, trim=False)


def finwire_shared(lines: DataFrame) -> DataFrame:
    """Return every line with a valid posting time, regardless of tag, with ``rec_type`` and ``pts`` parsed."""
    return parse_line_headers(lines).select(LINE, "rec_type", "pts")


def _parse_records(shared: DataFrame, tag: str, trim: bool) -> DataFrame:
    """Parse the well-formed records of one tag. Extra columns of ``shared`` are passed through as leading columns."""
    passthrough_cols = [
        column for column in shared.columns if column not in (LINE, "rec_type", "pts")
    ]
    layout = layouts.LAYOUTS_BY_TAG[tag]
    records = extract_fields(route_records_by_tag(shared, [tag])[tag], layout, trim)
    return records.selectExpr(
        *passthrough_cols, "pts", *[field.name for field in layout]
    )


def bronze_company(shared: DataFrame, trim: bool = True) -> DataFrame:
    """Parse company records. The ID remains a string, and an invalid founding date becomes null."""
    return _parse_records(shared, "CMP", trim)


def bronze_security(shared: DataFrame, trim: bool = True) -> DataFrame:
    """Parse security records, which reference their issuer by either ``cik`` or ``company_name``."""
    return split_id_or_name(
        _parse_records(shared, "SEC", trim), "co_name_or_cik", "cik", "company_name"
    )


def bronze_financial(shared: DataFrame, trim: bool = True) -> DataFrame:
    """Parse quarterly filings, which reference their company by either ``cik`` or ``company_name``."""
    return split_id_or_name(
        _parse_records(shared, "FIN", trim), "co_name_or_cik", "cik", "company_name"
    )


RECORD_MODELS = {
    "company": bronze_company,
    "security": bronze_security,
    "financial": bronze_financial,
}


def validate_finwire_lines(lines: DataFrame) -> DataFrame:
    """Add ``bad_field`` to every line: the first invalid field, or null for a valid or blank line."""
    validated_df = validate_fields(
        lines.filter(~_has_tag(*_VALIDATED_TAGS)), layouts.HEADER
    )
    for tag in _VALIDATED_TAGS:
        validated_df = validated_df.union(
            validate_fields(
                lines.filter(_has_tag(tag)),
                layouts.HEADER + layouts.LAYOUTS_BY_TAG[tag],
            )
        )
    return _clear_blank_line_errors(validated_df)


def _has_tag(*tags: str) -> Column:
    return expr(f"coalesce({layouts.TAG.text(trim=False)}, '')").isin(*tags)


def _clear_blank_line_errors(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        BAD_FIELD, when(~is_blank(col(LINE)), col(BAD_FIELD))
    )


def finwire_rejects(lines: DataFrame) -> DataFrame:
    """Return the malformed FINWIRE lines, each with its first invalid field."""
    return validate_finwire_lines(lines).filter(isnotnull(BAD_FIELD))


def get_ignored_lines(lines: DataFrame) -> DataFrame:
    """Return the FINWIRE lines that are neither parsed nor rejected: blank lines and those with an unknown tag."""
    unknown_tag_df = _clear_blank_line_errors(
        validate_fields(
            lines.filter(~_has_tag(*layouts.LAYOUTS_BY_TAG)), layouts.HEADER
        )
    )
    return unknown_tag_df.filter(isnull(BAD_FIELD)).drop(BAD_FIELD)


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Add the six typed fields to every line, plus ``bad_field``, which is null for a valid or blank line."""
    return _clear_blank_line_errors(
        parse_delimited_fields(lines, layouts.PRICE_BAR, layouts.PRICE_SEPARATOR)
    )


def parse_price_bars(lines: DataFrame) -> DataFrame:
    """Parse valid price lines into bars, keeping the source file name and batch number."""
    valid_df = validate_price_lines(lines).filter(
        isnull(BAD_FIELD) & ~is_blank(col(LINE))
    )
    return valid_df.select("file_name", "batch_no", *BAR_COLUMNS)


def price_line_rejects(lines: DataFrame) -> DataFrame:
    """Return the malformed price lines, each with its first invalid field."""
    return (
        validate_price_lines(lines)
        .filter(isnotnull(BAD_FIELD))
        .select(*lines.columns, BAD_FIELD)
    )
