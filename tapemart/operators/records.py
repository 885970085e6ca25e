"""Parse fixed-width and delimited text lines into typed columns."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, split

from tapemart.functions.parsing import to_integer

Parser = Callable[[Column], Column]

LINE = "line"
BAD_FIELD = "bad_field"

# Up to this offset, scanning a line's code points is cheaper than checking whether it is all ASCII.
_MAX_SHORT_OFFSET = 40


@dataclass(frozen=True)
class Field:
    """A fixed-width field, with 1-based positions in code points. It is a string unless it has a parser.

    A value that fails to parse makes the line malformed, unless the field is ``optional``.
    """

    name: str
    start: int
    width: int
    parse: Parser | None = None
    optional: bool = False

    @property
    def required(self) -> bool:
        """Whether a missing or invalid value makes the line malformed."""
        return self.parse is not None and not self.optional

    def text(self, trim: bool = True) -> str:
        """Return SQL that extracts the field's text, truncated if the line ends early.

        Spark scans the string from the start to locate each field. In an ASCII line, character
        positions equal byte offsets, so a binary substring avoids the scan.
        """
        substring_expr = f"substring({LINE}, {self.start}, {self.width})"
        if self.start + self.width > _MAX_SHORT_OFFSET:
            binary_expr = (
                f"string(substring(binary({LINE}), {self.start}, {self.width}))"
            )
            substring_expr = f"if(length({LINE}) = octet_length({LINE}), {binary_expr}, {substring_expr})"
        return f"trim({substring_expr})" if trim else substring_expr


def route_records_by_tag(
    df: DataFrame, tags: Iterable[str], column: str = "rec_type"
) -> dict[str, DataFrame]:
    """Split a feed of mixed record types into one DataFrame per tag. Rows with any other tag are dropped."""
    return {tag: df.filter(col(column) == tag) for tag in tags}


def extract_fields(
    df: DataFrame, layout: Sequence[Field], trim: bool = True
) -> DataFrame:
    """Add a column per field of ``line`` and drop malformed lines.

    With ``trim=False``, string fields keep their padding.
    """
    parsed_df = _with_parsed_columns(
        df, {field.name: (field.text(), field.parse) for field in layout if field.parse}
    )
    valid_df = parsed_df.dropna(
        subset=[field.name for field in layout if field.required]
    )
    return valid_df.selectExpr(
        "*",
        *[
            f"{field.text(trim)} AS `{field.name}`"
            for field in layout
            if not field.parse
        ],
    )


def validate_fields(df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Add ``bad_field``: the name of the first required field of ``line`` that fails to parse, or null."""
    required_fields = {
        field.name: (field.text(), field.parse) for field in layout if field.required
    }
    error_cases = " ".join(
        f"WHEN `{name}` IS NULL THEN '{name}'" for name in required_fields
    )
    return (
        _with_parsed_columns(df, required_fields)
        .selectExpr("*", f"CASE {error_cases} END AS {BAD_FIELD}")
        .drop(*required_fields)
    )


def parse_delimited_fields(
    df: DataFrame, layout: Mapping[str, Parser | None], separator: str
) -> DataFrame:
    """Add a column per delimited field of ``line``, and ``bad_field``: the first invalid field, or null.

    Quoting is not supported. Empty fields become null, as do typed fields containing only spaces. A line
    with the wrong number of fields has ``bad_field`` set to ``field_count``.
    """
    string_exprs, typed_fields = [], {}
    error_cases = f"WHEN size(_fields) != {len(layout)} THEN 'field_count'"
    for position, (name, parse) in enumerate(layout.items()):
        field_expr = f"get(_fields, {position})"
        if parse is None:
            string_exprs.append(
                f"if({field_expr} = '', NULL, {field_expr}) AS `{name}`"
            )
        else:
            typed_fields[name] = (f"trim({field_expr})", parse)
            error_cases += (
                f" WHEN `{name}` IS NULL AND trim({field_expr}) != '' THEN '{name}'"
            )
    parsed_df = _with_parsed_columns(
        df.withColumn("_fields", split(LINE, re.escape(separator))), typed_fields
    )
    return parsed_df.selectExpr(
        "*", *string_exprs, f"CASE {error_cases} END AS {BAD_FIELD}"
    ).drop("_fields")


def split_id_or_name(
    df: DataFrame, column: str, id_column: str, name_column: str
) -> DataFrame:
    """Split a column that holds either an ID or a name into two columns, one of which is null."""
    with_id = _with_parsed_columns(df, {id_column: (f"trim(`{column}`)", to_integer)})
    return with_id.selectExpr(
        "*", f"if(`{id_column}` IS NULL, `{column}`, NULL) AS `{name_column}`"
    ).drop(column)


def _with_parsed_columns(
    df: DataFrame, fields: Mapping[str, tuple[str, Parser]]
) -> DataFrame:
    """Add typed columns from a mapping of column name to (SQL for the raw text, parser).

    A single-row generator acts as a predicate pushdown barrier. With a plain projection, Spark would copy
    the parser into every filter and join condition on its column and parse each field several times.
    """
    if not fields:
        return df
    raw_df = df.selectExpr(
        "*",
        *[
            f"{field_expr} AS `_field_{name}`"
            for name, (field_expr, _) in fields.items()
        ],
    )
    parsed_cols = {
        f"_field_{name}": _parse_column(f"_field_{name}", parse)
        for name, (_, parse) in fields.items()
    }
    struct_fields = ", ".join(f"`_field_{name}` AS `{name}`" for name in fields)
    return (
        raw_df.withColumns(parsed_cols)
        .selectExpr("*", f"inline(array(struct({struct_fields})))")
        .drop(*parsed_cols)
    )


@cache
def _parse_column(column: str, parse: Parser) -> Column:
    return parse(col(column))
