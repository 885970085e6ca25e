"""Tests for parsing fixed-width and delimited records. The malformed lines are synthetic."""

from tapemart.functions.parsing import to_decimal, to_integer
from tapemart.operators.records import (
    Field,
    validate_fields,
    extract_fields,
    route_records_by_tag,
    parse_delimited_fields,
    split_id_or_name,
)
from tests.compare import assert_same_rows
from tests.feeds import frame

LAYOUT = (
    Field("name", 1, 50),
    Field("count", 51, 3, to_integer),
    Field("extra", 54, 3, to_integer, optional=True),
    Field("price", 57, 4, to_decimal),
    Field("note", 61, 4),
)


def create_lines_df(spark, *lines):
    return frame(spark, [(line,) for line in lines], "line string")


def test_field_offsets_count_code_points_in_ascii_and_unicode_lines(spark):
    names = ["plain", " Müller\t", "\U0001d11e clef"]
    records_df = extract_fields(
        create_lines_df(spark, *[f"{name:50} 12  x 1.5abcdefg" for name in names]),
        LAYOUT,
    )
    assert_same_rows(
        records_df.select("name", "count", "extra", "price", "note"),
        [(name.strip(" "), 12, None, 1.5, "abcd") for name in names],
    )


def test_field_past_end_of_line_is_empty_and_trim_can_be_disabled(spark):
    records_df = extract_fields(
        create_lines_df(spark, f"{'a':50}  1  2 3"), LAYOUT, trim=False
    )
    assert_same_rows(
        records_df.select("name", "price", "note"), [("a".ljust(50), 3.0, "")]
    )


def test_validation_reports_first_invalid_required_field(spark):
    bad_field_by_line = {
        f"{'':50}  1  x  2": None,
        f"{'':50}  x  x  x": "count",
        f"{'':50}  1  1": "price",
        None: "count",
    }
    assert_same_rows(
        validate_fields(create_lines_df(spark, *bad_field_by_line), LAYOUT),
        bad_field_by_line.items(),
    )
    assert (
        extract_fields(create_lines_df(spark, *bad_field_by_line), LAYOUT).count() == 1
    )


def test_delimited_parsing_treats_quotes_as_literals(spark):
    lines_df = create_lines_df(
        spark, " 1 | a |2", "||", " | | ", '1|"a|b"|2', "1|a", "1|a|x"
    )
    assert_same_rows(
        parse_delimited_fields(
            lines_df, {"n": to_integer, "text": None, "x": to_decimal}, "|"
        ).select("n", "text", "bad_field"),
        [
            (1, " a ", None),
            (None, None, None),
            (None, " ", None),
            (1, '"a', "field_count"),
            (1, "a", "field_count"),
            (1, "a", "x"),
        ],
    )


def test_all_digit_name_is_parsed_as_id(spark):
    parsed_df = split_id_or_name(
        create_lines_df(spark, "0000000777", "1929", "Acme", "12.6", ""),
        "line",
        "id",
        "name",
    )
    assert_same_rows(
        parsed_df,
        [(777, None), (1929, None), (None, "Acme"), (None, "12.6"), (None, "")],
    )


def test_routing_drops_records_with_unknown_tags(spark):
    dfs_by_tag = route_records_by_tag(
        create_lines_df(spark, "CMP", "CMP", "cmp", "SEC", None), ["CMP", "FIN"], "line"
    )
    assert {tag: df.count() for tag, df in dfs_by_tag.items()} == {"CMP": 2, "FIN": 0}
