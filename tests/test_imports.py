"""Tests for database imports, delimited text parsing and bulk updates."""

import uuid
from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.rows import arrow_table, ticket
from ticketloom.sources.delimited import parse_lines

SCHEMA = "id bigint, summary string"


def test_parse_lines_with_custom_delimiter_quote_and_schema(spark):
    lines = [
        ("'it''s|'|2014-02-28|1.5",),
        ("a|2014-02-30|1",),
        ("note|day|hours",),
        ("a|2014-02-28|1|",),
    ]
    lines_df = spark.createDataFrame(arrow_table("line string", lines))
    parsed_df = parse_lines(lines_df, "note string, day date, hours double", "|", "'")
    assert_rows_equal(
        parsed_df.drop("line"),
        [(True, "it's|", date(2014, 2, 28), 1.5), *[(False, None, None, None)] * 2],
    )
