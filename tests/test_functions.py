"""Tests for column expressions on malformed values and at day boundaries."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.rows import at
from ticketloom.functions import parsing, times, xml


@pytest.fixture
def evaluate(spark):
    """Return a function that loads values into column ``x`` and maps each value to its expression results."""

    def evaluate_expressions(values, data_type, *expressions):
        df = spark.range(1).select(
            F.explode(F.lit(list(values)).cast(f"array<{data_type}>")).alias("x")
        )
        results = collect_rows(df.select(*expressions))
        return dict(
            zip(
                values,
                (row if len(expressions) > 1 else row[0] for row in results),
                strict=True,
            )
        )

    return evaluate_expressions


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.plain_number,
            {" 2 ": 2.0, ".5": 0.5, "3.": 3.0},
            ["-1", "1e3", "1.2.3", ".", "", "2d", "7\n", "４"],
        ),
        (
            parsing.plain_integer,
            {"12": 12, " 2147483647": 2**31 - 1},
            ["1.5", "-3", "2147483648", "", "\t1"],
        ),
        (
            parsing.signed_number,
            {"-1": -1.0, "+4": 4.0, " 1E-1 ": 0.1},
            ["", "NaN", "Infinity", "1e", "0x10", "1f"],
        ),
        (parsing.logged_number, {"": 0.0, "-.5": -0.5}, [" ", "2,5"]),
        (
            parsing.iso_date,
            {" 2014-02-28 ": date(2014, 2, 28)},
            ["2014-02-30", "2014-2-8", "2014", "0000-01-01"],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(evaluate, parse, good, bad):
    assert evaluate([*good, *bad, None], "string", parse("x")) == {
        **good,
        **dict.fromkeys([*bad, None]),
    }


def test_logged_number_round_trip(evaluate):
    numbers = [0.1 + 0.2, -1e-300, 1e22, float("inf"), float("-inf"), None]
    assert (
        list(
            evaluate(
                numbers,
                "double",
                parsing.logged_number(parsing.format_logged_number("x")),
            ).values()
        )
        == numbers
    )


def test_version_parts(evaluate):
    expected = {
        "v4.6.1-rc2": ("4", "6", "1", "-rc2"),
        "1.2.34": ("1", "2", "34", None),
        "1.2.3.4": ("1", "2", "3", ".4"),
        "9.9 or 02.04.1\nlater": ("02", "04", "1", "\nlater"),
        "4.6": (None,) * 4,
        None: (None,) * 4,
    }
    assert (
        evaluate(expected, "string", *parsing.version_parts("x").values()) == expected
    )


def test_split_list_and_distinct_list_items(evaluate):
    expected = {
        "a, b;;c d": (["a", " b", "c d"], ["a", "b", "c d"]),
        "a, ,a ,A": (["a", " ", "a ", "A"], ["a", "A"]),
        "": ([], []),
        None: (None, None),
    }
    assert (
        evaluate(
            expected,
            "string",
            parsing.split_list("x"),
            parsing.distinct_list_items("x"),
        )
        == expected
    )


def test_midnight_belongs_to_the_new_day(evaluate):
    midnight = at("2014-01-06")
    assert evaluate(
        [midnight - 1, midnight, -1],
        "bigint",
        times.utc_date("x"),
        times.week_start("x"),
    ) == {
        midnight - 1: (date(2014, 1, 5), date(2013, 12, 30)),
        midnight: (date(2014, 1, 6), date(2014, 1, 6)),
        -1: (date(1969, 12, 31), date(1969, 12, 29)),
    }


def test_floor_div_preserves_64_bit_precision(evaluate):
    assert evaluate([2**62 + 5], "bigint", times.floor_div("x", 2)) == {
        2**62 + 5: 2**61 + 2
    }


def test_calendar_parts_pairs_calendar_year_with_iso_week(evaluate):
    day = date(2014, 12, 29)
    assert evaluate([day], "date", *times.calendar_parts(F.col("x"), "x").values()) == {
        day: (2014, 4, 12, 1, 29)
    }


def test_last_finished_day_uses_utc_day_boundary():
    as_of = datetime(2014, 3, 2, 1, tzinfo=timezone(timedelta(hours=5)))
    assert times.last_finished_day(as_of) == date(2014, 2, 28)
    assert times.last_finished_day(
        datetime(2014, 3, 1, tzinfo=UTC), date(2014, 1, 1)
    ) == date(2014, 1, 1)
    with pytest.raises(ValueError, match="not over yet"):
        times.last_finished_day(as_of, date(2014, 3, 1))


def test_xml_elements_are_escaped_and_kept_when_null(evaluate):
    # The control characters are synthetic test data.
    expected = {
        "a\x00\x1b\tb\r\nc\rd\n🙂\uffff": '<e at="a&#9;b&#10;c&#10;d&#10;🙂">a\tb\nc\nd\n🙂</e>',
        '<"&lt;">': '<e at="&lt;&quot;&amp;lt;&quot;&gt;">&lt;"&amp;lt;"&gt;</e>',
        None: '<e at=""></e>',
    }
    assert (
        evaluate(
            expected,
            "string",
            xml.xml_element("e", xml.xml_text("x"), at=xml.xml_attribute("x")),
        )
        == expected
    )
    with pytest.raises(ValueError, match="in review"):
        xml.xml_element("in review")
