"""Tests for importing an exported history and resuming from it. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import ticket
from ticketloom.jobs.take_over import export_history, import_history
from ticketloom.plans.history import HistoryLayout
from ticketloom.sources.dumps import MALFORMED_COLUMN, read_dump

LAYOUT = HistoryLayout(["type", "status", "owner"])
CREATED = "2014-02-01 09:00:00.000001+01"


def line(
    day: int, id: object, isclosed: int = 0, status: str = "new", owner: str = "ann"
) -> str:
    return f"2014-02-{day}\t{isclosed}\t{id}\ttask\t{CREATED}\t{CREATED}\t{status}\t{owner}"


@pytest.fixture
def imported(spark, tmp_path):
    """Provide a function that imports the given lines and returns whether any data was written."""

    def run_import(*lines: str, layout: HistoryLayout = LAYOUT) -> bool:
        (tmp_path / "export.tsv").write_text("".join(f"{record}\n" for record in lines))
        return import_history(
            spark, tmp_path / "export.tsv", tmp_path / "history", layout
        )

    return run_import


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        None,
        "",
        r"\N",
        r"\\N",
        "\\",
        "\\\n",
        r"\\\t",
        "a\tb\r\nc\b\f\v",
        ' "é😀\x00\x85\u2028 ',
        "\\n" * 200_000,
    ]
    numbers = [
        None,
        0.1,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        1e7,
        1 / 3,
        -2.5,
    ]
    times = [
        None,
        0,
        -1,
        1,
        1383456600000001,
        1383452999999999,
        1394343000000000,
        -(10**16),
        2 * 10**17,
        10**6,
    ]
    source_df = spark.createDataFrame(
        zip(texts, numbers, times), "`a.b` string, number double, id long"
    ).selectExpr(
        "*",
        "timestamp_micros(id) as time",
        "date_from_unix_date(id div 86400000000) as day",
    )
    export_history(source_df, tmp_path / "export")
    reloaded_df = read_dump(spark, tmp_path / "export", source_df.schema)
    assert_tables_equal(
        reloaded_df.filter(f"{MALFORMED_COLUMN} is null").drop(MALFORMED_COLUMN),
        source_df,
    )


def test_read_dump_flags_malformed_lines(spark, tmp_path):
    noon = b"2014-02-01 12:00:00"
    valid_lines = [
        b"1\t" + time + b"\tx"
        for time in (noon, b"2014-02-01T12:00:00Z", b"2014-02-01 17:30:00.0+05:30")
    ]
    malformed_lines = [
        b"",
        b"1\t" + noon,
        b"1\t2014-02-30 12:00:00\tx",
        b"1\t2014-02-01\tx",
        b"1\t\tx",
    ]
    malformed_lines += [
        number + b"\t" + noon + b"\tx" for number in (b"", b" 1", b"1.0", b"2147483648")
    ]
    malformed_lines += [
        b"1\t" + noon + b"\t" + text
        for text in (b"x\ty", b"x\\", b"x\\N", b"\\q", b"\xff")
    ]
    (tmp_path / "lines").write_bytes(b"\r\n".join(valid_lines + malformed_lines))
    df = read_dump(
        spark,
        tmp_path / "lines",
        StructType.fromDDL("n int, time timestamp, text string"),
    )
    assert_rows_equal(
        df.filter(f"{MALFORMED_COLUMN} is null"),
        [(1, datetime(2014, 2, 1, 12), "x", None)] * len(valid_lines),
    )
    assert df.count() == len(valid_lines + malformed_lines)


@pytest.mark.parametrize(
    ("faulty", "reason"),
    [
        (line(25, "two"), "1 malformed lines, such as '2014-02-25"),
        (line(25, 2).replace("2014-02-25", r"\N"), "1 rows with a null _snapshottime"),
        (line(25, 1, owner="bob"), "ticket 1 has several rows"),
        (line(25, 1), "ticket 1 has several rows"),
        (
            "\n".join([line(24, 1), line(26, 1), line(25, 1, owner="bob")]),
            "ticket 1 has several rows",
        ),
        (
            "\n".join(line(day, "two") for day in (26, 25, 25, 28)),
            "4 malformed lines, such as '2014-02-25",
        ),
        (
            "\n".join([line(30, 1), line(30, 1)]),
            "2 malformed lines, such as '2014-02-30",
        ),
    ],
)
def test_import_rejects_invalid_export_without_writing(
    imported, tmp_path, faulty, reason
):
    with pytest.raises(ValueError, match=reason):
        imported(line(25, 1), faulty)
    assert not (tmp_path / "history").exists()
