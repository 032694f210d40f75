"""Tests for query parameters, the report archive, column rules and row scripts."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import ticket
from ticketloom.jobs.archive import Report, ReportArchive, ticket_list
from ticketloom.operators.scripts import Rule, derive_columns, map_rows
from ticketloom.sources.parameters import ParameterError, StoredQuery, bind_parameters

DEFAULTS = {
    "count": 1,
    "flag": False,
    "day": date(2014, 1, 1),
    "at": datetime(2014, 1, 1),
    "age": timedelta(0),
}


def test_string_parameters_are_cast_to_declared_types():
    params = {
        "count": "7",
        "flag": "True",
        "day": "2014-02-28",
        "at": "2014-03-01 14:00+02:00",
        "age": "1.5",
    }
    expected = [
        7,
        True,
        date(2014, 2, 28),
        datetime(2014, 3, 1, 12, tzinfo=UTC),
        timedelta(hours=36),
    ]
    assert list(bind_parameters(DEFAULTS, params).values()) == expected


@pytest.mark.parametrize(
    "given",
    [{"colour": "red"}, {"count": "many"}, {"count": 1.5}, {"flag": "yes"}, {"age": 3}],
)
def test_undeclared_and_mistyped_parameters_are_rejected(given):
    with pytest.raises(ParameterError, match=next(iter(given))):
        bind_parameters(DEFAULTS, given)


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "status", ["x' or '1'='1", "x\\' or true --", "{ticket} :status ${env:HOME}"]
)
def test_parameter_binding_prevents_sql_injection(tracker_of, status):
    tracker = tracker_of(
        ticket=[
            ticket(1, "2014-01-01", status="new"),
            ticket(2, "2014-01-01", status=status),
        ]
    )
    query = StoredQuery(
        "select id from {ticket} where status = :status", {"status": "new"}
    )
    assert_rows_equal(query.run(tracker, {"status": status}), [(2,)])


def test_only_successful_runs_update_archive(spark, tracker_of, tmp_path):
    def build_report_failing_on_ticket_3(tracker, type):
        return ticket_list(tracker, type).withColumn(
            "status", F.expr("if(id = 3, raise_error('broken'), status)")
        )

    tracker = tracker_of(
        ticket=[
            ticket(id, "2014-01-01", type=type)
            for id, type in enumerate("abc", start=1)
        ]
    )
    archive = ReportArchive(
        spark,
        tmp_path,
        {"list": Report(build_report_failing_on_ticket_3, {"type": "a"})},
    )
    archive.run(tracker, "list", "007")
    archive.run(tracker, "list", "kept", {"type": "b"})
    archive.run(tracker, "list", "emptied", {"type": "b"})
    archive.run(tracker, "list", "emptied", {"type": "none"})
    with pytest.raises(Exception, match="broken"):
        archive.run(tracker, "list", "kept", {"type": "c"})
    for report, run_id in (("other", "r"), ("list", "../r")):
        with pytest.raises(ValueError):
            archive.run(tracker, report, run_id)
    runs = archive.read("list").select("run_id", "parameters", "id")
    assert_rows_equal(runs, [("007", [], 1), ("kept", [("type", "b")], 2)])


def test_rules_can_reference_earlier_rules_and_run_variables(spark):
    rules = [
        Rule("id", "double", "id + run.offset"),
        Rule(
            "twice",
            "bigint",
            lambda batch, run: (batch["id"] * run["factor"]).astype("int64"),
            inputs=["id"],
        ),
        Rule("label", "string", "twice"),
    ]
    assert_rows_equal(
        derive_columns(spark.range(2), rules, {"offset": 1, "factor": 2}),
        [(1.0, 2, "2"), (2.0, 4, "4")],
    )


def test_map_rows_runs_start_and_end_hooks_for_each_batch(spark, tmp_path):
    def process_row(row, seen_ids):
        seen_ids.append(row["id"])
        return {"inverse": 1 / (row["id"] - 9)}

    def write_marker_file(seen_ids):
        (tmp_path / "-".join(map(str, seen_ids))).touch()

    result = map_rows(
        spark.range(0, 4, numPartitions=2),
        process_row,
        "inverse double",
        start=list,
        end=write_marker_file,
    )
    assert_rows_equal(result, [(id, 1 / (id - 9)) for id in range(4)])
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_rows(
            spark.range(8, 11, numPartitions=1),
            process_row,
            "inverse double",
            start=list,
            end=write_marker_file,
        ).collect()
    assert {file.name for file in tmp_path.iterdir()} == {"0-1", "2-3", "8-9"}
