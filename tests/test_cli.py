"""End-to-end CLI tests, from argument parsing to stored output."""

import shlex
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.rows import change, ticket
from ticketloom.cli import main
from ticketloom.functions.times import DAY
from ticketloom.sources.stored import StoredTable

AS_OF = "--as-of 2014-03-01T12:00"
PROJECT = "--project demo --url https://demo.example.org/"


@pytest.fixture
def run(tracker_of, tmp_path, capsys):
    """Return a CLI runner that expands IN and OUT to --source and --output. The email address is fictitious."""
    source = tracker_of(
        ticket=[
            ticket(
                1,
                "2014-02-26",
                type="task",
                status="trial",
                milestone="R1",
                reporter="ann",
            )
        ],
        ticket_change=[
            change(1, "2014-02-27", "remaininghours", "5", "3", delay=2 * DAY)
        ],
        ticket_custom=[(1, "requested_id", "sandbox")],
        ticket_updates=[(1, "closed", None, None), (None, None, None, None)],
        session_attribute=[("ann", "email", "ann@example.org")],
        field_specs=[("requested_id", "text", None)],
        templates=[("ended", "over")],
    ).location
    placeholders = {
        "IN": ["--source", source],
        "OUT": ["--output", str(tmp_path / "out")],
    }

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main(
                [
                    arg
                    for token in shlex.split(command)
                    for arg in placeholders.get(token, [token])
                ]
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_history_commands(run):
    assert "not over yet" in run(
        f"history-capture IN OUT {AS_OF} --until 2014-03-01", status=2
    )
    run(f"history-rebuild IN OUT {AS_OF} --until 2014-02-26 --ticket 1")
    assert "now runs through 2014-02-28" in run(f"history-capture IN OUT {AS_OF}")
    assert "already runs through" in run(f"history-capture IN OUT {AS_OF}")
    assert "0 rows corrected" in run(f"history-repair IN OUT {AS_OF}")
    assert "3 rows, 0 without a snapshot date; nothing was changed" in run(
        "history-clean OUT --force"
    )
    assert "nothing was changed" in run("history-clear OUT")
    assert "emptied" in run("history-clear OUT --force")


@pytest.mark.parametrize(
    ("line", "table", "columns", "expected"),
    [
        (f"burndown R IN OUT {AS_OF}", "", "remaining", [(5.0,), (3.0,), (3.0,)]),
        ("cube type IN OUT", "", "type tickets", [("task", 1), (None, 1)]),
        (
            "cube type --slice status=trial IN OUT",
            "",
            "type tickets",
            [("task", 1), (None, 1)],
        ),
        ("cube type --slice status=new IN OUT", "", "type", []),
        (
            f"cube type --history --slice remaininghours=5 IN OUT {AS_OF}",
            "",
            "ticket_days",
            [(1,)] * 6,
        ),
        (
            "cube time:weekly --history IN OUT --as-of 2014-02-27",
            "",
            "ticket_days",
            [(1,)] * 12,
        ),
        ("query overdue_trials IN OUT", "", "id", []),
        (
            "view-update IN OUT --name from_cli --custom-fields --drop",
            "",
            "requested_id",
            [("sandbox",)],
        ),
        (f"snapshot IN OUT {AS_OF}", "", "snapshottime_month", [(3,)]),
        (
            "archive ticket_list r1 IN OUT --set type=task",
            "ticket_list",
            "run_id id",
            [("r1", 1)],
        ),
        (
            f"trials-notify IN OUT {AS_OF} --band 3:4:ended",
            "outbox",
            "band expires",
            [(3, False)],
        ),
        (
            f"trials-expire IN OUT {AS_OF} --band 3:4:ended:expires",
            "ticket",
            "status",
            [("closed",)],
        ),
        (
            "merge IN OUT --columns status",
            "rows",
            "status milestone",
            [("closed", "R1")],
        ),
        (
            f"refresh IN OUT {AS_OF} {PROJECT} --steps report",
            "report",
            "days_in_current_status",
            [(3.5,)],
        ),
    ],
)
def test_commands_write_expected_rows(
    spark, run, tmp_path, line, table, columns, expected
):
    run(line)
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out" / table).read().select(*columns.split()),
        expected,
    )


def test_sql_queries_current_view_and_source_tables(run):
    query = "select requested_id, newvalue from ticket_current join {ticket_change} on id = ticket where type = :type"
    assert "|sandbox|3|" in run(
        f"sql '{query}' IN --custom-fields --set type=task"
    ).replace(" ", "")


def test_warehouse_sql_queries_stored_tables(run, tmp_path):
    query = """select count(*), sum(h.remaininghours), max(s.snapshottime) from ticket_history h
              join ticket_snapshot s using (id) join ticket_current c using (id) where c.type = :type"""
    command = f"warehouse-sql '{query}' --warehouse {tmp_path / 'out'} --set type=task"
    assert "nothing has been stored" in run(command, status=2)
    run(f"refresh IN OUT {AS_OF} {PROJECT} --steps current_view history snapshot")
    assert "|3|11.0|2014-03-01|" in run(command).replace(" ", "")


def test_history_keeps_tracked_fields_from_first_run(spark, run, tmp_path):
    run(
        f"history-capture IN OUT {AS_OF} --until 2014-02-27 --track requested_id --estimate-before 2001-01-01"
    )
    assert "only a rebuild" in run(
        f"history-capture IN OUT {AS_OF} --estimate-before 2014-01-01", status=2
    )
    run(f"history-capture IN OUT {AS_OF}")
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out").read().select("requested_id"),
        [("sandbox",)] * 3,
    )


def test_replaced_export_is_listed_as_unused(run, tmp_path):
    first_output = run(f"report sheet IN OUT {AS_OF} {PROJECT} --statuses trial")
    assert run("query keyword_totals IN OUT --format json") == first_output
    (unused_path,) = run(f"unused {tmp_path / 'out'}").split()
    assert list(Path(unused_path.removeprefix("file:")).glob("*.csv")) and not list(
        tmp_path.glob("out/latest/*.csv")
    )


def test_compact_merges_outbox_directories(run, tmp_path):
    for _ in range(2):
        run(f"trials-notify IN OUT {AS_OF} --band 3:4:ended")
    assert "2 folders before, 1 now" in run(f"compact {tmp_path / 'out' / 'outbox'}")


def test_queries_are_listed_with_descriptions(run):
    assert (
        "keyword_totals: Tickets, open tickets and hours per keyword."
        in run("queries").splitlines()
    )


def test_timesheet_import_and_streaming_commands(spark, run, tracker_of, tmp_path):
    (tmp_path / "week.csv").write_text("1,2,3,fine\nbroken\n")
    assert "1 rows stored, 1 rejected" in run(
        f"import-timesheets {tmp_path / 'week.csv'} OUT"
    )

    incoming_changes = tracker_of(
        ticket_change=[change(1, "2014-02-27", "owner", None, "ann")]
    ).changes
    incoming_changes.write.parquet(str(tmp_path / "inbox"))
    run(f"stream current-fields IN OUT --feed {tmp_path / 'inbox'}")
    assert_rows_equal(
        StoredTable(spark, tmp_path / "out" / "current_fields").read().select("value"),
        [("ann",)],
    )

    tracker_of(ticket=[ticket(1, "2014-02-26", milestone="R1")]).tickets.write.parquet(
        str(tmp_path / "new")
    )
    run(
        f"stream-board {tmp_path / 'new'} IN --output {tmp_path / 'live'} --feed {tmp_path / 'inbox'}"
    )
    run(f"stream-compact board --output {tmp_path / 'live'}")
    assert_rows_equal(
        StoredTable(spark, tmp_path / "live" / "board").read(),
        [("R1", None, 1, 1, 0.0)],
    )


def test_published_history_is_queryable_after_rename_and_compaction(
    spark, run, tmp_path
):
    history_path = tmp_path / "out" / "history"
    assert "cli.history" in run(f"warehouse-publish cli --warehouse {tmp_path / 'out'}")
    run(f"refresh IN OUT {AS_OF} {PROJECT} --steps history")
    run(f"history-rename R1=R2 --output {history_path}")
    run(f"compact {history_path}")
    assert (
        run(
            f"history-rows {history_path} --milestone R2 --day 2014-02-27 --isclosed 0"
        ).count("R2|")
        == 1
    )
    assert_rows_equal(
        spark.newSession().sql("select milestone from cli.history"), [("R2",)] * 3
    )


def test_snapshot_rows_applies_filters(run, tmp_path):
    run(f"snapshot IN OUT {AS_OF}")
    command = f"snapshot-rows {tmp_path / 'out'} --prefix R --type task --day 2014-03-01 --unresolved --status"
    assert [
        run(f"{command} {status}").count("R1|") for status in ("trial", "Trial")
    ] == [1, 0]


def test_history_export_import_round_trip(run, tmp_path):
    run(f"history-rebuild IN OUT {AS_OF}")
    run(f"history-export {tmp_path / 'out'} {tmp_path / 'export'}")
    for expected_message in ("is now", "was already"):
        assert expected_message in run(
            f"history-import {tmp_path / 'export'} --output {tmp_path / 'new'}"
        )
    original, imported = (
        sorted(run(f"history-rows {tmp_path / name}").splitlines())
        for name in ("out", "new")
    )
    assert original == imported
