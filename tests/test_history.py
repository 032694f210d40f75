"""Tests for the daily history: worked examples, plus captures, repairs and restarts compared with a full rebuild."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.rows import at, change, ticket, work
from ticketloom import Tracker
from ticketloom.functions.times import HOUR
from ticketloom.operators.spans import explode_days
from ticketloom.plans.estimates import estimated_hours
from ticketloom.plans.history import HistoryLayout

STATUS_ONLY = HistoryLayout(["type", "status"])
DATA_SKIPPING_COLUMNS = ("milestone", "status", "id")


def february(day: int, hour: int | None = None):
    return date(2014, 2, day) if hour is None else datetime(2014, 2, day, hour)


def test_remaining_hours_are_estimated_from_nearest_known_value(tracker_of):
    # Times are hour offsets from the end of the day. Each case is (previous, next, current, work entries, expected).
    cases = [
        (("10", -6), ("4", 30), "1", [(2, -3)], 8.0),
        (("10", -30), ("4", 6), "1", [(1, 0), (5, 6)], 5.0),
        (("10", -6), ("4", 6), "1", [], 10.0),
        (None, ("0", 6), "1", [(3, 2)], 0.0),
        (("x", -1), ("0", 6), "1", [(3, 2)], 3.0),
        (("1", -6), None, "1", [(2, -3)], -1.0),
        (None, None, "5", [(2, 50), (9, 100)], 7.0),
        (None, None, None, [(2, -3)], 0.0),
        (None, ("3", 100), "2", [], 2.0),
    ]
    midnight = at("2013-12-11")
    tables = {"ticket": [], "ticket_change": [], "ticket_custom": [], "ticket_time": []}
    for id, (prev_change, next_change, current_value, work_entries, _) in enumerate(
        cases
    ):
        tables["ticket"].append(ticket(id, "2013-12-10"))
        tables["ticket_custom"].append((id, "remaininghours", current_value))
        tables["ticket_time"] += [
            work(id, midnight + start * HOUR, hours) for hours, start in work_entries
        ]
        for value, offset in filter(None, [prev_change, next_change]):
            old, new = ("99", value) if offset < 0 else (value, "99")
            tables["ticket_change"].append(
                change(id, midnight + offset * HOUR, "remaininghours", old, new)
            )
    spans = estimated_hours(
        tracker_of(**tables), date(2013, 12, 10), as_of=datetime(2013, 12, 15, 4)
    )
    assert_rows_equal(
        explode_days(spans).select("id", "remaininghours"),
        [(id, case[-1]) for id, case in enumerate(cases)],
    )


def count_written_rows(table_dir) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("part-*.parquet")
    )


@pytest.fixture
def ten_tickets(tracker_of):
    """Return a factory that builds a ten-ticket tracker with the given changes."""
    tickets = [
        ticket(id, "2014-02-25", milestone="R1" if id else "old", status="new")
        for id in range(10)
    ]
    return lambda *changes: tracker_of(ticket=tickets, ticket_change=list(changes))


@pytest.fixture
def many_tickets(spark, monkeypatch):
    """Return a tracker with enough February 25 tickets that three days of history need more write tasks than cores."""
    monkeypatch.setattr("ticketloom.operators.spans.ROWS_PER_WRITER", 5_000)
    ids = spark.range(2_500 * spark.sparkContext.defaultParallelism)
    tickets = ids.selectExpr("id", f"{at('2014-02-25')} as time", "'R1' as milestone")
    changes = spark.createDataFrame(
        [], "ticket long, time long, field string, oldvalue string, newvalue string"
    )
    return Tracker(spark, ticket=tickets, ticket_change=changes)
