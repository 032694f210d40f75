"""Each streaming job against the batch result, through late rows, repeated rows and a crash."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import arrow_table, at, change, ticket, work, write_tables
from tests.scans import ScanCounter
from ticketloom import Tracker
from ticketloom.functions.times import DAY, SECOND, utc_date
from ticketloom.plans.changes import is_late
from ticketloom.plans.stays import stays
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF
from ticketloom.sources.tracker import SCHEMAS
from ticketloom.streaming.activity import ActivityStream
from ticketloom.streaming.board import NEW_TICKETS_SCHEMA, BoardStream
from ticketloom.streaming.current_fields import CurrentFieldsStream
from ticketloom.streaming.deadlines import DeadlineStream
from ticketloom.streaming.feeds import Feed
from ticketloom.streaming.history import HistoryStream
from ticketloom.streaming.overspend import OverspendStream
from ticketloom.streaming.status_hours import StatusHoursStream


@pytest.fixture
def deliver(tmp_path):
    """Puts one more file in a feed that is read a file at a time."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add(rows, table="ticket_change") -> Feed:
        number = len(list(inbox.iterdir())) + 1
        file = inbox / f"{number}.parquet"
        pq.write_table(arrow_table(SCHEMAS[table], rows), file)
        os.utime(file, (number, number))
        return Feed(str(inbox), files_per_batch=1)

    return add


@pytest.fixture
def after_messy_feed(spark, messy, deliver, tmp_path, stop_before_publishing):
    """Runs a job over the messy log in three overlapping files, with a crash at ``table`` in the second."""

    def run(job_type, table, **settings):
        def start():
            return job_type(Tracker(spark, messy), str(tmp_path / "job"), **settings)

        log = pq.read_table(f"{messy}/ticket_change.parquet").sort_by("arrived")
        rows = [tuple(row.values()) for row in log.to_pylist()]
        third = len(rows) // 3
        start().follow(deliver(rows[:third]))
        stop_before_publishing(table)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start().follow(deliver(rows[third - 40 : 2 * third]))
        job = start()
        job.follow(deliver(rows[:40] + rows[2 * third - 40 :]))
        return job

    return run


def test_current_fields(after_messy_feed):
    job = after_messy_feed(CurrentFieldsStream, "current_fields")
    changes = sorted(
        job.tracker.changes.filter("field != 'comment'").collect(),
        key=lambda row: row.time,
    )
    latest = {(row.ticket, row.field): (row.newvalue, row.time) for row in changes}
    found = job.read().withColumn("changed_at", F.unix_micros("changed_at"))
    assert_rows_equal(found, [(*key, *value) for key, value in latest.items()])


def test_daily_activity(after_messy_feed):
    job = after_messy_feed(ActivityStream, "daily_activity")
    counted = job.tracker.changes.filter(~is_late(7 * DAY)).distinct()
    expected = counted.groupBy(utc_date("time").alias("day"), "field").agg(
        F.count("*").alias("changes"),
        F.count_distinct("ticket").alias("tickets"),
        F.count_if(is_late()).alias("late_changes"),
    )
    assert_tables_equal(job.read(), expected)


@pytest.mark.parametrize("table", ["stays", "status_hours"])
def test_status_hours(after_messy_feed, table):
    job = after_messy_feed(StatusHoursStream, table)
    finished = (
        stays(job.tracker, AS_OF).filter("not is_current").groupBy("ticket", "status")
    )
    assert_tables_equal(
        job.read(),
        finished.agg(F.count("*").alias("visits"), F.sum("hours").alias("hours")),
    )


def test_status_hours_go_on_after_a_quiet_batch_and_a_compaction(
    tracker_of, deliver, tmp_path
):
    tracker = tracker_of(ticket=[ticket(1, "2014-02-01")])
    folder = str(tmp_path / "job")
    for hour, field, left in (
        (2, "status", "new"),
        (9, "status", "review"),
        (3, "comment", "1"),
        (5, "status", "new"),
    ):
        job = StatusHoursStream(tracker, folder)
        job.follow(deliver([change(1, f"2014-02-01 0{hour}:00", field, left, None)]))
        job.compact()
    assert_rows_equal(job.read(), [(1, "new", 2, 5.0), (1, "review", 1, 4.0)])


def test_a_day_is_written_once_arrivals_are_more_than_a_day_past_it(
    tracker_of, deliver, tmp_path
):
    job = HistoryStream(
        tracker_of(ticket=[ticket(1, "2014-02-01")]), str(tmp_path / "job")
    )
    for delay, last_day in ((0, date(2014, 2, 1)), (1, date(2014, 2, 2))):
        job.follow(deliver([change(9, "2014-02-04", "comment", None, None, delay)]))
        assert job.history.last_day() == last_day


def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    tracker_of, deliver, tmp_path
):
    class Unacknowledged(ActivityStream):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError("stopped by the test")

    tracker = tracker_of()
    folder = str(tmp_path / "job")
    first, second = (
        change(1, f"2014-02-01 {hour}:00", "owner", None, None) for hour in (10, 11)
    )
    with pytest.raises(StreamingQueryException):
        Unacknowledged(tracker, folder).follow(deliver([first]))
    job = ActivityStream(tracker, folder)
    job.follow(deliver([first, second]))
    assert_rows_equal(job.read(), [(date(2014, 2, 1), "owner", 2, 1, 0)])


def test_alerts_are_added_updated_and_withdrawn(tracker_of, deliver, tmp_path):
    tracker = tracker_of(
        ticket=[ticket(id, "2014-01-01") for id in (1, 2, 3)],
        ticket_custom=[
            (id, "estimatedhours", hours)
            for id, hours in ((1, "2"), (2, "2"), (3, "0"), (9, "2"))
        ],
    )
    steps = [
        ([(1, 2), (2, 1.5), (2, 1.5), (3, 5), (9, 5)], [(2, 1.0, 2)]),
        ([(1, 1), (2, 1)], [(1, 1.0, 2), (2, 2.0, 3)]),
        ([(2, -2)], [(1, 1.0, 2)]),
        ([(1, -2)], []),
    ]
    for entries, alerts in steps:
        job = OverspendStream(tracker, str(tmp_path / "job"))
        job.follow(
            deliver(
                [work(id, "2014-02-01", hours) for id, hours in entries], "ticket_time"
            )
        )
        assert_rows_equal(job.read().select("id", "overspend", "entries"), alerts)


def test_deadlines_fall_due_once_by_the_status_at_that_moment(
    tracker_of, deliver, tmp_path, stop_before_publishing
):
    first = at("2014-01-16")
    early = [
        change(2, first, "status", "trial", "converted", delay=0),
        change(3, first + 1, "status", "trial", None),
        change(9, first, "comment", None, None, delay=DAY),
    ]
    later = [
        change(4, first, "status", "new", "trial", delay=DAY),
        change(5, first - SECOND, "status", "new", "trial", delay=2 * DAY),
        change(4, "2014-01-30", "status", "trial", "closed"),
    ]
    tickets = [
        ticket(id, at("2014-01-01") + 999_999, status="trial") for id in range(1, 6)
    ]
    tracker = tracker_of(ticket=tickets, ticket_change=early + later)
    folder = str(tmp_path / "job")

    DeadlineStream(tracker, folder).follow(deliver(early))
    assert DeadlineStream(tracker, folder).read().isEmpty()
    feed = deliver(later)
    stop_before_publishing("notices")
    with pytest.raises(StreamingQueryException):
        DeadlineStream(tracker, folder).follow(feed)
    job = DeadlineStream(tracker, folder)
    job.follow(feed)
    job.complete(datetime(2014, 1, 31))
    settled = [(1, 15), (1, 25), (3, 15), (4, 15), (4, 25)]
    assert_rows_equal(job.read().select("id", "band"), settled)
    job.complete(AS_OF)
    job.complete(AS_OF)
    assert_rows_equal(job.read().select("id", "band"), [*settled, (1, 30)])


def test_activity_counts_punctual_changes_in_a_file_that_was_held_up(
    tracker_of, deliver, tmp_path
):
    job = ActivityStream(tracker_of(), str(tmp_path / "job"))
    for day in (20, 21, 1, 1):
        job.follow(deliver([change(1, f"2014-02-{day:02}", "owner", None, None)]))
    assert_rows_equal(
        job.read(), [(date(2014, 2, day), "owner", 1, 1, 0) for day in (1, 20, 21)]
    )


@pytest.mark.parametrize(
    "job_type",
    [CurrentFieldsStream, StatusHoursStream, OverspendStream, ActivityStream],
)
def test_a_small_batch_on_a_large_table_writes_few_rows(
    tracker_of, deliver, tmp_path, job_type
):
    def rows(ids, day):
        if job_type is OverspendStream:
            return [work(id, day, 3) for id in ids]
        return [change(id, day, "status", "new", "review") for id in ids]

    def written():
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job").rglob("part-*.parquet")
        )

    ids = range(3_000)
    estimates = [(id, "estimatedhours", "1") for id in ids]
    tracker = tracker_of(
        ticket=[ticket(id, "2014-01-01") for id in ids], ticket_custom=estimates
    )
    job = job_type(tracker, str(tmp_path / "job"))
    job.follow(deliver(rows(ids, "2014-02-01"), job.source_table))
    before = written()
    job.follow(deliver(rows([7], "2014-02-01 10:00"), job.source_table))
    assert before >= len(ids) and 0 < written() - before <= 2


@pytest.mark.parametrize("job_type", [BoardStream, StatusHoursStream, OverspendStream])
def test_a_batch_of_one_ticket_reads_little_of_the_state_and_the_tickets(
    spark, tracker_of, deliver, tmp_path, job_type
):
    def follow(ids, day):
        changes = [change(id, day, "status", "new", "review") for id in ids]
        feed = deliver(
            (
                [work(id, day, 3) for id in ids]
                if job_type is OverspendStream
                else changes
            ),
            job.source_table,
        )
        job.follow(
            *([Feed(str(tmp_path / "new"))] if job_type is BoardStream else []), feed
        )

    ids = range(150_000)
    (tmp_path / "new").mkdir()
    pq.write_table(
        arrow_table(NEW_TICKETS_SCHEMA, [(id, "R1", "new", "task", "1") for id in ids]),
        tmp_path / "new" / "all",
    )
    estimates = [(id, "estimatedhours", "1") for id in ids]
    job = job_type(
        tracker_of(ticket=[ticket(id, 0) for id in ids], ticket_custom=estimates),
        str(tmp_path / "job"),
    )
    follow(ids, at("2014-02-01"))
    with ScanCounter(spark) as scans:
        follow([70_000], at("2014-01-31"))
    assert 0 < scans.rows < len(ids) / 5


def test_deadlines_read_only_tickets_that_fall_due_and_new_files(
    spark, deliver, tmp_path
):
    def add_trials(name, times):
        trials = [ticket(id, time, status="trial") for id, time in times.items()]
        pq.write_table(
            arrow_table(SCHEMAS["ticket"], trials), tickets / name, row_group_size=1_000
        )

    def follow(now):
        job.follow(deliver([change(0, now, "comment", None, None, delay=DAY)]))

    tickets = tmp_path / "ticket.parquet"
    start = at("2013-11-01")
    minute = 60 * SECOND
    tickets.mkdir()
    pq.write_table(
        arrow_table(SCHEMAS["ticket_change"], []), tmp_path / "ticket_change.parquet"
    )
    created = {id: start + id * minute + 999_999 for id in range(150_000)}
    back_dated = {200_000: start}
    job = DeadlineStream(Tracker(spark, str(tmp_path)), str(tmp_path / "job"))
    now = at("2014-02-01") + 5 * minute
    add_trials("first", created)
    follow(at("2014-02-01"))
    add_trials("second", back_dated)
    with ScanCounter(spark) as scans:
        follow(now)
    assert 0 < scans.rows < len(created) / 5

    seconds = {
        id: time // SECOND * SECOND for id, time in (created | back_dated).items()
    }
    due = {
        band: [id for id, time in seconds.items() if time + band * DAY < now]
        for band in (15, 25, 30)
    }
    found = job.read().groupBy("band").agg(F.count("*"), F.sum("id"))
    assert_rows_equal(found, [(band, len(ids), sum(ids)) for band, ids in due.items()])


def test_running_jobs_take_in_a_trial_that_turns_up_between_batches(
    tracker_of, deliver, tmp_path
):
    first = ticket(1, "2014-02-20")
    second = ticket(2, "2014-01-01", status="trial")
    start = change(2, "2014-01-02", "status", "new", "trial")
    deliver([start, change(1, "2014-02-22", "comment", None, None)])
    for day in (24, 26):
        feed = deliver([change(1, f"2014-02-{day}", "comment", None, None)])

    def run(job_type):
        class Interleaved(job_type):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                write_tables(
                    Path(self.tracker.location),
                    ticket=[first, second],
                    ticket_change=[start],
                )

        job = Interleaved(tracker_of(ticket=[first]), str(tmp_path / job_type.__name__))
        job.follow(feed)
        return job.read()

    assert_rows_equal(
        run(DeadlineStream).select("id", "band"), [(2, 15), (2, 25), (2, 30)]
    )
    assert_rows_equal(
        run(HistoryStream).groupBy("id", "status").count(),
        [(1, None, 5), (2, "new", 1), (2, "trial", 54)],
    )


@pytest.mark.parametrize("table", ["tallies", "board", "tickets"])
def test_the_board_follows_two_feeds_through_a_crash(
    tracker_of, deliver, tmp_path, stop_before_publishing, table
):
    tracker = tracker_of(closed_statuses=[("task", "done")])
    inbox = tmp_path / "new"
    inbox.mkdir()

    def follow(tickets, changes):
        pq.write_table(
            arrow_table(NEW_TICKETS_SCHEMA, tickets),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job = BoardStream(tracker, str(tmp_path / "job"))
        job.follow(Feed(str(inbox)), deliver(changes))
        return job.read()

    huge = (1, "R1", "new", "task", "9" * 300)
    early = change(2, "2014-02-03", "status", "review", "done")
    assert_rows_equal(follow([huge], [early]), [("R1", "new", 1, 1, 1e300)])
    later = [
        change(1, "2014-02-04", "remaininghours", None, ".5"),
        change(1, "2014-02-04", "milestone", "R1", None),
        change(2, "2014-02-02", "status", "new", "review"),
        change(3, "2014-02-02", "status", "new", "review"),
    ]
    stop_before_publishing(table)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        follow([huge, (2, "R1", "new", "task", "2")], later)
    assert_rows_equal(
        follow([], later), [(None, "new", 1, 1, 0.5), ("R1", "done", 1, 0, 2.0)]
    )
