"""Tests for the current view, its snapshots and the cubes built on them."""

from datetime import date

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import ticket
from ticketloom import Tracker
from ticketloom.jobs.views import publish_view
from ticketloom.operators.spans import explode_days
from ticketloom.plans import cubes
from ticketloom.plans.current import VIEW_COLUMNS, current_view, update_view
from ticketloom.plans.fields import FieldSpec, configured_fields
from ticketloom.plans.history import history_spans
from ticketloom.queries.demo import AS_OF


def test_configured_fields_extend_view_unless_names_collide(tracker_of):
    values = {
        "due": "2014-02-30",
        "odd.name`": " 7 ",
        "severity": "mine",
        "TotalHours": "9",
        "tier": "x",
        "name": "n",
    }
    tracker = tracker_of(
        ticket=[ticket(1, "2014-01-01", severity="serious")],
        ticket_custom=[(1, name, value) for name, value in values.items()],
        field_specs=[
            *[
                ("due", "date", None),
                ("odd.name`", "text", "integer"),
                ("severity", "text", None),
            ],
            *[
                ("TotalHours", "text", "float"),
                ("tier", "select", "integer"),
                ("name", "text", None),
            ],
        ],
    )
    view = current_view(tracker, configured_fields(tracker))
    assert len(VIEW_COLUMNS) == 49
    assert view.dtypes[49:] == [
        ("due", "date"),
        ("name", "string"),
        ("odd.name`", "int"),
        ("tier", "string"),
    ]
    row = view.first()
    assert (row.severity, row.totalhours, *row[49:]) == (
        "serious",
        0.0,
        None,
        "n",
        7,
        "x",
    )


def test_update_view_replaces_sql_view(spark, tracker_of):
    update_view(tracker_of(ticket=[ticket(1, "2014-01-01")]), "tickets_now")
    update_view(
        tracker_of(ticket=[ticket(2, "2014-01-01")]),
        "tickets_now",
        [FieldSpec("extra")],
        drop=True,
    )
    assert_rows_equal(spark.sql("select id, extra from tickets_now"), [(2, None)])


def test_published_view_is_visible_to_other_sessions(spark, tracker_of, tmp_path):
    for id, drop in ((1, False), (2, False), (3, True)):
        publish_view(
            tracker_of(ticket=[ticket(id, "2014-01-01")]),
            tmp_path,
            "default.published",
            drop=drop,
        )
        assert_rows_equal(spark.newSession().sql("select id from published"), [(id,)])


def test_cube_over_view_matches_cube_over_fact_table(spark, messy):
    tracker = Tracker(spark, messy)
    hierarchies = [
        cubes.weekly("resolutiontime"),
        cubes.versions("resolvedinversion"),
        cubes.members("owner"),
    ]
    totals = cubes.cube(current_view(tracker), hierarchies)
    assert_tables_equal(
        totals,
        cubes.cube(
            cubes.ticket_facts(tracker, [h.name for h in hierarchies]), hierarchies
        ),
    )

    grouping_set_totals = totals.groupBy(*(h.depth_column for h in hierarchies)).agg(
        F.sum("tickets").alias("tickets")
    )
    assert_rows_equal(
        grouping_set_totals.select("tickets"),
        [(tracker.tickets.count(),)] * (4 * 5 * 2),
    )


def test_replayed_cube_matches_cube_over_daily_snapshots(spark, messy):
    tracker = Tracker(spark, messy)
    hierarchies = [
        cubes.monthly("changetime"),
        cubes.weekly("resolutiontime").top(2),
        cubes.members("type"),
    ]
    spans = history_spans(tracker, AS_OF).withColumnRenamed(
        "_resolutiontime", "resolutiontime"
    )
    daily_snapshots = explode_days(spans, "snapshottime")
    expected = cubes.cube(
        daily_snapshots, [cubes.snapshot_calendar(), *hierarchies], count="ticket_days"
    )
    assert_tables_equal(cubes.replayed_cube(tracker, AS_OF, hierarchies), expected)


def test_any_number_of_fields_can_be_configured(tracker_of):
    names = [f"field_{i:04}" for i in range(1_200)]
    fields = configured_fields(
        tracker_of(field_specs=[(name, "text", None) for name in reversed(names)])
    )
    assert [spec.name for spec in fields] == names
