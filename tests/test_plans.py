"""Test physical plan properties that affect performance on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.rows import at
from ticketloom import Tracker
from ticketloom.plans.people import with_display_names
from ticketloom.queries import cubes, current, progress, reports, workflow
from ticketloom.session import materialize

LAZY_QUERIES = [
    current.current_ticket_view,
    progress.milestone_burndown,
    progress.owner_daily_workload,
    workflow.work_per_status_interval,
    workflow.logged_hours_by_milestone,
    cubes.history_cube,
    reports.ticket_status_report,
]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample, no_broadcasts, query
):
    plan = get_query_plan(query(spark, sample))
    assert "Exchange" in plan
    assert not re.findall(
        "Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_burndown_prunes_unused_columns(spark, sample):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(progress.milestone_burndown(spark, sample))
    )
    assert schemas and not re.findall(
        "description|summary|status|arrived", "".join(schemas)
    )


def test_top_n_per_component_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(workflow.stalest_open_tickets(spark, sample)),
    )


def test_burndown_replays_only_tickets_ever_in_release(spark, sample, no_broadcasts):
    plan = (
        progress.milestone_burndown(spark, sample)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    window_subplan = plan.partition("Window")[2]
    assert "LeftSemi" in window_subplan and "StartsWith(newvalue" in window_subplan


def test_status_report_skips_scans_for_unused_display_names(
    spark, sample, no_broadcasts
):
    plan = get_query_plan(reports.ticket_status_report(spark, sample))
    assert (plan.count("/ticket.parquet"), plan.count("/ticket_custom.parquet")) == (
        3,
        1,
    )


def test_display_name_lookup_uses_aqe_skew_join_for_service_account(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    username_expr = "if(id % 9 = 0, string(id), 'robot')"
    tickets = session.range(30_000).selectExpr(
        "id", "'robot' as owner", f"{username_expr} as reporter"
    )
    users = materialize(
        session.range(300).selectExpr(
            f"{username_expr} as sid", "'name' as name", "'N' as value"
        )
    )
    tracker = Tracker(session, ticket=tickets, session_attribute=users)
    enriched_df = with_display_names(tickets, tracker, ["owner", "reporter"])
    assert {row.owner_name for row in enriched_df.collect()} == {"N"}
    assert "skew=true" in get_query_plan(enriched_df)
