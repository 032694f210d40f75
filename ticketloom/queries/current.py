"""Queries for the current ticket view, its snapshots, and current-state aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketloom.jobs.snapshots import look_up_snapshots, snapshot_table, take_snapshot
from ticketloom.plans import backlog
from ticketloom.plans.current import (
    SNAPSHOT_COLUMNS,
    non_conflicting_fields,
    current_view,
    update_view,
    with_custom_fields,
)
from ticketloom.plans.fields import FieldSpec, configured_fields
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF, RELEASE, SPRINT, union_lookups
from ticketloom.session import materialize, new_scratch_path
from ticketloom.sources.tracker import Tracker

_CALENDAR = ("year", "quarter", "month", "week", "day")


def _with_calendar_sql(column: str) -> str:
    return f"{column}, " + sql.expand_template(
        f"$({column})::int as {column}_$", _CALENDAR
    )


def _with_version_sql(column: str) -> str:
    parts = enumerate(("major", "minor", "point", "patch"), start=1)
    return ", ".join(
        [
            column,
            *(
                f"{sql.version_part(column, group)} as {column}_{part}"
                for group, part in parts
            ),
        ]
    )


def current_ticket_view(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return the current view, with one wide, typed row per ticket."""
    return update_view(Tracker(spark, source))


CURRENT_VIEW_SQL = f"""
select id, type, {_with_calendar_sql("time")}, {_with_calendar_sql("changetime")},
       {_with_calendar_sql("resolutiontime")}, summary, description, cc, component, severity, priority,
       owner, {sql.user_setting("name", "owner")} as owner_name,
       reporter, {sql.user_setting("name", "reporter")} as reporter_name,
       qualityassurancecontact, {sql.user_setting("name", "qualityassurancecontact")} as qualityassurancecontact_name,
       {_with_version_sql("version")}, {_with_version_sql("resolvedinversion")},
       milestone, status, resolution, keywords, estimatedhours, totalhours, remaininghours
from (select t.* replace ({sql.expand_template("date_trunc('second', make_timestamp(t.$)) as $", ["time", "changetime"])}),
             date_trunc('second', make_timestamp({sql.last_change("resolution")})) as resolutiontime,
             {sql.custom("qualityassurancecontact")} as qualityassurancecontact,
             {sql.custom("resolvedinversion")} as resolvedinversion
      from {sql.TICKETS_WITH_HOURS} t)
"""


def configured_ticket_view(spark: SparkSession, source: str) -> DataFrame:
    """Return the current view with an extra typed column for each field configured in the tracker."""
    tracker = Tracker(spark, source)
    return current_view(tracker, configured_fields(tracker))


CUSTOM_FIELDS = (
    FieldSpec("effort", "text", "float"),
    FieldSpec("story_points", "text", "integer"),
    FieldSpec("due_date", "date", "string"),
    FieldSpec("support_tier", "select", "integer"),
    FieldSpec("requested_id", "text", "string"),
    FieldSpec("reportfile", "text", "string"),
    FieldSpec("severity", "text", "string"),
)


def current_view_custom_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return the columns :data:`CUSTOM_FIELDS` adds to the view. The built-in severity is not overwritten."""
    tracker = Tracker(spark, source)
    return with_custom_fields(
        tracker.tickets.select("id", "severity"),
        tracker,
        non_conflicting_fields(CUSTOM_FIELDS),
    )


CUSTOM_FIELDS_SQL = f"""
select id, severity,
       coalesce({sql.number(sql.custom("effort"))}, 0) as effort,
       coalesce({sql.integer(sql.custom("story_points"))}, 0) as story_points,
       {sql.date(sql.custom("due_date"))} as due_date,
       {sql.expand_template(sql.custom("$") + " as $", ["support_tier", "requested_id", "reportfile"])}
from ticket t
"""


def snapshot_current_view(spark: SparkSession, source: str) -> DataFrame:
    """Return the snapshot table after writing two dates, repeating the second to exercise idempotency."""
    current_df = current_view(Tracker(spark, source))
    table = snapshot_table(spark, new_scratch_path(spark, "snapshots"))
    for snapshot_date in (date(2014, 2, 28), date(2014, 3, 1), date(2014, 3, 1)):
        take_snapshot(current_df, table, snapshot_date)
    return table.read()


SNAPSHOTS_SQL = f"""
select {_with_calendar_sql("snapshottime")},
       * exclude (snapshottime, summary, description, cc, owner_name, reporter_name, qualityassurancecontact_name)
from (select unnest([date '2014-02-28', date '2014-03-01']) as snapshottime, * from ({CURRENT_VIEW_SQL}))
"""


def snapshot_selective_reads(spark: SparkSession, source: str) -> DataFrame:
    """Union snapshot lookups by milestone, status and type with a release's unresolved tickets on one date."""
    current_df = materialize(
        current_view(Tracker(spark, source)).selectExpr(*SNAPSHOT_COLUMNS)
    )
    table = snapshot_table(spark, new_scratch_path(spark, "snapshots"))
    for snapshot_date in (date(2014, 2, 28), date(2014, 3, 1)):
        take_snapshot(current_df, table, snapshot_date)
    return union_lookups(
        milestone=look_up_snapshots(table, milestone=SPRINT),
        status=look_up_snapshots(table, status="review"),
        type=look_up_snapshots(table, ticket_type="incident"),
        release_on_day=look_up_snapshots(
            table, milestone_prefix=RELEASE, day=date(2014, 3, 1), unresolved=True
        ),
    )


LOOKED_UP_SNAPSHOTS_SQL = f"""
with snapshots as materialized ({SNAPSHOTS_SQL})
select 'milestone' as lookup, * from snapshots where milestone = '{SPRINT}'
union all
select 'status', * from snapshots where status = 'review'
union all
select 'type', * from snapshots where type = 'incident'
union all
select 'release_on_day', * from snapshots
where snapshottime = '2014-03-01' and starts_with(milestone, '{RELEASE}') and resolution is null
"""


def ticket_nested_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticket with its keywords, watchers and custom field values as arrays."""
    return backlog.nested_tickets(Tracker(spark, source))


NESTED_TICKETS_SQL = f"""
select id, summary, {sql.pieces("keywords")} as keywords, {sql.pieces("cc")} as cc,
       coalesce((select list({{'name': name, 'value': value}} order by name) from ticket_custom where ticket = id), [])
       as custom
from ticket t
"""


def _explode_list_sql(column: str) -> str:
    return f"""(
        select distinct id, time, totalhours, remaininghours, is_open, trim(piece, ' ') as member
        from (select *, not {sql.closed()} as is_open, unnest({sql.pieces(column)}) as piece
              from {sql.TICKETS_WITH_HOURS} t)
        where trim(piece, ' ') <> ''
    )"""


def keyword_totals(spark: SparkSession, source: str) -> DataFrame:
    """Tickets, open tickets and hours per keyword."""
    return backlog.totals_by_keyword(Tracker(spark, source))


KEYWORD_TOTALS_SQL = f"""
select member as keyword, count(*) as tickets, count(*) filter (is_open) as open_tickets,
       sum(totalhours) as totalhours, sum(remaininghours) as remaininghours
from {_explode_list_sql("keywords")}
group by member
"""


def watcher_open_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return the name, email address and open ticket count for each user on a cc list."""
    return backlog.watchers(Tracker(spark, source))


WATCHERS_SQL = f"""
select member as watcher, {sql.user_setting("name", "member")} as name, {sql.user_setting("email", "member")} as email,
       count(*) as tickets, count(*) filter (is_open) as open_tickets,
       first(id order by time, id) filter (is_open) as oldest_open
from {_explode_list_sql("cc")}
group by member
"""


def backlog_ageing(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate open tickets by priority and age bucket, with remaining hours and overdue counts."""
    return backlog.ageing(Tracker(spark, source), AS_OF)


BACKLOG_AGEING_SQL = f"""
select priority, case when age >= 90 then 90 when age >= 30 then 30 when age >= 7 then 7 else 0 end as age_band,
       count(*) as tickets, sum(remaininghours) as remaininghours,
       count(*) filter (due < {sql.day(sql.NOW)}) as overdue
from (select *, ({sql.NOW} // 1000000 - time // 1000000) / 86400 as age, {sql.date(sql.custom("due_date"))} as due
      from {sql.TICKETS_WITH_HOURS} t where not {sql.closed()})
group by all
"""


def milestone_overspend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate estimated, spent and overspent hours by milestone, with the most overspent ticket."""
    return backlog.overspend_by_milestone(Tracker(spark, source))


MILESTONE_OVERSPEND_SQL = f"""
select milestone, count(*) as tickets, count(*) filter (excess > 0) as overspent_tickets,
       {sql.expand_template("sum($) as $", sql.HOURS_FIELDS)}, sum(excess) as overspend,
       first(id order by round(excess, 6) desc, id) filter (excess > 0) as worst_ticket
from (select *, greatest(totalhours - estimatedhours, 0) as excess from {sql.TICKETS_WITH_HOURS})
group by milestone
"""
