"""Queries for time in status, workflow transitions, and worklogs."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import stays, workflow, worklog
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF
from ticketloom.sources.tracker import Tracker

_STATUS_CHANGES = f"(from {sql.CHANGE_LOG} where field = 'status')"

_OPEN_INTERVALS = f"""(
    select t.id as ticket, t.status,
           coalesce((select max(c.time) from {_STATUS_CHANGES} c where c.ticket = t.id and c.newvalue = t.status),
                    t.time) // 1000 as startdate,
           {sql.NOW} // 1000 as enddate
    from ticket t
)"""

COMPLETED_INTERVALS_SQL = f"""
select c.ticket, c.time, c.oldvalue as status, c.newvalue, t.type, t.priority,
       coalesce(lag(c.time) over (partition by c.ticket order by c.time), t.time) // 1000 as startdate,
       c.time // 1000 as enddate
from {_STATUS_CHANGES} c join ticket t on t.id = c.ticket
"""


def status_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return all completed and open status intervals for each ticket."""
    return stays.stays(Tracker(spark, source), AS_OF)


STATUS_INTERVALS_SQL = f"""
select ticket, row_number() over (partition by ticket order by time nulls last) as seq, status, startdate, enddate,
       time is null as is_current, (enddate - startdate) / 3600000 as hours
from (({COMPLETED_INTERVALS_SQL}) union all by name {_OPEN_INTERVALS})
"""


def workflow_status_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the visit count, total hours and last entry time per ticket and status, for any workflow."""
    totals_df = stays.status_totals(Tracker(spark, source), AS_OF)
    return totals_df.filter("visits > 0").select(
        "ticket", "status", "visits", "hours", "last_entered"
    )


STATUS_HOURS_SQL = f"""
select ticket, status, count(*) as visits, sum(enddate - startdate) / 3600000 as hours,
       (select epoch_ms(max(c.time) // 1000) from {_STATUS_CHANGES} c
        where c.ticket = s.ticket and c.newvalue = s.status) as last_entered
from ({STATUS_INTERVALS_SQL}) s
group by ticket, status
"""


def first_entry_status_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return hours per ticket and status using the legacy rule: measure every interval from the first entry."""
    totals_df = stays.status_totals(
        Tracker(spark, source), AS_OF, from_first_entry=True
    )
    return totals_df.filter("visits > 0").selectExpr(
        "ticket", "status", "visits as intervals", "untimed as unknown_starts", "hours"
    )


FIRST_ENTRY_HOURS_SQL = f"""
with finished as (
    select c.ticket, c.oldvalue as status,
           if(exists (from {_STATUS_CHANGES} e where e.ticket = c.ticket and e.newvalue = c.oldvalue),
              (select min(e.time) from ticket_change e
               where e.ticket = c.ticket and e.newvalue = c.oldvalue and e.time < c.time),
              t.time) // 1000 as startdate,
           c.time // 1000 as enddate
    from {_STATUS_CHANGES} c join ticket t on t.id = c.ticket
)
select ticket, status, count(*) as intervals, count(*) filter (startdate is null) as unknown_starts,
       sum(enddate - startdate) / 3600000 as hours
from (from finished union all {_OPEN_INTERVALS})
group by all
"""


def stalest_open_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten open tickets per component by time in their current status."""
    return stays.stalest_tickets(Tracker(spark, source), AS_OF)


STALEST_TICKETS_SQL = f"""
select component, row_number() over (partition by component order by startdate, id)::int as place,
       id, t.status, owner, summary, (enddate - startdate) / 86400000 as days_in_current_status
from ticket t join {_OPEN_INTERVALS} s on s.ticket = t.id
where not {sql.closed()}
qualify place <= 10
"""


def approx_status_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate percentiles of interval duration per status and priority."""
    return stays.stay_percentiles(Tracker(spark, source))


def status_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return status transition counts and the average time before each transition, per ticket type."""
    return workflow.transition_matrix(Tracker(spark, source))


TRANSITIONS_SQL = f"""
select type, status as from_status, newvalue as to_status, count(*) as transitions,
       count(distinct ticket) as tickets, avg(enddate - startdate) / 3600000 as avg_hours,
       count(*) / sum(count(*)) over (partition by type, status) as share
from ({COMPLETED_INTERVALS_SQL})
group by type, status, newvalue
"""


def workflow_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the observed workflow paths with total and reworked ticket counts."""
    return workflow.status_paths(Tracker(spark, source))


WORKFLOW_PATHS_SQL = f"""
with visits as (
    select id, type, null as time, coalesce({sql.initial_value("status")}, '?') as status from ticket t
    union all
    select id, type, c.time, coalesce(newvalue, '?') from ticket t join {_STATUS_CHANGES} c on c.ticket = t.id
),
routes as (
    select id, type, string_agg(status, '>' order by time nulls first) as path, max(n) > 1 as reworked,
           sum(n) - 1 as changes
    from (select id, type, status, first(time order by time nulls first) as time, count(*) as n
          from visits group by all)
    group by all
)
select type, path, count(*) as tickets, count(*) filter (reworked) as reworked_tickets,
       sum(changes)::bigint as status_changes
from routes
group by all
"""

_CLOSE_REOPEN_EVENTS = f"""(
    select t.id, t.type, t.component, c.time, {sql.closed("c.newvalue")} as closes
    from {_STATUS_CHANGES} c join ticket t on t.id = c.ticket
    where {sql.closed("c.newvalue")} <> {sql.closed("c.oldvalue")}
)"""


def opened_closed_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly opened, closed and reopened counts and the running balance per component."""
    return workflow.weekly_balance(Tracker(spark, source))


WEEKLY_BALANCE_SQL = f"""
select *, sum(opened + reopenings - closings) over (partition by component order by week_start)::bigint as balance
from (select component, date_trunc('week', make_timestamp(time))::date as week_start,
             count(*) filter (closes is null) as opened, count(*) filter (closes) as closings,
             count(*) filter (not closes) as reopenings
      from (select component, time from ticket union all by name {_CLOSE_REOPEN_EVENTS})
      group by all)
"""


def reopen_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the reopen rate of closed tickets per component and type."""
    return workflow.reopenings(Tracker(spark, source))


REOPEN_RATES_SQL = f"""
with crossings as {_CLOSE_REOPEN_EVENTS},
closed as (select id, component, type, min(time) as time from crossings where closes group by all)
select component, type, count(*) as closed_tickets, count(*) filter (n > 0) as reopened_tickets,
       sum(n)::bigint as reopenings, reopened_tickets / closed_tickets as reopen_rate
from (select *, (select count(*) from crossings r where r.id = c.id and not r.closes and r.time > c.time) as n
      from closed c)
group by component, type
"""


def lead_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return exact percentiles of lead time (creation to resolution) per type and priority."""
    return workflow.lead_times(Tracker(spark, source))


LEAD_TIMES_SQL = f"""
select type, priority, count(*) as tickets, avg(days) as avg_days,
       list(days order by days)[(count(*) + 1) // 2] as p50_days,
       list(days order by days)[(9 * count(*) + 9) // 10] as p90_days, max(days) as max_days
from (select *, ({sql.last_change("resolution")} - t.time) / 86400000000 as days from ticket t where resolution <> '')
where days is not null
group by type, priority
"""


def work_per_status_interval(spark: SparkSession, source: str) -> DataFrame:
    """Return the work logged during each status interval of each ticket."""
    return worklog.work_per_stay(Tracker(spark, source), AS_OF)


WORK_PER_INTERVAL_SQL = f"""
select s.ticket, seq, status, count(w.ticket) as entries, coalesce(sum(seconds_worked), 0)::bigint as seconds_worked
from ({STATUS_INTERVALS_SQL}) s
left join ticket_time w on w.ticket = s.ticket and time_started * 1000 >= startdate and time_started * 1000 < enddate
group by all
"""


def worklog_nearest_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Return the remaining-hours estimates recorded immediately before and after each worklog start time."""
    return worklog.values_around_work(Tracker(spark, source))


NEAREST_ESTIMATES_SQL = f"""
with edits as (from {sql.CHANGE_LOG} where field = 'remaininghours')
select w.*, make_timestamp(p.time) as previous_time, p.newvalue as previous_value,
       make_timestamp(n.time) as next_time, n.oldvalue as next_value
from (select ticket, time_started, count(*) as entries from ticket_time group by all) w
asof left join edits p on p.ticket = w.ticket and p.time < w.time_started * 1000000
asof left join edits n on n.ticket = w.ticket and n.time >= w.time_started * 1000000
"""


def logged_hours_by_milestone(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly logged hours by the ticket's milestone and component as of each worklog start time."""
    return worklog.monthly_bookings(Tracker(spark, source))


MONTHLY_BOOKINGS_SQL = f"""
select month_start, milestone, component, count(*) as entries, count(distinct id) as tickets,
       coalesce(sum(seconds_worked), 0) / 3600 as hours
from (select id, seconds_worked, date_trunc('month', make_timestamp(time_started * 1000000))::date as month_start,
             {sql.value_before("milestone", "w.time_started * 1000000")} as milestone,
             {sql.value_before("component", "w.time_started * 1000000")} as component
      from ticket_time w join ticket t on t.id = w.ticket)
group by all
"""
