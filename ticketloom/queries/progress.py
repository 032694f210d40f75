"""Queries for burndown, burnup, cumulative flow and workload."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import progress
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF, LAST_DAY, RELEASE
from ticketloom.queries.history import DAILY_HISTORY_SQL
from ticketloom.sources.tracker import Tracker


def milestone_burndown(spark: SparkSession, source: str) -> DataFrame:
    """Sum the remaining hours of the demo release's unresolved tickets by day."""
    return progress.burndown(Tracker(spark, source), AS_OF, RELEASE)


BURNDOWN_SQL = f"""
select _snapshottime as day, sum(remaininghours) as remaining
from ({DAILY_HISTORY_SQL})
where starts_with(milestone, '{RELEASE}') and resolution is null
group by day
order by day
"""


def burndown_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit a two-week linear trend per milestone and estimate the days until remaining hours reach zero."""
    return progress.burndown_trend(Tracker(spark, source), AS_OF)


BURNDOWN_TREND_SQL = f"""
with totals as (
    select milestone, day - date '{LAST_DAY}' as x, sum({sql.logged("remaininghours")}) as y
    from {sql.daily_values(["milestone", "resolution", "remaininghours"])}
    where resolution is null
    group by all
),
fitted as (
    select milestone, round(arg_max(y, x), 6) as remaining,
           round((14 * sum(x * y) - sum(x) * sum(y)) / (14 * sum(x * x) - sum(x) * sum(x)), 6) as slope
    from (select m.*, coalesce(y, 0) as y
          from (select milestone, unnest(range(-13, 1)) as x from totals where x = 0) m
          left join totals t on t.milestone is not distinct from m.milestone and t.x = m.x)
    group by milestone
)
select *, case when remaining > 0 and slope < 0 then -remaining / slope end as days_to_zero from fitted
"""


def milestone_burnup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate total and closed ticket counts and effort by milestone and day."""
    return progress.burnup(Tracker(spark, source), AS_OF)


BURNUP_SQL = f"""
select _snapshottime as day, milestone, count(*) as tickets, count(*) filter (isclosed = 1) as closed_tickets,
       coalesce(sum(effort), 0) as effort, coalesce(sum(effort) filter (isclosed = 1), 0) as closed_effort
from ({DAILY_HISTORY_SQL})
group by all
"""


def cumulative_flow(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets by milestone and status at the end of each day."""
    return progress.status_flow(Tracker(spark, source), AS_OF)


STATUS_FLOW_SQL = f"""
select day, milestone, status, count(*) as tickets,
       count(*) / sum(count(*)) over (partition by day, milestone) as share
from {sql.daily_values(["milestone", "status"])}
group by day, milestone, status
"""


def milestone_scope_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count the tickets created in, moved into and moved out of each milestone per day."""
    return progress.scope_changes(Tracker(spark, source), AS_OF)


SCOPE_CHANGES_SQL = f"""
with days as (from {sql.daily_values(["milestone"])}),
moves as (
    select d.day, d.milestone as target, p.milestone as origin
    from days d join days p on p.id = d.id and p.day = d.day - 1
    where d.milestone is distinct from p.milestone
),
events as (
    select day, milestone, 'created' as kind from days where day = {sql.day("time")}
    union all select day, target, 'moved_in' from moves
    union all select day, origin, 'moved_out' from moves
)
select day, milestone, {sql.expand_template("count(*) filter (kind = '$') as $", ["created", "moved_in", "moved_out"])},
       (select count(*) from days d where d.day = e.day and d.milestone is not distinct from e.milestone) as tickets
from events e
group by day, milestone
"""


def owner_daily_workload(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate open ticket counts and remaining hours by owner at the end of each day."""
    return progress.owner_workload(Tracker(spark, source), AS_OF)


OWNER_WORKLOAD_SQL = f"""
select _snapshottime as day, owner, {sql.user_setting("name", "owner")} as owner_name, count(*) as open_tickets,
       coalesce(sum(remaininghours), 0) as remaininghours, max(_snapshottime - time::date)::int as oldest_days
from ({DAILY_HISTORY_SQL})
where isclosed = 0
group by _snapshottime, owner
"""
