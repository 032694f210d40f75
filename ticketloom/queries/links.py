"""Graph queries over ticket links: subtasks, duplicates and blockers."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import links
from ticketloom.queries import sql
from ticketloom.sources.tracker import Tracker


def _links_sql(link_type: str, ticket_ids_sql: str = "select id from ticket") -> str:
    return f"""
        select distinct source, destination from ticket_links
        where type = '{link_type}' and source <> destination and source in ({ticket_ids_sql}) and destination in ({ticket_ids_sql})
    """


# Breadth-first search from every source; each row holds the frontier at one distance and all visited nodes.
_DISTANCES_CTE = """
walk (source, distance, frontier, seen) as (
    select distinct source, 0, [source], [source] from links
    union all
    select w.source, distance + 1, list(distinct destination), any_value(seen) || list(distinct destination)
    from (select *, unnest(frontier) as node from walk) w join links l on l.source = w.node
    where not list_contains(seen, destination)
    group by w.source, distance
),
distances as (select source, unnest(frontier) as destination, distance from walk)
"""


def subtask_hours_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up hours from subtasks to their ancestors at any depth."""
    return links.subtask_totals(Tracker(spark, source))


SUBTASK_TOTALS_SQL = f"""
with recursive links as ({_links_sql("parent")}), {_DISTANCES_CTE}
select source as id, count(*) - 1 as descendants, max(distance) as depth, {sql.expand_template("sum($) as $", sql.HOURS_FIELDS)}
from distances join {sql.TICKETS_WITH_HOURS} t on t.id = destination
group by source
"""


def duplicate_ticket_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of tickets linked as duplicates."""
    return links.duplicate_groups(Tracker(spark, source))


DUPLICATE_GROUPS_SQL = f"""
with recursive one_way as ({_links_sql("duplicates")}),
links as (from one_way union select destination, source from one_way), {_DISTANCES_CTE}
select source as id, min(t.id) as group_id, count(*) as group_size,
       count(*) filter (not {sql.closed()}) as open_tickets, count(distinct reporter) as reporters
from distances join ticket t on t.id = destination
group by source
"""


def blocker_distance(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest unblocked upstream ticket for each blocked ticket."""
    return links.blocked_tickets(Tracker(spark, source))


BLOCKED_TICKETS_SQL = f"""
with recursive links as ({_links_sql("blocks", f"select id from ticket t where not {sql.closed()}")}), {_DISTANCES_CTE},
nearest as (
    from distances where source not in (select destination from links)
    qualify row_number() over (partition by destination order by distance, source) = 1
)
select destination as id, count(*) as blockers, distance, nearest.source as nearest_free
from links left join nearest using (destination)
group by all
"""
