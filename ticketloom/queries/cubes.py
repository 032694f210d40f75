"""OLAP cube slices and rollups over current tickets and ticket history."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.text import MEASURE_MASK, number_text
from ticketloom.operators.cubes import Hierarchy
from ticketloom.plans import cubes
from ticketloom.plans.current import TIME_COLUMNS, VERSION_COLUMNS
from ticketloom.plans.fields import HOUR_FIELDS
from ticketloom.plans.people import QUALITY_CONTACT, ROLES
from ticketloom.queries import sql
from ticketloom.queries.current import (
    CURRENT_VIEW_SQL,
    SNAPSHOTS_SQL,
    snapshot_current_view,
)
from ticketloom.queries.demo import AS_OF
from ticketloom.queries.history import DAILY_HISTORY_SQL
from ticketloom.sources.tracker import Tracker

_HOUR_MEASURES = (*HOUR_FIELDS, "avg_totalhours")
_HOUR_MEASURES_SQL = f"{sql.expand_template('sum($) as $', sql.HOURS_FIELDS)}, avg(totalhours) as avg_totalhours"


def _full_cube(
    spark: SparkSession, source: str, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate every subset of ``dimensions``. ``all_mask`` flags those rolled up, the first in the highest bit."""
    mask_sql = " + ".join(
        f"(1 - {name}_depth) * {2**bit}"
        for bit, name in enumerate(reversed(dimensions))
    )
    totals = cubes.current_cube(
        Tracker(spark, source), [cubes.members(name) for name in dimensions]
    )
    return totals.selectExpr(
        f"{mask_sql} as all_mask", *dimensions, "tickets", *_HOUR_MEASURES
    )


def _full_cube_sql(dimensions: Sequence[str]) -> str:
    columns = ", ".join(dimensions)
    return f"""
        select grouping({columns})::int as all_mask, {columns}, count(*) as tickets, {_HOUR_MEASURES_SQL}
        from ({CURRENT_VIEW_SQL})
        group by cube ({columns})
        having count(*) > 0
    """


def _drill_down(
    spark: SparkSession,
    source: str,
    dimensions: Sequence[str],
    hierarchy_factory: Callable[[str], Hierarchy],
) -> DataFrame:
    """Roll up each of ``dimensions`` by the same kind of hierarchy into (dimension, depth, levels, measures) rows."""
    hierarchy = hierarchy_factory("member")
    totals = cubes.rollup_per_dimension(
        cubes.ticket_facts(Tracker(spark, source), dimensions), dimensions, hierarchy
    )
    levels = (
        f"{name} as {name.removeprefix('member_')}"
        for name in (hierarchy.depth_column, *hierarchy.levels)
    )
    return totals.selectExpr("dimension", *levels, "tickets", *_HOUR_MEASURES)


def _depth_sql(levels: Sequence[str]) -> str:
    return f"({len(levels)} - bit_count(grouping({', '.join(levels)})))::int"


def _drill_down_sql(dimensions: Sequence[str], levels: dict[str, str]) -> str:
    columns = ", ".join(f"{level} as {name}" for name, level in levels.items())
    select_template = (
        f"select '$' as dimension, {columns}, {', '.join(sql.HOURS_FIELDS)} from facts"
    )
    union_sql = sql.expand_template(select_template, dimensions, " union all ")
    return f"""
        with facts as ({CURRENT_VIEW_SQL})
        select dimension, {_depth_sql(list(levels))} as depth, {", ".join(levels)}, count(*) as tickets,
               {_HOUR_MEASURES_SQL}
        from ({union_sql})
        group by dimension, rollup ({", ".join(levels)})
    """


def _all_or_member(dimension: str) -> tuple[str, str]:
    return f"{dimension}_depth = 0 as {dimension}_all", dimension


def current_tickets_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return ticket counts and hours for every combination of five dimensions, each with an All member."""
    return _full_cube(
        spark, source, ["type", "component", "priority", "milestone", "status"]
    )


TICKETS_CUBE_SQL = _full_cube_sql(
    ["type", "component", "priority", "milestone", "status"]
)


def people_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return ticket counts and hours by owner, reporter and quality contact, with all subtotals."""
    return _full_cube(spark, source, ROLES)


PEOPLE_CUBE_SQL = _full_cube_sql(ROLES)


def dimension_member_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the measures for every member of each single-level hierarchy, for browsing."""
    totals = _drill_down(spark, source, cubes.FLAT_DIMENSIONS, cubes.members)
    return totals.withColumnRenamed("depth", "is_all").withColumns(
        {
            "is_all": F.col("is_all") == 0,
            "totalhours_text": number_text("totalhours", MEASURE_MASK),
        }
    )


MEMBER_TOTALS_SQL = f"""
select dimension, depth = 0 as is_all, * exclude (dimension, depth),
       regexp_replace(format('{{:,.2f}}', totalhours), '^0', '') as totalhours_text
from ({_drill_down_sql(cubes.FLAT_DIMENSIONS, {"member": "$"})})
"""


def version_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the reported and resolved-in versions by major, minor, point and patch."""
    return _drill_down(spark, source, VERSION_COLUMNS, cubes.versions)


VERSION_ROLLUP_SQL = _drill_down_sql(
    VERSION_COLUMNS,
    {
        **{part: f"try_cast($_{part} as int)" for part in ("major", "minor", "point")},
        "patch": "$_patch",
    },
)


def calendar_rollup_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Roll up tickets by the year, quarter and month of creation, last change and resolution."""
    return _drill_down(spark, source, TIME_COLUMNS, cubes.monthly)


MONTHLY_ROLLUP_SQL = _drill_down_sql(
    TIME_COLUMNS, {part: f"$_{part}" for part in ("year", "quarter", "month")}
)


def calendar_rollup_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Roll up tickets by the year, week and day of creation, last change and resolution."""
    return _drill_down(spark, source, TIME_COLUMNS, cubes.weekly)


WEEKLY_ROLLUP_SQL = _drill_down_sql(
    TIME_COLUMNS, {part: f"$_{part}" for part in ("year", "week", "day")}
)


def cube_slice_crosstab(
    spark: SparkSession, source: str, ticket_type: str = "defect"
) -> DataFrame:
    """Cross-tabulate the creation date hierarchy with severity and resolution for one ticket type."""
    hierarchies = [
        cubes.monthly("time"),
        cubes.members("severity"),
        cubes.members("resolution"),
    ]
    return cubes.current_cube(
        Tracker(spark, source), hierarchies, {"type": ticket_type}
    ).selectExpr(
        *(
            "time_depth",
            "time_year as year",
            "time_quarter as quarter",
            "time_month as month",
        ),
        *_all_or_member("severity"),
        *_all_or_member("resolution"),
        "tickets",
        *_HOUR_MEASURES,
    )


DEFECT_CROSSTAB_SQL = f"""
select {_depth_sql(["time_year", "time_quarter", "time_month"])} as time_depth,
       time_year as year, time_quarter as quarter, time_month as month,
       {sql.expand_template("grouping($) = 1 as $_all, $", ["severity", "resolution"])}, count(*) as tickets, {_HOUR_MEASURES_SQL}
from ({CURRENT_VIEW_SQL})
where type = 'defect'
group by rollup (time_year, time_quarter, time_month), cube (severity, resolution)
having count(*) > 0
"""

_SNAPSHOT_LEVELS = (
    "snapshottime_depth as time_depth",
    *(f"snapshottime_{part} as {part}" for part in ("year", "month", "day")),
)
_DATED_HISTORY_SQL = f"""
select {sql.expand_template("$(_snapshottime)::int as $", ["year", "month", "day"])}, * from ({DAILY_HISTORY_SQL})
"""


def history_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return ticket-days and hours by snapshot year, month and day, cross-tabulated with milestone and status."""
    totals = cubes.replayed_cube(
        Tracker(spark, source),
        AS_OF,
        [cubes.members("milestone"), cubes.members("status")],
    )
    return totals.selectExpr(
        *_SNAPSHOT_LEVELS,
        *_all_or_member("milestone"),
        *_all_or_member("status"),
        "ticket_days",
        *_HOUR_MEASURES,
    )


HISTORY_CUBE_SQL = f"""
select {_depth_sql(["year", "month", "day"])} as time_depth, year, month, day,
       {sql.expand_template("grouping($) = 1 as $_all, $", ["milestone", "status"])},
       count(*) as ticket_days, {_HOUR_MEASURES_SQL}
from ({_DATED_HISTORY_SQL})
group by year, rollup (month, day), cube (milestone, status)
"""


def history_cube_versions(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ticket-days and hours by resolved-in version and snapshot date."""
    totals = cubes.replayed_cube(
        Tracker(spark, source), AS_OF, [cubes.versions("resolvedinversion").top(3)]
    )
    return totals.selectExpr(
        *_SNAPSHOT_LEVELS,
        "resolvedinversion_depth as version_depth",
        *(
            f"resolvedinversion_{part} as {part}"
            for part in ("major", "minor", "point")
        ),
        "ticket_days",
        *_HOUR_MEASURES,
    )


HISTORY_BY_VERSION_SQL = f"""
with versions as (
    select id, day as _snapshottime,
           {", ".join(f"try_cast({sql.version_part('resolvedinversion', group)} as int) as {part}"
                      for group, part in enumerate(["major", "minor", "point"], start=1))}
    from {sql.daily_values(["resolvedinversion"])}
)
select {_depth_sql(["year", "month", "day"])} as time_depth, year, month, day,
       {_depth_sql(["major", "minor", "point"])} as version_depth, major, minor, point,
       count(*) as ticket_days, {_HOUR_MEASURES_SQL}
from ({_DATED_HISTORY_SQL}) join versions using (id, _snapshottime)
group by year, rollup (month, day), rollup (major, minor, point)
"""


def snapshot_quality_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube over stored snapshots by snapshot date, quality contact and resolution month."""
    hierarchies = [
        cubes.snapshot_calendar(),
        cubes.members(QUALITY_CONTACT),
        cubes.monthly("resolutiontime"),
    ]
    return cubes.cube(
        snapshot_current_view(spark, source), hierarchies, count="ticket_days"
    ).selectExpr(
        *_SNAPSHOT_LEVELS,
        *_all_or_member(QUALITY_CONTACT),
        *(
            f"resolutiontime_{part} as resolved_{part}"
            for part in ("depth", "year", "quarter", "month")
        ),
        "ticket_days",
        *_HOUR_MEASURES,
    )


_RESOLVED = [f"resolutiontime_{part}" for part in ("year", "quarter", "month")]
SNAPSHOT_CUBE_SQL = f"""
select {_depth_sql(["snapshottime_year", "snapshottime_month", "snapshottime_day"])} as time_depth,
       {sql.expand_template("snapshottime_$ as $", ["year", "month", "day"])},
       {sql.expand_template("grouping($) = 1 as $_all, $", [QUALITY_CONTACT])}, {_depth_sql(_RESOLVED)} as resolved_depth,
       {sql.expand_template("resolutiontime_$ as resolved_$", ["year", "quarter", "month"])},
       count(*) as ticket_days, {_HOUR_MEASURES_SQL}
from ({SNAPSHOTS_SQL})
group by snapshottime_year, rollup (snapshottime_month, snapshottime_day), cube ({QUALITY_CONTACT}),
         rollup ({", ".join(_RESOLVED)})
"""
