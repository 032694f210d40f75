"""Queries for timesheet imports and bulk ticket upserts."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.jobs.imports import import_timesheets, merge_updates
from ticketloom.queries import sql
from ticketloom.session import new_scratch_path
from ticketloom.sources.tracker import Tracker


def worklog_text_import(spark: SparkSession, source: str) -> DataFrame:
    """Import timesheet lines and return the stored rows, with typed values if accepted and nulls if rejected."""
    result = import_timesheets(
        Tracker(spark, source).table("worklog_lines"),
        new_scratch_path(spark, "timesheets"),
    )
    rejected_df = result.rejected.selectExpr(
        "line_id", "file_name", "false as accepted"
    )
    return rejected_df.unionByName(
        result.rows.selectExpr("true as accepted", "*"), allowMissingColumns=True
    )


_NUMERIC_COLUMNS = ("ticket", "time_started", "seconds_worked")
_INTEGER_PATTERN = '(-?[0-9]+|"-?[0-9]+")'
TIMESHEET_LINES_SQL = rf"""
with split as (
    select line_id, file_name,
           unnest(regexp_extract(line, '\A{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},([^",]*|"(?:[^"]|"")*")\z',
                                 ['ticket', 'time_started', 'seconds_worked', 'note']))
    from worklog_lines
    where line not in ('', 'ticket,time_started,seconds_worked,note')
),
typed as (
    select * replace ({sql.expand_template("try_cast(trim($, chr(34)) as bigint) as $", _NUMERIC_COLUMNS)},
                      if(starts_with(note, '"'), replace(note[2:-2], '""', '"'), note) as note)
    from split
)
select line_id, file_name, ticket is not null and time_started is not null and seconds_worked is not null as accepted,
       {sql.expand_template("if(accepted, $, null) as $", _NUMERIC_COLUMNS)},
       if(accepted, nullif(note, ''), null) as note
from typed
"""


def ticket_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert pending bulk edits into the ticket table and return the stored result."""
    tracker = Tracker(spark, source)
    updates_df = tracker.table("ticket_updates")
    output_path = new_scratch_path(spark, "merge")
    return merge_updates(
        tracker.tickets,
        updates_df,
        ["id"],
        ["status", "owner", "milestone"],
        output_path,
    ).rows


MERGED_TICKETS_SQL = f"""
with updates as (
    from (select distinct * from ticket_updates where id is not null) qualify count(*) over (partition by id) = 1
)
select t.* replace (coalesce(t.id, u.id) as id,
                    {sql.expand_template("if(u.id is null, t.$, u.$) as $", ["status", "owner", "milestone"])}),
       case when u.id is null then 'kept' when t.id is null then 'inserted' else 'updated' end as action
from ticket t full join updates u on u.id = t.id
"""
