"""Queries for the ticket report, its exports, and the sample reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.jobs.archive import ReportArchive
from ticketloom.jobs.report_exports import export_sheet, export_xml, read_xml_summary
from ticketloom.plans import backlog
from ticketloom.plans.report import REPORT_STATUSES, ticket_report
from ticketloom.queries import sql
from ticketloom.queries.current import CURRENT_VIEW_SQL
from ticketloom.queries.demo import AS_OF, PROJECT
from ticketloom.queries.workflow import (
    FIRST_ENTRY_HOURS_SQL,
    STATUS_HOURS_SQL,
    STATUS_INTERVALS_SQL,
)
from ticketloom.session import new_scratch_path
from ticketloom.sources.exports import read_json_blocks, read_sheet, write_json_blocks
from ticketloom.sources.parameters import ParameterError
from ticketloom.sources.tracker import Tracker

_log = logging.getLogger(__name__)


def ticket_status_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticket with its status dates, hours per status, days in its current status and overspend."""
    return ticket_report(Tracker(spark, source), AS_OF, PROJECT)


def _report_sql(status_hours_sql: str) -> str:
    entered_at_template = """(select epoch_ms(max(c.time) // 1000) from ticket_change c
                  where c.ticket = v.id and c.field = 'status' and c.newvalue = '$') as $"""
    duration_template = "(select s.hours from totals s where s.ticket = v.id and s.status = '$') as duration_$"
    return f"""
        with stays as ({STATUS_INTERVALS_SQL}), totals as ({status_hours_sql})
        select id, type, status, summary, component, priority, milestone, owner_name, reporter_name, time, changetime,
               (select (enddate - startdate) / 86400000 from stays s where s.ticket = v.id and is_current)
               as days_in_current_status,
               resolutiontime, estimatedhours, remaininghours, totalhours,
               greatest(totalhours - estimatedhours, 0) as overspend,
               {sql.expand_template(entered_at_template, REPORT_STATUSES)}, {sql.expand_template(duration_template, ["new", *REPORT_STATUSES])},
               'https://demo.example.org/ticket/' || id as ticket_url
        from ({CURRENT_VIEW_SQL}) v
    """


TICKET_REPORT_SQL = _report_sql(STATUS_HOURS_SQL)


def first_entry_status_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the report with legacy durations, measuring each interval from the first entry into its status."""
    return ticket_report(Tracker(spark, source), AS_OF, PROJECT, from_first_entry=True)


FIRST_ENTRY_REPORT_SQL = _report_sql(FIRST_ENTRY_HOURS_SQL)


def ticket_report_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip the report through its sheet export, with headers as column names and empty cells as null."""
    sheet_df = read_sheet(
        export_sheet(
            Tracker(spark, source), new_scratch_path(spark, "sheet"), AS_OF, PROJECT
        )
    )
    renamed_df = sheet_df.toDF(
        *(header.lower().replace(" ", "_") for header in sheet_df.columns)
    )
    return renamed_df.replace("", None).withColumn(
        "ticket", F.col("ticket").cast("bigint")
    )


def _format_cell_sql(expr: str) -> str:
    return f"format('{{:,.2f}}', {expr})"


REPORT_SHEET_SQL = f"""
select id as ticket,
       {sql.expand_template("nullif($, '') as $", ["type", "status", "summary", "component", "priority", "milestone"])},
       nullif(owner_name, '') as owner, nullif(reporter_name, '') as reporter,
       time::date::text as created, changetime::date::text as changed,
       {_format_cell_sql("days_in_current_status")} as days_in_current_status, resolutiontime::date::text as resolved,
       {_format_cell_sql("estimatedhours")} as estimated_hours, {_format_cell_sql("remaininghours")} as remaining_hours,
       {_format_cell_sql("totalhours")} as spent_hours, {_format_cell_sql("overspend")} as overspend,
       {sql.expand_template("$::date::text as $", REPORT_STATUSES)}, {_format_cell_sql("duration_new")} as duration_new,
       {sql.expand_template(_format_cell_sql("duration_$") + " as hours_$", REPORT_STATUSES)},
       ticket_url as link, 'demo' as project_name, '2014-03-01 12:00' as generated_on, 'Export of all tickets' as info
from ({TICKET_REPORT_SQL})
"""


def ticket_report_xml(spark: SparkSession, source: str) -> DataFrame:
    """Export the report to XML and read back its main fields."""
    return read_xml_summary(
        export_xml(
            Tracker(spark, source), new_scratch_path(spark, "xml"), AS_OF, PROJECT
        )
    )


def _xml_text_sql(expr: str) -> str:
    sanitized = rf"regexp_replace({expr}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '', 'g')"
    return (
        f"replace(replace({sanitized}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
    )


def _xml_number_sql(expr: str) -> str:
    return f"rtrim(rtrim(format('{{:,.3f}}', {expr}), '0'), '.')"


_XML_TEXT_COLUMNS = (
    "summary",
    "description",
    "owner",
    "owner_name",
    "status",
    "resolution",
)
REPORT_XML_SQL = f"""
select id, 'demo' as root_name, 'https://demo.example.org/' as root_url, ticket_url as url,
       strftime(v.time, '%Y-%m-%d %H:%M:%S') as time, time_week,
       {sql.expand_template(f"nullif({_xml_text_sql('v.$')}, '') as $", _XML_TEXT_COLUMNS)},
       {_xml_number_sql("days_in_current_status")} as days, {_xml_number_sql("v.remaininghours")} as remaininghours,
       {_xml_number_sql("overspend")} as overspend,
       strftime(closed, '%Y-%m-%d %H:%M:%S') as closed, duration_closed as closed_hours,
       {sql.expand_template(f"[{_xml_text_sql('item')} for item in {sql.pieces('$')}] as $", ["keywords", "cc"])}
from ({TICKET_REPORT_SQL}) r join ({CURRENT_VIEW_SQL}) v using (id)
"""


def component_counts_json(spark: SparkSession, source: str) -> DataFrame:
    """Export ticket counts per component as JSON blocks and read them back."""
    counts_df = backlog.component_counts(Tracker(spark, source))
    export = write_json_blocks(counts_df, new_scratch_path(spark, "json"))
    return read_json_blocks(export, counts_df.schema).select(
        "component", "count", "block"
    )


COMPONENT_BLOCKS_SQL = """
select component, count(*) as count, to_json({'data': [{'count': count(*), 'component': component}]})::text as block
from ticket
group by component
"""


def ticket_pie_slices(spark: SparkSession, source: str) -> DataFrame:
    """Compute pie chart slices for all tickets by status, type, priority and component."""
    return backlog.pie_slices(Tracker(spark, source))


_CHARTS = ("status", "type", "priority", "component")
PIE_SLICES_SQL = f"""
select chart, row_number() over clockwise::int as slice, label, tickets, tickets / sum(tickets) over pie as share,
       360 * (sum(tickets) over clockwise - tickets) / sum(tickets) over pie as start_angle,
       360 * sum(tickets) over clockwise / sum(tickets) over pie as end_angle
from ({sql.expand_template("select '$' as chart, $ as label, count(*) as tickets from ticket group by $", _CHARTS, " union all ")})
window pie as (partition by chart), clockwise as (partition by chart order by tickets desc, label nulls last)
"""


def ticket_chart_report(spark: SparkSession, source: str) -> DataFrame:
    """Join each ticket to its slice of the status pie chart."""
    return backlog.tickets_with_pie_slices(Tracker(spark, source))


CHARTED_TICKETS_SQL = f"""
select id, summary, type, priority, owner, milestone, status,
       slice, tickets as slice_tickets, share, start_angle, end_angle
from ticket join ({PIE_SLICES_SQL}) on chart = 'status' and label is not distinct from status
"""


def report_run_archive(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive after four ticket list runs, including one with invalid parameters and one rerun."""
    tracker = Tracker(spark, source)
    archive = ReportArchive(spark, new_scratch_path(spark, "archive"))
    runs = [
        ("r1", {}),
        ("r2", {"type": "task"}),
        ("r3", {"colour": "red"}),
        ("r2", {"type": "task"}),
    ]
    for run_id, parameters in runs:
        try:
            archive.run(tracker, "ticket_list", run_id, parameters)
        except ParameterError as exc:
            _log.info("run %s was refused: %s", run_id, exc)
    parameters_expr = "array_join(transform(map_entries(parameters), entry -> concat(entry.key, '=', entry.value)), ',')"
    return archive.read("ticket_list").withColumn(
        "parameters", F.expr(f"nullif({parameters_expr}, '')")
    )


ARCHIVED_RUNS_SQL = """
select 'ticket_list' as report, run_id, parameters, id, status, summary
from ticket
join (values ('r1', null, 'defect'), ('r2', 'type=task', 'task')) runs (run_id, parameters, type) using (type)
"""
