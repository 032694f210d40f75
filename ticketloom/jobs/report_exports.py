"""Export the ticket report as a formatted CSV sheet or as nested XML."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import as_column, quoted
from ticketloom.functions.parsing import split_list
from ticketloom.functions.text import (
    TWO_DECIMALS,
    UP_TO_THREE_DECIMALS,
    date_text,
    number_text,
    time_text,
)
from ticketloom.functions.times import CALENDAR_PARTS, to_utc
from ticketloom.functions.xml import xml_attribute, xml_element, xml_list, xml_text
from ticketloom.plans.current import TIME_COLUMNS, current_view
from ticketloom.plans.people import ROLES
from ticketloom.plans.report import (
    FIRST_STATUS,
    REPORT_ROLES,
    REPORT_STATUSES,
    Project,
    duration_column,
    with_report_columns,
)
from ticketloom.sources.exports import Export, read_xml, write_sheet, write_xml
from ticketloom.sources.tracker import Tracker

XML_ROOT = "tickets"
XML_ELEMENT = "ticket"


def export_sheet(
    tracker: Tracker,
    path: str,
    as_of: datetime,
    project: Project,
    statuses: Sequence[str] = REPORT_STATUSES,
) -> Export:
    """Write the report as CSV with display headers and formatted values, sorted by ticket id."""

    def format_number(name: str) -> Column:
        return number_text(quoted(name), TWO_DECIMALS)

    # Columns keyed by header, in output order.
    columns = {
        "Ticket": "id",
        "Type": "type",
        "Status": "status",
        "Summary": "summary",
        "Component": "component",
        "Priority": "priority",
        "Milestone": "milestone",
        "Owner": "owner_name",
        "Reporter": "reporter_name",
        "Created": date_text("time"),
        "Changed": date_text("changetime"),
        "Days in Current Status": format_number("days_in_current_status"),
        "Resolved": date_text("resolutiontime"),
        "Estimated Hours": format_number("estimatedhours"),
        "Remaining Hours": format_number("remaininghours"),
        "Spent Hours": format_number("totalhours"),
        "Overspend": format_number("overspend"),
        **{status: date_text(quoted(status)) for status in statuses},
        duration_column(FIRST_STATUS): format_number(duration_column(FIRST_STATUS)),
        **{
            f"hours_{status}": format_number(duration_column(status))
            for status in statuses
        },
        "Link": "ticket_url",
        "Project Name": F.lit(project.name),
        "Generated On": F.lit(f"{to_utc(as_of):%Y-%m-%d %H:%M}"),
        "Info": F.lit("Export of all tickets"),
    }
    current_df = current_view(tracker, named=REPORT_ROLES)
    report_df = with_report_columns(
        current_df, tracker, as_of, project, statuses
    ).orderBy("id")
    return write_sheet(
        report_df.select(
            *(as_column(col).alias(header) for header, col in columns.items())
        ),
        path,
    )


def export_xml(
    tracker: Tracker,
    path: str,
    as_of: datetime,
    project: Project,
    statuses: Sequence[str] = REPORT_STATUSES,
) -> Export:
    """Write the report as XML documents of ticket elements with nested keyword and cc lists."""

    def build_text_elements(*names: str) -> list[Column]:
        return [xml_element(name, xml_text(name)) for name in names]

    def format_number(name: str) -> Column:
        return number_text(name, UP_TO_THREE_DECIMALS)

    def build_status_element(status: str, entered_at_col: str) -> Column:
        return xml_element(
            status,
            time_text(quoted(entered_at_col)),
            hours=quoted(duration_column(status)),
        )

    # Children of the ticket element, in document order.
    ticket_element = xml_element(
        XML_ELEMENT,
        *build_text_elements("type"),
        *(
            xml_element(
                name,
                time_text(name),
                **{part: f"{name}_{part}" for part in CALENDAR_PARTS},
            )
            for name in TIME_COLUMNS
        ),
        *build_text_elements(
            "summary", "description", "component", "severity", "priority"
        ),
        *(
            xml_element(role, xml_text(role), name=xml_attribute(f"{role}_name"))
            for role in ROLES
        ),
        *build_text_elements("version", "resolvedinversion", "milestone"),
        xml_element(
            "status",
            xml_text("status"),
            resolution=xml_attribute("resolution"),
            days=format_number("days_in_current_status"),
        ),
        *(
            xml_element(name, format_number(name))
            for name in ("estimatedhours", "totalhours")
        ),
        xml_element(
            "remaininghours",
            format_number("remaininghours"),
            overspend=format_number("overspend"),
        ),
        *(build_status_element(status, status) for status in statuses),
        build_status_element(FIRST_STATUS, "time"),
        xml_list("keywords", "keyword"),
        xml_list("cc", "username"),
        id="id",
        url=xml_attribute("ticket_url"),
    )
    report_df = with_report_columns(
        current_view(tracker), tracker, as_of, project, statuses
    )
    export_df = report_df.withColumns(
        {name: split_list(name) for name in ("keywords", "cc")}
    )
    return write_xml(
        export_df,
        ticket_element,
        path,
        XML_ROOT,
        {"name": project.name, "url": project.url},
    )


def read_xml_summary(export: Export) -> DataFrame:
    """Read the main fields of each ticket from an XML export, converting empty strings to null."""
    ticket_schema = """_id bigint, _url string, time struct<_VALUE: string, _week: int>,
        summary string, description string, owner struct<_VALUE: string, _name: string>,
        status struct<_VALUE: string, _resolution: string, _days: string>,
        remaininghours struct<_VALUE: string, _overspend: string>, closed struct<_VALUE: string, _hours: string>,
        keywords struct<keyword: array<string>>, cc struct<username: array<string>>"""
    parsed_df = read_xml(
        export, XML_ROOT, "_name string, _url string", XML_ELEMENT, ticket_schema
    )

    def build_text_expr(name: str) -> str:
        # Spark's parser drops whitespace-only text from elements with attributes, so recover it from the raw XML.
        whitespace_expr = (
            rf"nullif(regexp_extract(xml, r'<{name} [^<]*>(\s+)</{name}>'), '')"
        )
        return f"coalesce(ticket.{name}._VALUE, {whitespace_expr}) as {name}"

    return parsed_df.selectExpr(
        "ticket._id as id",
        "tickets._name as root_name",
        "tickets._url as root_url",
        "ticket._url as url",
        "ticket.time._VALUE as time",
        "ticket.time._week as time_week",
        "nullif(ticket.summary, '') as summary",
        "nullif(ticket.description, '') as description",
        build_text_expr("owner"),
        "nullif(ticket.owner._name, '') as owner_name",
        build_text_expr("status"),
        "nullif(ticket.status._resolution, '') as resolution",
        "ticket.status._days as days",
        "ticket.remaininghours._VALUE as remaininghours",
        "ticket.remaininghours._overspend as overspend",
        "ticket.closed._VALUE as closed",
        "double(nullif(ticket.closed._hours, '')) as closed_hours",
        "if(ticket.keywords is null, null, coalesce(ticket.keywords.keyword, array())) as keywords",
        "if(ticket.cc is null, null, coalesce(ticket.cc.username, array())) as cc",
    )
