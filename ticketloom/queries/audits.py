"""Data quality checks on the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import audits
from ticketloom.plans.worklog import spent_hours_mismatches
from ticketloom.queries import sql
from ticketloom.sources.tracker import Tracker


def source_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the violations of each integrity check in the source tables."""
    return audits.audit_source_tables(Tracker(spark, source))


_ORPHAN_PREDICATE = "not in (select id from ticket)"
_CHECKS = {
    "change_orphan": ("ticket_change", f"r.ticket {_ORPHAN_PREDICATE}"),
    "custom_orphan": ("ticket_custom", f"r.ticket {_ORPHAN_PREDICATE}"),
    "work_orphan": ("ticket_time", f"r.ticket {_ORPHAN_PREDICATE}"),
    "link_dangling": (
        "ticket_links",
        f"source {_ORPHAN_PREDICATE} or destination {_ORPHAN_PREDICATE}",
    ),
    "change_before_creation": (
        "ticket_change",
        "r.time < (select t.time from ticket t where t.id = r.ticket)",
    ),
    "change_late": ("ticket_change", "arrived - time > 86400000000"),
    "change_repeated": (
        "ticket_change",
        "row_number() over (partition by r.ticket, time, field, oldvalue, newvalue, arrived) > 1",
    ),
    "work_not_positive": (
        "ticket_time",
        "seconds_worked is null or seconds_worked <= 0",
    ),
    "owner_unknown": (
        "ticket",
        "owner <> '' and owner not in (select sid from session_attribute)",
    ),
    "user_conflict": (
        "(select count(distinct value) as n from session_attribute group by sid, name)",
        "n > 1",
    ),
}
SOURCE_AUDIT_SQL = " union all ".join(
    f"""select '{name}' as check_name, count(*) as examined, count(*) filter (fault) as faults
        from (select {predicate} as fault from {relation} r)"""
    for name, (relation, predicate) in _CHECKS.items()
)


def _change_log_breaks_sql(fields: Sequence[str]) -> str:
    current_values_sql = " union all ".join(
        f"select id as ticket, '{name}' as field, {sql.current(name)} as value from ticket t"
        for name in fields
    )
    return f"""
        select ticket, field, make_timestamp(time) as logged_at, if(lead(time) over w is null, 'drift', 'gap') as kind,
               newvalue as logged_value, lead(oldvalue, 1, value) over w as found_value
        from {sql.CHANGE_LOG} join ({current_values_sql}) using (ticket, field)
        window w as (partition by ticket, field order by time)
        qualify logged_value is distinct from found_value
    """


def change_log_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps between consecutive changes and drift between the change log and the current ticket."""
    return audits.find_change_log_breaks(Tracker(spark, source))


CHANGE_LOG_BREAKS_SQL = _change_log_breaks_sql(sql.TRACKED_FIELDS)


def milestone_rename_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find likely milestone renames, which are not recorded in the change log."""
    return audits.milestone_renames(Tracker(spark, source))


MILESTONE_RENAMES_SQL = f"""
select logged_value as old_name, found_value as new_name, count(*) as jumps, count(distinct j.ticket) as tickets,
       max(logged_at) as last_set, exists (from ticket where milestone = logged_value) as still_in_use
from ({_change_log_breaks_sql(["milestone"])}) j
where logged_value <> found_value
group by logged_value, found_value
"""


def custom_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the values per custom field that the typed view silently coerces to 0 or null."""
    return audits.audit_custom_values(Tracker(spark, source))


CUSTOM_VALUE_AUDIT_SQL = f"""
with judged as (
    select name, v.ticket, value, coalesce(trim(value, ' '), '') = '' as is_blank,
           case when type is null then 'unconfigured' when type = 'date' then 'date'
                when type = 'text' and datatype in ('float', 'integer') then datatype else 'string' end as kind,
           not is_blank and case kind when 'float' then {sql.number("value")} is null
                                      when 'integer' then {sql.integer("value")} is null
                                      when 'date' then {sql.date("value")} is null end as is_invalid
    from field_specs full join ticket_custom v using (name)
)
select name, kind, count(j.ticket) as stored, count(j.ticket) filter (is_blank) as blank,
       count(*) filter (is_invalid) as invalid,
       (select value from judged b where b.name = j.name and b.is_invalid
        group by value order by count(*) desc, value limit 1) as top_invalid
from judged j
group by name, kind
"""


def hours_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets whose recorded spent hours differ from their work log by more than a minute."""
    return spent_hours_mismatches(Tracker(spark, source))


HOURS_MISMATCHES_SQL = f"""
select id, round(totalhours * 3600)::bigint as recorded_seconds,
       coalesce(sum(seconds_worked), 0)::bigint as logged_seconds,
       count(w.ticket) as entries, recorded_seconds - logged_seconds as difference_seconds
from {sql.TICKETS_WITH_HOURS} t left join ticket_time w on w.ticket = t.id
group by id, totalhours
having abs(difference_seconds) > 60
"""
