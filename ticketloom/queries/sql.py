"""SQL fragments shared by the reference implementations of the queries.

The reference SQL favours clear correctness over performance: it looks values up per row and per
day, and is designed independently of the Spark plans it validates.
"""

from collections.abc import Iterable

from ticketloom.queries.demo import AS_OF, LAST_DAY

NOW = f"epoch_us(timestamp '{AS_OF:%Y-%m-%d %H:%M:%S}')"

TEXT_FIELDS = (
    *("type", "component", "severity", "priority", "owner", "reporter"),
    *("version", "milestone", "status", "resolution", "keywords"),
)
HOURS_FIELDS = ("estimatedhours", "totalhours", "remaininghours")
TRACKED_FIELDS = (*TEXT_FIELDS, "effort", *HOURS_FIELDS)

CHANGE_LOG = "(select distinct * from ticket_change)"
ON_TIME_CHANGE_LOG = (
    "(select distinct * from ticket_change where arrived - time <= 86400000000)"
)


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``$`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("$", str(name)) for name in names)


def day(epoch_micros: str) -> str:
    """Return SQL that converts epoch microseconds to a UTC date."""
    return f"make_timestamp({epoch_micros})::date"


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return f"case when regexp_full_match({trimmed}, '{pattern}') then try_cast({trimmed} as {data_type}) end"


def number(expr: str) -> str:
    """Return SQL that parses digits with an optional decimal point as a double, or null if invalid."""
    return _cast_if_matches(expr, "[0-9]+[.]?[0-9]*|[.][0-9]+", "double")


def integer(expr: str) -> str:
    """Return SQL that parses digits as a 32-bit integer, or null if invalid or out of range."""
    return _cast_if_matches(expr, "[0-9]+", "integer")


def date(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD calendar date, or null if invalid."""
    return f"case when trim({expr}, ' ') >= '0001' then {_cast_if_matches(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'date')} end"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a number with an optional sign and exponent, or null if invalid."""
    return _cast_if_matches(
        expr, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "double"
    )


def logged(expr: str) -> str:
    """Return SQL that parses a numeric history value, treating an empty string as 0."""
    return f"case when {expr} = '' then 0 else {parse_decimal(expr)} end"


def version_part(expr: str, group: int) -> str:
    """Return SQL that extracts version component ``group`` (1 to 4) as a string."""
    return f"nullif(regexp_extract({expr}, '(?s)([0-9]+)[.]([0-9]+)[.]([0-9]+)(.*)', {group}), '')"


def pieces(expr: str) -> str:
    """Return SQL that splits a string on commas and semicolons and drops empty tokens."""
    return f"[piece for piece in string_split_regex({expr}, '[,;]') if piece <> '']"


def custom(field: str, ticket_id: str = "t.id") -> str:
    """Return a subquery for the value of a ticket's custom field."""
    return f"(select v.value from ticket_custom v where v.ticket = {ticket_id} and v.name = '{field}')"


def current(field: str) -> str:
    """Return SQL for the current value of a built-in or custom field of ticket ``t``."""
    return (
        f"t.{field}"
        if field in (*TEXT_FIELDS, "cc", "summary", "description")
        else custom(field)
    )


def user_setting(name: str, user: str) -> str:
    """Return a subquery for the maximum value of a user's setting."""
    return f"(select max(u.value) from session_attribute u where u.sid = {user} and u.name = '{name}')"


def closed(status: str = "t.status", ticket_type: str = "t.type") -> str:
    """Return a predicate that checks whether a status counts as closed for a ticket type."""
    return f"exists (from closed_statuses k where k.type = {ticket_type} and k.status = {status})"


def _field_changes(field: str) -> str:
    return f"from ticket_change c where c.ticket = t.id and c.field = '{field}'"


def last_change(field: str) -> str:
    """Return a subquery for the time of the latest change to a field of ticket ``t``."""
    return f"(select max(c.time) {_field_changes(field)})"


def initial_value(field: str) -> str:
    """Return SQL for the value of a field of ticket ``t`` at creation.

    Single-element lists distinguish a null value from a missing change record.
    """
    return f"coalesce((select arg_min([c.oldvalue], c.time) {_field_changes(field)}), [{current(field)}])[1]"


def value_before(field: str, cutoff: str) -> str:
    """Return SQL for the value of a field of ticket ``t`` immediately before ``cutoff``."""
    latest_value = f"(select arg_max([c.newvalue], c.time) {_field_changes(field)} and c.time < {cutoff})"
    return f"coalesce({latest_value}, [{initial_value(field)}])[1]"


TICKETS_WITH_HOURS = f"""(
    select t.*, {", ".join(f"coalesce({number(custom(name))}, 0) as {name}" for name in HOURS_FIELDS)} from ticket t
)"""

TICKET_DAYS = f"""(
    select id, time, day, epoch_us((day + 1)::timestamp) as midnight
    from (select id, time, unnest(generate_series({day("time")}, date '{LAST_DAY}', interval 1 day))::date as day
          from ticket)
)"""


def daily_values(fields: Iterable[str], change_log: str = CHANGE_LOG) -> str:
    """Return SQL for each field's end-of-day string value and last change time (``<field>_at``) per ticket and day."""
    fields = list(fields)
    initial_values_sql = " union all ".join(
        f"select t.id, '{name}' as field, {initial_value(name)} as initial from ticket t"
        for name in fields
    )
    return f"""(
        select d.id, d.time, d.day, max(c.time) as changed_at,
               {expand_template("max(if(c.time is null, d.initial, c.newvalue)) filter (d.field = '$') as $", fields)},
               {expand_template("max(c.time) filter (d.field = '$') as $_at", fields)}
        from (from {TICKET_DAYS} join ({initial_values_sql}) using (id)) d
        asof left join {change_log} c on c.ticket = d.id and c.field = d.field and c.time < d.midnight
        group by d.id, d.time, d.day
    )"""
