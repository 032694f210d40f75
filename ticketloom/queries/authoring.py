"""Examples of the extension points for report authors: stored SQL, column rules and row scripts.

The scripts are nested functions so that they are pickled by value when sent to the executors.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY, truncated_timestamp
from ticketloom.operators.ranking import with_position
from ticketloom.operators.scripts import Rule, derive_columns, map_rows
from ticketloom.plans.fields import current_values
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF, PROJECT
from ticketloom.sources.parameters import ParameterError, StoredQuery
from ticketloom.sources.tracker import Tracker

_log = logging.getLogger(__name__)

TICKETS_BY_AGE = StoredQuery(
    """
    select * from (select id, status, reporter,
                          unix_seconds(:as_of) - unix_seconds(timestamp_micros(time)) as age_seconds
                   from {ticket})
    where status = :status and age_seconds * interval 1 second > :min_age and age_seconds * interval 1 second < :max_age
    """,
    {
        "status": "trial",
        "min_age": timedelta(days=15),
        "max_age": timedelta(days=16),
        "as_of": AS_OF,
    },
)


def parameterized_ticket_query(spark: SparkSession, source: str) -> DataFrame:
    """Run :data:`TICKETS_BY_AGE` with defaults, overrides, a SQL injection attempt and a rejected unknown parameter."""
    tracker = Tracker(spark, source)
    age_range = {"min_age": timedelta(days=30), "max_age": timedelta(days=90)}
    parameter_sets = [
        {},
        {"status": "new", **age_range},
        {"status": "new' OR '1'='1", **age_range},
        {"colour": "red"},
    ]
    results = []
    for call_no, parameters in enumerate(parameter_sets, start=1):
        try:
            results.append(
                TICKETS_BY_AGE.run(tracker, parameters).selectExpr(
                    f"{call_no} as call_no", "*"
                )
            )
        except ParameterError as error:
            _log.info("call %d was refused: %s", call_no, error)
    return reduce(DataFrame.unionByName, results)


TICKETS_BY_AGE_SQL = f"""
select call_no, id, status, reporter, {sql.NOW} // 1000000 - time // 1000000 as age_seconds
from ticket
join (values (1, 'trial', 15, 16), (2, 'new', 30, 90), (3, 'new'' OR ''1''=''1', 30, 90))
     calls (call_no, status, min_days, max_days) using (status)
where age_seconds > min_days * 86400 and age_seconds < max_days * 86400
"""


def user_derived_columns(spark: SparkSession, source: str) -> DataFrame:
    """Derive ticket columns from four rules: three SQL expressions and one pandas function."""

    def compute_idle_days(
        tickets: pd.DataFrame, run_context: Mapping[str, object]
    ) -> pd.Series:
        return (
            pd.Timestamp(run_context["as_of"]).value // 1000 - tickets["changetime"]
        ) / DAY

    rules = [
        Rule("component", "string", "coalesce(nullif(component, ''), 'unassigned')"),
        Rule("label", "string", "concat(run.project, '/', component, '#', id)"),
        Rule("generated_on", "timestamp", "run.as_of"),
        Rule("idle_days", "double", compute_idle_days, inputs=["changetime"]),
    ]
    derived = derive_columns(
        Tracker(spark, source).tickets, rules, {"project": PROJECT.name, "as_of": AS_OF}
    )
    return derived.select("id", *(rule.name for rule in rules))


DERIVED_COLUMNS_SQL = f"""
select id, component, 'demo/' || component || '#' || id as label, make_timestamp({sql.NOW}) as generated_on,
       ({sql.NOW} - changetime) / 86400000000 as idle_days
from (select id, changetime, if(coalesce(component, '') = '', 'unassigned', component) as component from ticket)
"""


def weekday_row_script(spark: SparkSession, source: str) -> DataFrame:
    """Return the numbered ticket list, using a row script to add the weekday of the last change."""

    def load_weekday_names() -> list[str]:
        return [
            "Monday",
            "Tuesday",
            "Wednesday",
            "Thursday",
            "Friday",
            "Saturday",
            "Sunday",
        ]

    def add_weekday(ticket: dict, weekday_names: list[str]) -> dict:
        return {
            "weekday_created": weekday_names[
                ticket["changetime"].astimezone(UTC).weekday()
            ]
        }

    tickets = current_values(
        Tracker(spark, source), ["status", "reportfile", "changetime"]
    ).drop("time")
    numbered = with_position(
        tickets, [F.asc_nulls_last("status"), F.asc("id")], "position"
    ).select(
        "id",
        "position",
        "status",
        "reportfile",
        truncated_timestamp("changetime").alias("changetime"),
    )
    return map_rows(
        numbered,
        add_weekday,
        "weekday_created string",
        start=load_weekday_names,
        end=list.clear,
    )


WEEKDAY_LIST_SQL = f"""
select id, row_number() over (order by status nulls last, id) as position, status,
       {sql.custom("reportfile")} as reportfile, date_trunc('second', make_timestamp(t.changetime)) as changetime,
       dayname(make_timestamp(t.changetime)) as weekday_created
from ticket t
"""
