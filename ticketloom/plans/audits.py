"""Data quality checks for source table issues that would silently corrupt the warehouse."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.functions.parsing import iso_date, plain_integer, plain_number
from ticketloom.operators.lookup import broadcast_if_tiny, lookup
from ticketloom.operators.timeline import with_next
from ticketloom.plans.changes import deduplicate_changes, is_late
from ticketloom.plans.fields import TRACKED_FIELDS, current_values
from ticketloom.sources.tracker import Tracker


def _summarize_checks(group_counts: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return one summary row per check.

    ``group_counts`` has each group's size in ``count``. ``checks`` maps each check name to a SQL
    expression for the number of violations in a group.
    """
    totals = group_counts.agg(
        F.expr("coalesce(sum(count), 0) as examined"),
        *(
            F.expr(f"coalesce(sum({violations_sql}), 0) as {name}")
            for name, violations_sql in checks.items()
        ),
    )
    return totals.unpivot("examined", list(checks), "check_name", "faults").select(
        "check_name", "examined", "faults"
    )


def _count_if_sql(condition: str) -> str:
    return f"if({condition}, count, 0)"


def audit_source_tables(tracker: Tracker) -> DataFrame:
    """Return the number of examined and failing rows for each data quality check.

    Tables are pre-aggregated by key so that hot keys and duplicates are reduced before the joins.
    """
    creation_times = tracker.tickets.selectExpr("id as ticket", "time as created")
    orphan_sql = _count_if_sql("created is null")

    # Rows with the same ticket, time and field are duplicates, so the large value columns need not be read.
    changes = tracker.changes.groupBy("ticket", "time", "field").agg(
        F.count("*").alias("count"), F.count_if(is_late()).alias("late")
    )
    work = tracker.work.groupBy("ticket").agg(
        F.count("*").alias("count"),
        F.expr("count_if(coalesce(seconds_worked, 0) <= 0) as not_positive"),
    )
    links = tracker.links.groupBy("source", "destination").count()
    for join_key, salt_col in (("source", "destination"), ("destination", "source")):
        known_tickets = tracker.tickets.selectExpr(
            f"id as {join_key}", f"true as {join_key}_known"
        )
        links = lookup(links, known_tickets, [join_key], "left", spread_by=[salt_col])
    users = tracker.users.selectExpr("sid as owner", "true as known").distinct()
    settings = tracker.users.groupBy("sid", "name").agg(
        F.expr("min(value) != max(value) as differs")
    )

    summaries = [
        _summarize_checks(
            lookup(
                changes,
                creation_times,
                ["ticket"],
                "left",
                spread_by=["time"],
                counted_in=tracker.changes,
            ),
            {
                "change_orphan": orphan_sql,
                "change_before_creation": _count_if_sql("time < created"),
                "change_late": "late",
                "change_repeated": "count - 1",
            },
        ),
        _summarize_checks(
            tracker.custom.groupBy("ticket")
            .count()
            .join(creation_times, "ticket", "left"),
            {"custom_orphan": orphan_sql},
        ),
        _summarize_checks(
            work.join(creation_times, "ticket", "left"),
            {"work_orphan": orphan_sql, "work_not_positive": "not_positive"},
        ),
        _summarize_checks(
            links,
            {
                "link_dangling": _count_if_sql(
                    "source_known is null or destination_known is null"
                )
            },
        ),
        _summarize_checks(
            tracker.tickets.groupBy("owner").count().join(users, "owner", "left"),
            {"owner_unknown": _count_if_sql("owner != '' and known is null")},
        ),
        _summarize_checks(
            settings.withColumn("count", F.lit(1)),
            {"user_conflict": _count_if_sql("differs")},
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _current_value(fields: Sequence[str]) -> Column:
    return F.create_map(
        *chain(*((F.lit(name), F.col(quoted(name))) for name in fields))
    )[F.col("field")]


def find_change_log_breaks(
    tracker: Tracker, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the changes whose new value does not match the next observed value.

    A mismatch is a 'gap' if the next change has a different old value, and 'drift' if there is no
    next change and the ticket's current value differs.
    """
    changes = deduplicate_changes(tracker.changes, fields).withColumn(
        "old", F.struct("oldvalue")
    )
    candidates = (
        with_next(changes, ["ticket", "field"], "old", "next")
        .filter("next is null or next.oldvalue is distinct from newvalue")
        .select("ticket", "field", "time", "newvalue", "next")
    )
    current = (
        current_values(tracker, fields).drop("time").withColumnRenamed("id", "ticket")
    )
    is_last = F.isnull("next")
    return (
        lookup(
            candidates,
            current,
            ["ticket"],
            "inner",
            spread_by=["time"],
            counted_in=tracker.changes,
        )
        .select(
            "ticket",
            "field",
            F.timestamp_micros("time").alias("logged_at"),
            F.when(is_last, "drift").otherwise("gap").alias("kind"),
            F.col("newvalue").alias("logged_value"),
            F.when(is_last, _current_value(fields))
            .otherwise(F.col("next.oldvalue"))
            .alias("found_value"),
        )
        .filter("logged_value is distinct from found_value")
    )


def milestone_renames(tracker: Tracker) -> DataFrame:
    """Return the old and new names of likely milestone renames, inferred from unlogged milestone changes."""
    renames = (
        find_change_log_breaks(tracker, ["milestone"])
        .filter("logged_value != found_value")
        .groupBy(
            F.col("logged_value").alias("old_name"),
            F.col("found_value").alias("new_name"),
        )
        .agg(
            F.count("*").alias("jumps"),
            F.count_distinct("ticket").alias("tickets"),
            F.max("logged_at").alias("last_set"),
        )
    )
    in_use = tracker.tickets.selectExpr(
        "milestone as old_name", "true as still_in_use"
    ).distinct()
    return renames.join(in_use, "old_name", "left").fillna(False, ["still_in_use"])


def audit_custom_values(tracker: Tracker) -> DataFrame:
    """Count the values of each custom field that the typed view silently coerces to 0 or null."""
    field_types = tracker.table("field_specs").selectExpr(
        "name",
        """case when type = 'text' and datatype in ('float', 'integer') then datatype
                when type = 'date' then 'date' else 'string' end as kind""",
    )
    field_type = F.col("kind")
    is_blank = F.expr("coalesce(trim(value), '') = ''")
    is_unparseable = (
        F.when(field_type == "float", plain_number("value").isNull())
        .when(field_type == "integer", plain_integer("value").isNull())
        .when(field_type == "date", iso_date("value").isNull())
    )
    # Keep the text of invalid values only, so partial aggregation reduces free-text fields before the shuffle.
    field_stats = (
        tracker.custom.join(broadcast_if_tiny(field_types), "name", "left")
        .groupBy(
            "name",
            is_blank.alias("is_blank"),
            F.when(~is_blank & is_unparseable, F.col("value")).alias("bad"),
        )
        .count()
        .groupBy("name")
        .agg(
            F.expr("sum(count) as stored"),
            F.expr("sum(if(is_blank, count, 0)) as blank"),
            F.expr("sum(if(bad is null, 0, count)) as invalid"),
            F.expr(
                "min(if(bad is null, null, struct(-count, bad))).bad as top_invalid"
            ),
        )
    )
    return field_types.join(field_stats, "name", "full").fillna(
        {"kind": "unconfigured", "stored": 0, "blank": 0, "invalid": 0}
    )
