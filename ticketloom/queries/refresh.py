"""The nightly warehouse refresh and SQL queries over its output tables."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.jobs.refresh import refresh_warehouse
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF, PROJECT, RELEASE
from ticketloom.queries.history import DAILY_HISTORY_SQL
from ticketloom.queries.trials import NOTICES_SQL
from ticketloom.session import new_scratch_path


def nightly_warehouse_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the warehouse inventory after restarting a refresh that stopped after the history step."""
    output_path = new_scratch_path(spark, "warehouse")
    refresh_warehouse(
        spark, source, output_path, AS_OF, PROJECT, steps=["current_view", "history"]
    )
    return refresh_warehouse(spark, source, output_path, AS_OF, PROJECT).inventory()


_OUTPUTS = {
    "current_view": "ticket",
    "history": sql.TICKET_DAYS,
    "snapshot": "ticket",
    "report": "ticket",
    "outbox": f"({NOTICES_SQL})",
    "expiry_changes": f"({NOTICES_SQL}) where band = 30",
}
WAREHOUSE_INVENTORY_SQL = " union all ".join(
    f"select '{name}' as output, count(*) as stored_rows, count(distinct id) as tickets from {from_sql}"
    for name, from_sql in _OUTPUTS.items()
)


def stored_history_burndown(spark: SparkSession, source: str) -> DataFrame:
    """Compute a release's burndown with ad hoc SQL over the history table written by the nightly refresh."""
    warehouse = refresh_warehouse(
        spark,
        source,
        new_scratch_path(spark, "warehouse"),
        AS_OF,
        PROJECT,
        steps=["history"],
    )
    warehouse.register_views()
    return spark.sql(
        """
        select _snapshottime as day, count(*) as tickets, sum(remaininghours) as remaining
        from ticket_history
        where startswith(milestone, :release) and resolution is null
        group by day
        order by day
        """,
        args={"release": RELEASE},
    )


STORED_BURNDOWN_SQL = f"""
select _snapshottime as day, count(*) as tickets, sum(remaininghours) as remaining
from ({DAILY_HISTORY_SQL})
where starts_with(milestone, '{RELEASE}') and resolution is null
group by all
"""
