"""Names and addresses of the tracker's users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.attributes import pivot_attributes, with_attributes
from ticketloom.sources.tracker import Tracker

QUALITY_CONTACT = "qualityassurancecontact"
ROLES = ("owner", "reporter", QUALITY_CONTACT)
DISPLAY_NAMES = tuple(f"{role}_name" for role in ROLES)


def user_settings(tracker: Tracker, setting_names: Sequence[str]) -> DataFrame:
    """Return one row per ``sid`` that has any of the given settings, with the maximum value of each."""
    return pivot_attributes(tracker.users, "sid", setting_names)


def with_display_names(
    tickets: DataFrame, tracker: Tracker, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add the display name of the user in each of a ticket's ``roles``.

    Roles are unpivoted and looked up in a single join. Joining the wide ticket rows to the users
    would cost one shuffle per role, on join keys skewed by service accounts.
    """
    assignments = tracker.tickets.unpivot("id", ["owner", "reporter"], "role", "sid")
    if QUALITY_CONTACT in roles:
        contacts = tracker.custom.filter(F.col("name") == QUALITY_CONTACT)
        assignments = assignments.unionByName(
            contacts.selectExpr("ticket as id", "name as role", "value as sid")
        )
    # Grouping by more than the join key forces a separate shuffle for the join. AQE needs that to
    # split a service account's skewed partition, which saves a pass to detect hot keys.
    user_names = (
        tracker.users.filter("name = 'name'")
        .groupBy("sid", "name")
        .agg(F.max("value").alias("value"))
    )
    attrs = assignments.join(user_names, "sid").selectExpr(
        "id as ticket", "concat(role, '_name') as name", "value"
    )
    return with_attributes(tickets, attrs, [f"{role}_name" for role in roles])
