"""The tracker's raw tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.sources.files import Folder
from ticketloom.sources.stored import StoredTable

# time, changetime and arrived are epoch microseconds; time_started is epoch seconds.
SCHEMAS = {
    "ticket": (
        "id bigint, type string, time bigint, changetime bigint, component string, severity string, "
        "priority string, owner string, reporter string, cc string, version string, milestone string, "
        "status string, resolution string, summary string, description string, keywords string"
    ),
    "ticket_change": "ticket bigint, time bigint, field string, oldvalue string, newvalue string, arrived bigint",
    "ticket_custom": "ticket bigint, name string, value string",
    "session_attribute": "sid string, name string, value string",
    "ticket_time": "ticket bigint, time_started bigint, seconds_worked bigint",
    "ticket_links": "source bigint, destination bigint, type string",
    "ticket_updates": "id bigint, status string, owner string, milestone string",
    "worklog_lines": "line_id bigint, file_name string, line string",
    "closed_statuses": "type string, status string",
    "field_specs": "name string, type string, datatype string",
    "templates": "template string, body string",
}

TICKET_COLUMNS = tuple(column.split()[0] for column in SCHEMAS["ticket"].split(","))

# The editable columns of a ticket. All other fields are custom fields.
TICKET_FIELDS = tuple(
    name for name in TICKET_COLUMNS if name not in ("id", "time", "changetime")
)


class Tracker:
    """Lazily loaded source tables for one project.

    Each table is read from plain Parquet at ``<location>/<name>.parquet`` or from a stored table at
    ``<location>/<name>``, as written by a database extract. DataFrames passed by table name override
    both, so tables can also come from a catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, **tables: DataFrame
    ):
        unknown = sorted(set(tables) - set(SCHEMAS))
        if unknown:
            raise ValueError(f"not tracker tables: {', '.join(unknown)}")
        self.spark = spark
        self.location = None if location is None else str(location)
        self._given = tables
        self._tables = dict(tables)

    def with_tables(self, **tables: DataFrame) -> "Tracker":
        """Return a copy of this tracker with the given tables overridden."""
        tracker = Tracker(self.spark, self.location, **{**self._given, **tables})
        tracker._tables = {**self._tables, **tables}
        return tracker

    def reopened(self) -> "Tracker":
        """Return a new tracker that sees the current files. Loaded tables keep their original file listing."""
        return Tracker(self.spark, self.location, **self._given)

    def require(self, names: Iterable[str]) -> None:
        """Fail fast if any of the named tables is missing."""
        missing = [
            name for name in names if name not in self._tables and not self._open(name)
        ]
        if missing:
            raise FileNotFoundError(f"missing source tables: {', '.join(missing)}")

    def table(self, name: str) -> DataFrame:
        """Return a source table with its declared schema."""
        self.require([name])
        return self._tables[name]

    def _open(self, name: str) -> bool:
        if self.location is None or name not in SCHEMAS:
            return False
        if Folder(self.spark, self.location).exists(f"{name}.parquet"):
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.location}/{name}.parquet"
            )
        elif (
            stored_table := StoredTable(self.spark, f"{self.location}/{name}")
        ).exists:
            self._tables[name] = stored_table.read().to(
                StructType.fromDDL(SCHEMAS[name])
            )
        return name in self._tables

    @property
    def tickets(self) -> DataFrame:
        """The current state, one row per ticket."""
        return self.table("ticket")

    @property
    def changes(self) -> DataFrame:
        """The change log, one row per field and edit. Rows with the same ticket, time and field are duplicates."""
        return self.table("ticket_change")

    @property
    def custom(self) -> DataFrame:
        """Current custom field values, one row per ticket and field name."""
        return self.table("ticket_custom")

    @property
    def users(self) -> DataFrame:
        """User attributes such as 'name' and 'email'. A user may have multiple rows per attribute."""
        return self.table("session_attribute")

    @property
    def work(self) -> DataFrame:
        """The work log. It has no primary key: identical rows are separate entries."""
        return self.table("ticket_time")

    @property
    def links(self) -> DataFrame:
        """Typed links from one ticket to another."""
        return self.table("ticket_links")
