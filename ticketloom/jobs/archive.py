"""Named reports with declared parameters, and an archive of all their runs."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.plans.backlog import component_counts, overspend_by_milestone
from ticketloom.plans.worklog import spent_hours_mismatches
from ticketloom.sources.parameters import bind_parameters
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import Tracker


@dataclass(frozen=True)
class Report:
    """A report definition: a builder that takes a tracker, and defaults for its configurable keyword parameters."""

    build: Callable[..., DataFrame]
    defaults: Mapping[str, object] = field(default_factory=dict)


def ticket_list(tracker: Tracker, type: str) -> DataFrame:
    """Return the id, status and summary of tickets of the given type."""
    return tracker.tickets.filter(F.col("type") == type).select(
        "id", "status", "summary"
    )


REPORTS = {
    "ticket_list": Report(ticket_list, {"type": "defect"}),
    "component_counts": Report(component_counts),
    "milestone_overspend": Report(overspend_by_milestone),
    "hours_reconciliation": Report(spent_hours_mismatches, {"tolerance_seconds": 60}),
}


class ReportArchive:
    """Stores the results of each report run along with the supplied parameters.

    Reports have different schemas, so each has its own table, partitioned by run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reports: Mapping[str, Report] = REPORTS
    ):
        self._spark = spark
        self._folder = folder
        self._reports = reports

    def _table(self, report: str) -> StoredTable:
        if report not in self._reports:
            raise ValueError(
                f"unknown report {report}; there are: {', '.join(self._reports)}"
            )
        return StoredTable(
            self._spark, f"{self._folder}/{report}", partition_by=["report", "run_id"]
        )

    def run(
        self,
        tracker: Tracker,
        report: str,
        run_id: str,
        parameters: Mapping[str, object] | None = None,
    ) -> None:
        """Run ``report`` and write its results to the ``run_id`` partition, overwriting it if it exists."""
        parameters = dict(sorted((parameters or {}).items()))
        table = self._table(report)
        if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
            raise ValueError(
                f"a run id may hold only letters, digits, '_', '.' and '-', not {run_id!r}"
            )
        definition = self._reports[report]
        report_df = definition.build(
            tracker, **bind_parameters(definition.defaults, parameters)
        )

        parameter_map = F.create_map(
            *(F.lit(str(part)) for pair in parameters.items() for part in pair)
        )
        archive_df = report_df.select(
            F.lit(report).alias("report"),
            F.lit(run_id).alias("run_id"),
            parameter_map.cast("map<string, string>").alias("parameters"),
            "*",
        )
        table.replace(archive_df, lambda partition: partition["run_id"] == run_id)

    def read(self, report: str) -> DataFrame:
        """Read the results of all archived runs of ``report``."""
        return self._table(report).read()
