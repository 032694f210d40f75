"""Demo project settings and a lookup union helper shared by the built-in queries."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import last_finished_day
from ticketloom.plans.report import Project

AS_OF = datetime(2014, 3, 1, 12, tzinfo=UTC)
LAST_DAY = last_finished_day(AS_OF)
PROJECT = Project("demo", "https://demo.example.org/")
RELEASE = "Heron (v2.4)"
SPRINT = f"{RELEASE} sprint 4"


def union_lookups(**lookups: DataFrame) -> DataFrame:
    """Union all ``lookups``, tagging each row with its lookup name in a leading ``lookup`` column."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("lookup"), "*") for name, df in lookups.items()),
    )
