"""Pivot name/value attribute rows into columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_attributes(
    attributes: DataFrame, key_col: str, names: Sequence[str]
) -> DataFrame:
    """Pivot (key, name, value) rows into one row per ``key_col`` with a column for each of ``names``.

    Uses a single aggregation for any number of names. If an attribute has several values, the maximum is kept.
    """
    name_col = F.col("name")
    value_col = F.col("value")
    agg_exprs = [
        F.max(F.when(name_col == name, value_col)).alias(name) for name in names
    ]
    return attributes.filter(name_col.isin(*names)).groupBy(key_col).agg(*agg_exprs)


def with_attributes(
    tickets: DataFrame, attributes: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Pivot (ticket, name, value) rows and left join them to ``tickets`` on ``id``. Missing attributes are null."""
    if not names:
        return tickets
    return tickets.join(
        pivot_attributes(attributes.withColumnRenamed("ticket", "id"), "id", names),
        "id",
        "left",
    )
