"""Extension points for user-defined column rules and row scripts in reports."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.functions.times import to_utc


@dataclass(frozen=True)
class Rule:
    """A rule that adds or replaces the column ``name`` with SQL type ``data_type``.

    ``logic`` is either a SQL expression, which can read the run variables from the ``run`` struct,
    or a function. A function runs as a pandas UDF: for each batch it receives a pandas DataFrame
    of the ``inputs`` columns and the run variables, and returns a Series.
    """

    name: str
    data_type: str
    logic: str | Callable[[pd.DataFrame, Mapping[str, object]], pd.Series]
    inputs: Sequence[str] = ()

    def column(self, variables: Mapping[str, object]) -> Column:
        """Return the rule as a column expression of type ``data_type``."""
        logic = self.logic
        if isinstance(logic, str):
            return F.expr(logic).cast(self.data_type)
        if not self.inputs:
            raise ValueError(
                f"rule {self.name} must name the columns that its function reads"
            )

        def apply(batch: pd.DataFrame) -> pd.Series:
            return logic(batch, variables)

        return F.pandas_udf(apply, self.data_type)(F.struct(*self.inputs))


def derive_columns(
    df: DataFrame, rules: Sequence[Rule], variables: Mapping[str, object]
) -> DataFrame:
    """Apply ``rules`` in order. Each rule can reference columns produced by earlier rules."""
    if "run" in (
        name.lower() for name in [*df.columns, *(rule.name for rule in rules)]
    ):
        raise ValueError("the column name 'run' is taken by the run variables")
    variables = {
        name: to_utc(value) if isinstance(value, datetime) else value
        for name, value in variables.items()
    }
    df = df.withColumn(
        "run",
        F.struct(*(F.lit(value).alias(name) for name, value in variables.items())),
    )
    for rule in rules:
        df = df.withColumn(rule.name, rule.column(variables))
    return df.drop("run")


def map_rows(
    df: DataFrame,
    script: Callable[[dict, object], Mapping[str, object]],
    added_columns_ddl: str,
    start: Callable[[], object] | None = None,
    end: Callable[[object], None] | None = None,
) -> DataFrame:
    """Run ``script`` on each row and append the columns declared in ``added_columns_ddl``.

    Rows are sent to Python in Arrow batches. The ``start`` hook runs before each batch and returns a
    context, which is passed to ``script`` as its second argument and then to the ``end`` hook. ``end``
    runs even if the script fails. Batches are retried after executor loss, so hooks should be idempotent.
    """
    added_schema = StructType.fromDDL(added_columns_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context = start() if start else None
            try:
                results = [script(row, context) for row in batch.to_pylist()]
            finally:
                if end:
                    end(context)
            added = pa.RecordBatch.from_pylist(results, schema=added_arrow_schema)
            yield pa.RecordBatch.from_arrays(
                batch.columns + added.columns, batch.schema.names + added.schema.names
            )

    return df.mapInArrow(
        process_batches, StructType(df.schema.fields + added_schema.fields).toNullable()
    )
