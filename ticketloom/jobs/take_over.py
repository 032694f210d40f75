"""Import and export daily history for migration to or from a legacy warehouse.

Trackers prune their logs and delete tickets, so snapshots captured by a legacy system often
cannot be rebuilt. They are imported as is, and later captures resume from their latest rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.jobs.history import HistoryTable
from ticketloom.operators.spans import ROW_COUNT_COLUMN, collapse_to_spans
from ticketloom.plans.history import SNAPSHOT_DAY, HistoryLayout
from ticketloom.session import materialize
from ticketloom.sources.dumps import (
    LINE_COLUMN,
    MALFORMED_COLUMN,
    serialize_row,
    serialize_rows,
    parse_lines,
    read_lines,
    extract_leading_date,
)

# Later captures cannot resume from a row in which any of these is null.
_REQUIRED_COLUMNS = (SNAPSHOT_DAY, "id", "time")
_SPAN_BOUND_COLUMNS = ("first_day", "last_day")
_MAX_EXCERPT_CHARS = 80

# Compressed files are not splittable, so each one is read by a single task.
_LINES_PER_COMPRESSED_FILE = 250_000


def _count_invalid_lines(is_invalid: Column) -> Column:
    return F.sum(F.when(is_invalid, F.col(ROW_COUNT_COLUMN)))


def _read_validated_spans(
    spark: SparkSession, export_path: str, layout: HistoryLayout
) -> DataFrame:
    """Read the export as typed spans, raising ValueError with a summary if validation fails.

    Lines for an unchanged ticket differ only by date, so each consecutive run is parsed and stored once.
    """
    raw_spans = collapse_to_spans(
        extract_leading_date(read_lines(spark, export_path), SNAPSHOT_DAY), SNAPSHOT_DAY
    )
    first_lines = raw_spans.withColumn(
        LINE_COLUMN,
        F.concat_ws("", F.date_from_unix_date("first_day").cast("string"), LINE_COLUMN),
    )
    spans = materialize(parse_lines(first_lines, layout.schema))
    malformed_count, malformed_sample, duplicate_id, *null_counts = spans.agg(
        _count_invalid_lines(F.isnotnull(MALFORMED_COLUMN)),
        F.min(F.left(MALFORMED_COLUMN, F.lit(_MAX_EXCERPT_CHARS))),
        F.expr(f"min(if({ROW_COUNT_COLUMN} > last_day - first_day + 1, id, null))"),
        *(
            _count_invalid_lines(F.isnull(MALFORMED_COLUMN) & F.isnull(name))
            for name in _REQUIRED_COLUMNS
        ),
    ).first()
    errors = (
        [f"{malformed_count} malformed lines, such as {malformed_sample!r}"]
        if malformed_count
        else []
    )
    errors += [
        f"{count} rows with a null {name}"
        for name, count in zip(_REQUIRED_COLUMNS, null_counts)
        if count
    ]
    if errors:
        raise ValueError(f"the export at {export_path} has {' and '.join(errors)}")
    if duplicate_id is not None:
        raise ValueError(f"ticket {duplicate_id} has several rows for one day")
    return spans.drop(MALFORMED_COLUMN, ROW_COUNT_COLUMN, SNAPSHOT_DAY)


def import_history(
    spark: SparkSession,
    export_path: str,
    history_path: str,
    layout: HistoryLayout | None = None,
) -> bool:
    """Initialize the table at ``history_path`` from a tab-separated export. Return False if already imported.

    The export must have the columns of ``layout`` in order, by default the 21 of the full history.
    The whole import is rejected if a line is malformed or lacks its date, id or creation time, if a
    ticket appears twice on one day, or if the table contains other rows. An interrupted run is safe to retry.
    """
    table = HistoryTable(spark, history_path, layout)
    return table.adopt(_read_validated_spans(spark, export_path, table.layout))


def _expand_to_daily_lines(spans: DataFrame) -> DataFrame:
    """Explode each span into one date-prefixed line per day, serializing the other columns only once."""
    serialized_spans = spans.select(
        *_SPAN_BOUND_COLUMNS,
        serialize_row(spans.drop(*_SPAN_BOUND_COLUMNS).schema).alias(LINE_COLUMN),
    )
    days = F.sequence(*_SPAN_BOUND_COLUMNS)
    lines = F.transform(
        days,
        lambda day: F.concat_ws(
            "\t", F.date_from_unix_date(day).cast("string"), LINE_COLUMN
        ),
    )
    return serialized_spans.select(F.explode(lines).alias("value"))


def export_history(
    df: DataFrame, export_path: str, compression: str | None = None
) -> None:
    """Write history rows to the new directory ``export_path``, for :func:`import_history` or a database load.

    ``df`` may contain spans with ``first_day`` and ``last_day`` columns instead of a snapshot date.
    Plain text is several times larger than the stored table. ``compression`` is a codec name, such as gzip.
    """
    has_spans = SNAPSHOT_DAY not in df.columns and set(_SPAN_BOUND_COLUMNS) <= set(
        df.columns
    )
    writer = (_expand_to_daily_lines(df) if has_spans else serialize_rows(df)).write
    if compression:
        writer = writer.options(
            compression=compression, maxRecordsPerFile=_LINES_PER_COMPRESSED_FILE
        )
    writer.text(str(export_path))
