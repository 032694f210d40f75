"""Read and write table dumps in PostgreSQL's COPY text format (tab-separated, no header).

Nulls are written as ``\\N``. Backslashes, tabs and line breaks in strings are backslash-escaped.
As a result, each line is one row, files are splittable, and null, the empty string and the literal
string ``\\N`` stay distinct. Spark's CSV reader does not support these escape sequences.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ticketloom.functions.columns import quoted

NULL = r"\N"
LINE_COLUMN = "_line"
MALFORMED_COLUMN = "_malformed"

# Maps each escape sequence to its control character.
_ESCAPES = {
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}

_DATE = r"[+-]?\d{4,6}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::\d\d){0,2})"
# Validation regex for each type. A cast alone would also accept '2014', ' 1 ' and '2d'.
_PATTERNS = {
    "string": r"(?:[^\t\\]++|\\[\\bfnrtv])*+",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?|-?Infinity|NaN",
    "date": _DATE,
    "timestamp": rf"{_DATE}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_ZONE}?",
}


def _get_type_name(field: StructField) -> str:
    type_name = field.dataType.simpleString()
    if type_name not in _PATTERNS:
        raise ValueError(
            f"a dump cannot hold the column {field.name} of type {type_name}"
        )
    return type_name


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _serialize_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    match _get_type_name(field):
        case "string":
            return _replace_all(
                value,
                ("\\", "\\\\"),
                *((char, escape) for escape, char in _ESCAPES.items()),
            )
        case "timestamp":
            utc_timestamp = F.timestamp_add(
                "microsecond",
                F.unix_micros(value),
                F.expr("timestamp_ntz '1970-01-01'"),
            )
            return F.concat(utc_timestamp.cast("string"), F.lit("+00"))
        case _:
            return value.cast("string")


def _parse_field(text: Column, field: StructField) -> Column:
    match _get_type_name(field):
        case "string":
            # Lines never contain a line feed, so use one to mark escaped backslashes while unescaping the rest.
            unescaped = _replace_all(
                text, ("\\\\", "\\\n"), *_ESCAPES.items(), ("\\\n", "\\")
            )
            return F.when(text.contains("\\"), unescaped).otherwise(text)
        case "timestamp":
            return (
                F.when(text.rlike(f"{_ZONE}$"), text)
                .otherwise(F.concat(text, F.lit("Z")))
                .try_cast("timestamp")
            )
        case type_name:
            return text.try_cast(type_name)


def serialize_row(schema: StructType) -> Column:
    """Serialize the ``schema`` columns to one line of text. Timestamps are in UTC with microsecond precision."""
    return F.concat_ws(
        "\t", *(F.coalesce(_serialize_field(field), F.lit(NULL)) for field in schema)
    )


def serialize_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a line of text in the ``value`` column."""
    return df.select(serialize_row(df.schema).alias("value"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the files at ``path`` into ``LINE_COLUMN``. The files may be compressed."""
    return (
        spark.read.option("recursiveFileLookup", True).text(str(path)).toDF(LINE_COLUMN)
    )


def extract_leading_date(lines_df: DataFrame, name: str) -> DataFrame:
    """Move the date in each line's first field to the column ``name``. Lines without a valid date are unchanged."""
    text = F.substring_index(LINE_COLUMN, "\t", 1)
    df = lines_df.withColumn(
        name,
        F.when(
            F.is_valid_utf8(LINE_COLUMN) & text.rlike(rf"\A{_DATE}\z"),
            text.try_cast("date"),
        ),
    )
    remainder = F.substr(F.col(LINE_COLUMN), F.length(text) + 1)
    return df.withColumn(
        LINE_COLUMN, F.when(F.isnull(name), F.col(LINE_COLUMN)).otherwise(remainder)
    )


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the dump files at ``path`` using ``schema``, one row per line. Timestamps without an offset are UTC.

    An extra column, ``MALFORMED_COLUMN``, holds the raw line if it has invalid UTF-8, the wrong number
    of fields, an unknown escape sequence or a value that is invalid for its type. It is null for valid lines.
    """
    return parse_lines(read_lines(spark, path), schema)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``LINE_COLUMN`` with the columns described in :func:`read_dump`, keeping all other columns."""
    names = [quoted(name) for name in schema.names]
    extra_cols = [quoted(name) for name in lines_df.columns if name != LINE_COLUMN]
    tokens = [F.get("_texts", i) for i in range(len(schema))]
    values = (
        F.when(text != NULL, _parse_field(text, field)).alias(field.name)
        for text, field in zip(tokens, schema)
    )
    df = lines_df.withColumn("_texts", F.split(LINE_COLUMN, "\t")).select("*", *values)

    line_re = r"\t".join(
        rf"(?:\\N|{_PATTERNS[_get_type_name(field)]})" for field in schema
    )
    is_valid = F.is_valid_utf8(LINE_COLUMN) & F.col(LINE_COLUMN).rlike(
        rf"\A{line_re}\z"
    )
    for text, name in zip(tokens, names):
        is_valid &= F.isnotnull(name) | (text == NULL)
    return df.select(
        *names,
        F.when(is_valid, None).otherwise(F.col(LINE_COLUMN)).alias(MALFORMED_COLUMN),
        *extra_cols,
    )
