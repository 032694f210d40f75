"""Strict parsing of delimited text.

Spark's CSV reader silently repairs stray quotes and parses numbers leniently. An import needs to
know exactly which lines are valid, so each line is validated against a regex built from the schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from ticketloom.functions.parsing import iso_date, null_if_empty, signed_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as (file_name, line) rows. Large files are read in parallel."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name as file_name", "value as line"
    )


def _escape_regex_char(char: str) -> str:
    return f"\\x{{{ord(char):x}}}"


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return null_if_empty(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return signed_number(text)
    if isinstance(data_type, DateType):
        return iso_date(text)
    raise ValueError(f"a delimited field cannot be of type {data_type.simpleString()}")


def parse_lines(
    lines_df: DataFrame, schema: str, separator: str = ",", quote: str = '"'
) -> DataFrame:
    """Parse ``line`` into the ``schema`` columns and add an ``accepted`` flag, skipping empty and header lines.

    A field must either contain no separators or quotes, or be fully quoted with inner quotes doubled.
    Non-string fields must hold a valid value of their type. Parsed columns are null for rejected lines.
    """
    fields = StructType.fromDDL(schema).fields
    sep_re = _escape_regex_char(separator)
    quote_re = _escape_regex_char(quote)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field_re = f"{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re}|[^{quote_re}{sep_re}]*+"
    line_re = r"\A" + sep_re.join([f"(?:{field_re})"] * len(fields)) + r"\z"

    line, tokens = F.col("line"), F.col("_texts")
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field_re}){sep_re}")
    )
    split = F.when(~line.contains(quote), F.split(line, sep_re)).when(
        line.rlike(line_re), quoted_split
    )

    def unquote(text: Column) -> Column:
        inner = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit(quote * 2), F.lit(quote)
        )
        return F.when(text.startswith(quote), inner).otherwise(text)

    values = {
        field.name: _cast_field(unquote(F.get(tokens, i)), field.dataType)
        for i, field in enumerate(fields)
    }
    is_valid = F.array_size(tokens).eqNullSafe(len(fields))
    for field in fields:
        if not isinstance(field.dataType, StringType):
            is_valid &= F.isnotnull(field.name)
    # Use explode so that each line is split only once. With a plain column, Spark would inline the
    # regexes into every predicate of a downstream filter.
    return (
        lines_df.filter(~line.isin("", separator.join(values)))
        .withColumn("_texts", F.explode(F.array(split)))
        .withColumns(values)
        .withColumn("accepted", is_valid)
        .select(
            *lines_df.columns,
            "accepted",
            *(F.when(F.col("accepted"), F.col(name)).alias(name) for name in values),
        )
    )
