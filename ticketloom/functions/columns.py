"""Helpers for column references and SQL quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, since configured field names may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quoted_name(name: str) -> str:
    """Quote each part of a dot-separated table or view name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def quoted_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
