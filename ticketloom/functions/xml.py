"""Build XML as string columns. Unlike ``to_xml``, these helpers emit elements for nulls and support codegen."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.columns import ColumnOrName, as_column, quoted

_XML_NAME_PATTERN = re.compile(r"[^\W\d][\w.-]*")
_INVALID_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Replacements are written as SQL string literals and applied in order. Tabs and line feeds are
# escaped in attributes because XML parsers would normalize them to spaces.
_TEXT_ESCAPES = {r"\r\n": r"\n", r"\r": r"\n", "&": "&amp;", "<": "&lt;", ">": "&gt;"}
_ATTRIBUTE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;", r"\t": "&#9;", r"\n": "&#10;"}


def _escape(sql_expr: str, escapes: dict[str, str]) -> str:
    sql_expr = f"regexp_replace({sql_expr}, r'{_INVALID_CHARS_PATTERN}', '')"
    for search, replacement in escapes.items():
        sql_expr = f"replace({sql_expr}, '{search}', '{replacement}')"
    return sql_expr


def xml_text(name: str) -> Column:
    """Escape column ``name`` as element text, removing invalid XML 1.0 characters and normalizing newlines to LF."""
    return F.expr(_escape(quoted(name), _TEXT_ESCAPES))


def xml_attribute(name: str) -> Column:
    """Escape column ``name`` like :func:`xml_text`, but for use as an attribute value."""
    return F.expr(_escape(quoted(name), _ATTRIBUTE_ESCAPES))


def xml_element(
    tag: str, /, *content: ColumnOrName, **attributes: ColumnOrName
) -> Column:
    """Build an XML element. Content and attributes must already be escaped if needed; nulls render as empty."""
    if not _XML_NAME_PATTERN.fullmatch(tag):
        raise ValueError(f"{tag!r} cannot be the name of an XML element")
    fragments, prefix = [], f"<{tag}"
    for name, value in attributes.items():
        fragments += [F.lit(f'{prefix} {name}="'), value]
        prefix = '"'
    return F.concat_ws(
        "", *fragments, F.lit(f"{prefix}>"), *content, F.lit(f"</{tag}>")
    )


def xml_list(name: str, child_tag: str) -> Column:
    """Render string array column ``name`` as ``<name>`` with one ``child_tag`` per item. A null array stays null."""
    content = _escape("item", _TEXT_ESCAPES)
    children = f"transform({quoted(name)}, item -> concat('<{child_tag}>', {content}, '</{child_tag}>'))"
    return F.when(as_column(name).isNotNull(), xml_element(name, F.expr(children)))
