"""CSV, JSON and XML exports for external consumers.

``<path>/latest`` contains only the files of the last completed run. Each run writes to its own
staging directory and then swaps it in. The previous export is archived under ``<path>/_other_runs``
for a retention job to clean up. Nothing else under the path is modified.
"""

import uuid
from collections.abc import Iterator, Mapping
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ticketloom.operators.lookup import lookup
from ticketloom.session import materialize
from ticketloom.sources.files import Folder

# These options let any string round-trip, including surrounding whitespace, quotes, backslashes and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}

# Keeps each file small enough to open in a spreadsheet or an XML editor.
ROWS_PER_FILE = 500_000


class Export:
    """Manages the output directories of an export under ``path``."""

    _LATEST, _OTHERS, _MARK = "latest", "_other_runs", "_EXPORT"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, str(path))
        self.folder = f"{self._root.url}/{self._LATEST}"

    def replace(
        self,
        rows: DataFrame,
        file_format: str,
        options: Mapping[str, object],
        suffix: str = "",
    ) -> "Export":
        """Write ``rows`` as the latest export. If given, ``suffix`` replaces Spark's default file extension."""
        root, run_id = self._root, uuid.uuid4().hex
        if root.exists(self._LATEST) and not root.exists(
            f"{self._LATEST}/{self._MARK}"
        ):
            raise FileExistsError(f"{self.folder} holds something other than an export")
        staging_dir = f"{self._OTHERS}/{run_id}"
        rows.write.format(file_format).options(**options).save(
            f"{root.url}/{staging_dir}"
        )
        for name in root.names(staging_dir) if suffix else []:
            if name.startswith("part-"):
                root.rename(
                    f"{staging_dir}/{name}",
                    f"{staging_dir}/{name.rpartition('.')[0]}{suffix}",
                )
        root.create_text(f"{staging_dir}/{self._MARK}", run_id)
        self._swap_in(staging_dir)
        return self

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and incomplete runs. Call only when no run is writing."""
        return [
            f"{self._root.url}/{self._OTHERS}/{run_id}"
            for run_id in self._root.names(self._OTHERS)
        ]

    def _swap_in(self, staging_dir: str) -> None:
        root = self._root
        archive_dir = f"{self._OTHERS}/{uuid.uuid4().hex}"
        if root.exists(self._LATEST):
            root.rename(self._LATEST, archive_dir)
        try:
            root.rename(staging_dir, self._LATEST)
        finally:
            if root.exists(archive_dir) and not root.exists(self._LATEST):
                root.rename(archive_dir, self._LATEST)


def write_sheet(rows: DataFrame, path: str) -> Export:
    """Write CSV files, each with a header row. Sort order is preserved when files are read in name order."""
    return Export(rows.sparkSession, path).replace(
        rows, "csv", {**_CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE}
    )


def read_sheet(export: Export) -> DataFrame:
    """Read the output of :func:`write_sheet` as string columns named by the header row."""
    return export.spark.read.options(**_CSV_OPTIONS).csv(export.folder)


def write_json_blocks(rows: DataFrame, path: str, block: str = "data") -> Export:
    """Write each row as a JSON line of the form ``{"<block>":[{...}]}``, including null fields."""
    blocks_df = rows.select(F.array(F.struct("*")).alias(block))
    return Export(rows.sparkSession, path).replace(
        blocks_df, "json", {"ignoreNullFields": False}
    )


def read_json_blocks(
    export: Export, row_schema: StructType, block: str = "data"
) -> DataFrame:
    """Read the output of :func:`write_json_blocks`, keeping each raw JSON line in a column named "block"."""
    lines_df = export.spark.read.text(export.folder).withColumnRenamed("value", "block")
    parsed = F.from_json("block", StructType().add(block, ArrayType(row_schema)))
    return lines_df.select(F.inline(parsed[block]), "block")


def write_xml(
    rows: DataFrame,
    element: Column,
    path: str,
    root: str,
    attributes: Mapping[str, str],
) -> Export:
    """Write each row's serialized ``element`` to XML documents, each with its own ``root`` element.

    Spark's XML writer does not support root attributes that contain spaces. Instead, each task wraps
    its own rows in the root tags. Rows pass through as Arrow batches, with no shuffle.
    """
    rows_per_file = ROWS_PER_FILE
    root_attrs = "".join(
        f" {name}={quoteattr(value)}" for name, value in attributes.items()
    )
    header = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}{root_attrs}>'
    footer = f"</{root}>"

    def add_root_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_capacity = 0
        for batch in batches:
            while batch.num_rows:
                if not remaining_capacity:
                    remaining_capacity = rows_per_file
                    yield pa.record_batch([[header]], schema=batch.schema)
                slice_size = min(remaining_capacity, batch.num_rows)
                yield batch.slice(0, slice_size)
                batch = batch.slice(slice_size)
                remaining_capacity = remaining_capacity - slice_size
                if not remaining_capacity:
                    yield pa.record_batch([[footer]], schema=batch.schema)
        if remaining_capacity:
            yield pa.record_batch([[footer]], schema=batch.schema)

    lines_df = rows.select(element.alias("value")).mapInArrow(
        add_root_tags, "value string"
    )
    return Export(rows.sparkSession, path).replace(
        lines_df, "text", {"maxRecordsPerFile": rows_per_file + 2}, ".xml"
    )


def read_xml(
    export: Export, root: str, root_ddl: str, element: str, element_ddl: str
) -> DataFrame:
    """Read the output of :func:`write_xml` as one row per ``element``, with three columns.

    ``xml`` holds the raw element text. Two structs, named after their tags, hold the parsed element
    and its document's root attributes. Files are split on the closing tag, which cannot occur in
    text content, so multiple tasks can read one file in parallel.
    """
    closing_tag = f"</{element}>"
    fragments_df = export.spark.read.text(
        export.folder, lineSep=closing_tag
    ).selectExpr(
        "_metadata.file_path as file",
        "value",
        f"regexp_instr(value, '<{element}[ >]') as start",
    )
    roots_df = fragments_df.filter(
        f"start > 0 and contains(left(value, start), '<{root}')"
    ).select(
        "file",
        F.from_xml(
            F.expr(f"concat(left(value, start - 1), '</{root}>')"),
            root_ddl,
            _XML_OPTIONS,
        ).alias(root),
    )
    xml_df = fragments_df.filter("start > 0").selectExpr(
        "file", f"concat(substr(value, start), '{closing_tag}') as xml"
    )
    joined_df = lookup(
        xml_df, materialize(roots_df), ["file"], "inner", spread_by=["xml"]
    )
    return joined_df.select(
        "xml", F.from_xml("xml", element_ddl, _XML_OPTIONS).alias(element), root
    )
