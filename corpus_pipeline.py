"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All stages process long texts without truncation and return an empty result for empty input. The first
four keep ``n_chars`` in sync with the text and pass all other columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.llm.decontamination import drop_contaminated
from ticketloom.llm.lines import remove_boilerplate
from ticketloom.llm.near_duplicates import drop_near_duplicates
from ticketloom.llm.quality import filter_by_quality
from ticketloom.llm.queries import summarize_packed_chunks
from ticketloom.llm.texts import read_table
from ticketloom.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, repetitive or mostly low-quality lines.

    Null and empty texts count as too short. Rows are evaluated independently, so IDs may be null or duplicated.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared across many sources and drop documents that contain only boilerplate.

    Null and empty texts, duplicate rows and null IDs are retained. Null sources are excluded from source counts.
    """
    return remove_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group.

    Texts with no words and rows with a null ID are retained. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts never match. Rows are evaluated independently, so IDs may be null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece a sequence and an offset.

    A null or empty text yields one single-token piece. Every row is packed, even if its ID is null or duplicated.
    """
    return summarize_packed_chunks(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
