"""Column expressions and DataFrame helpers for document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace. The regex behaves the same in Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a join key that matches results to their source row, even if its ID is null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select (row_key, doc_id, text) and ``extra_columns``. The text is never null."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        row_key().alias("row_key"),
        doc_id.alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def join_results(
    docs: DataFrame, results: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join full documents to materialized ``results``, which have one row per ``join_key``.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting
    the texts, and Spark can still split a partition that is skewed by duplicates of one row.
    """
    return docs.join(results.hint("shuffle_hash"), join_key, how)


def join_lists(df: DataFrame, lists: DataFrame, join_key: str, how: str) -> DataFrame:
    """Join ``df`` to materialized ``lists``, which have one row per ``join_key`` and one number per word.

    Lists for duplicate texts compress so well that small files are not necessarily safe to broadcast.
    They can be larger than the texts, so this uses a sort-merge join, which can spill, unlike a hash join.
    """
    return df.join(lists.hint("merge"), join_key, how)


def draw(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the smallest hashes. Rows must be distinct.

    A plain top-k sends k rows from every partition to a single task. To avoid that, rows are
    prefiltered by a hash threshold, which leaves about twice the requested number.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return df.filter(row_hash < fraction * 2**53).orderBy(row_hash).limit(sample_size)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column of ``docs`` and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for each element, which takes quadratic time
    for an array derived from a long text. Binding it to an outer lambda's argument makes it a lookup.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
