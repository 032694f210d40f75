"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "Report",
    "removed_lines",
    "kept",
    "line",
    "site",
    "count",
    "piece_key",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and trailing space. ",
    "no break em\x1cfile\x85next space",
    "İSTANBUL Straße ΟΔΟΣ é ́x ﬁne 😀 𐍈 \x00 � ▁low",
    "汉字没有空格。これも文です。",
    "a <s> b </s> <unk> <|endoftext|>c <|startoftext|> it's don't 12345",
    "same " * 60,
    "\n\nLine one.\r\nLine one.\r\n\nLine one.\n",
]

type Row = tuple[int | None, str | None] | tuple[int | None, str | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_sentence(seed: object, length: int, vocabulary: int = 5000) -> str:
    """Generate a sentence of ``length`` random words."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeiolnrstk")
    return (
        " ".join(
            "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
            for _ in range(length)
        )
        + "."
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Build rows covering edge-case texts, a long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_sentence("long", 60_000)], first_id)
    )
    duplicate_row = (first_id + 100, random_sentence("repeated", 50))
    duplicate_id_rows = [
        (first_id + 101, random_sentence(seed, 50)) for seed in ("first", "second")
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, random_sentence("nameless", 50)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows, adding columns to test name collisions."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        3, "doc_id"
    )
    return docs.withColumns(
        {"n_chars": F.length("text").cast("long")}
        | {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    """Assert that a filter preserved the input schema and pass-through values, and ``n_chars`` matches the text."""
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
