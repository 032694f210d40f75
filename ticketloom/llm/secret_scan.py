"""Secret scanning for documents, with a random forest to filter out false positives.

A regex evaluated natively in Spark finds all candidate credentials, most of which are checksums,
identifiers or placeholders. Only the candidates and their context are sent to Python. A random
forest trained on labelled findings then classifies each one by its length, character transitions,
dictionary coverage, path, nearby keywords and surrounding syntax.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import to_lists
from ticketloom.llm.secret_features import (
    CREDENTIAL_NAMES,
    DICTIONARY,
    extract_features,
)
from ticketloom.llm.tasks import Columns, map_batches
from ticketloom.llm.texts import draw, keyed_texts, let
from ticketloom.session import materialize

CONTEXT_CHARS = 48

_CREDENTIAL_NAME_PATTERN = f"(?i:(?:{'|'.join(CREDENTIAL_NAMES)})s?)"
_TOKEN_CHAR = "[A-Za-z0-9_+/-]"
# Matches values assigned to a credential name, passwords in URLs, and long tokens that are not plain words.
# Each alternative starts with a single-character check to fail fast. Groups 1 and 3 capture the value's prefix.
_CANDIDATE_PATTERN = "|".join(
    [
        rf"""(?=[:=])(?<={_CREDENTIAL_NAME_PATTERN}["']?\]?[ \t]{{0,64}})((?>=>|:=|[:=])[ \t]*+["'`]?)([^\s"'`,;]{{6,}}+)""",
        r"(:)(?<=://[^\s:/@]{0,256}:)([^\s/@]{3,}+)(?=@)",
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:\d|[a-z][A-Z]))({_TOKEN_CHAR}++(?:(?<!{_CREDENTIAL_NAME_PATTERN})==?)?)",
    ]
)
_DELIMITER = "\x00"
_FEATURE_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to fit it. If ``forest`` is None, every candidate counts as a secret."""

    forest: RandomForestClassificationModel | None
    dictionary: tuple[str, ...]


def _extract_excerpts(text: Column) -> Column:
    """Return an array holding one excerpt, or null if the text has no candidates.

    An excerpt alternates gaps and candidates as (text, length) structs. Long gaps are truncated to their two ends.
    """

    def truncate_gap(part: Column, index: Column) -> Column:
        ends = F.concat(
            F.left(part, F.lit(CONTEXT_CHARS)), F.right(part, F.lit(CONTEXT_CHARS))
        )
        is_long_gap = (index % 2 == 0) & (F.length(part) > 2 * CONTEXT_CHARS)
        return F.struct(
            F.when(is_long_gap, ends).otherwise(part).alias("text"),
            F.length(part).alias("length"),
        )

    delimited = F.regexp_replace(
        F.replace(text, F.lit(_DELIMITER), F.lit(" ")),
        _CANDIDATE_PATTERN,
        f"$1$3{_DELIMITER}$2$4$5{_DELIMITER}",
    )
    return let(
        F.split(delimited, _DELIMITER),
        lambda parts: F.when(
            F.size(parts) > 1, F.array(F.transform(parts, truncate_gap))
        ),
    )


def _feature_vectors(
    findings: pa.RecordBatch, dictionary: tuple[str, ...]
) -> pa.ListArray:
    matrix = extract_features(findings, dictionary)
    return to_lists(np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel())


def _featurize_findings(
    findings: pa.RecordBatch, dictionary: tuple[str, ...]
) -> Iterator[Columns]:
    yield {
        "label": findings["label"],
        "features": _feature_vectors(findings, dictionary),
    }


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 40,
) -> SecretModel:
    """Fit a random forest on a hash-based sample of at most ``max_findings`` labelled findings.

    ``findings`` needs the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``. The
    output of :func:`scan_secrets` has them, so manually corrected findings can be used for retraining.
    Unlabelled rows are dropped, other nulls become empty strings, and rows are deduplicated. Unless
    both classes are present, no forest is trained and the model filters nothing out.
    """
    context = {
        "before": F.right("before", F.lit(CONTEXT_CHARS)),
        "after": F.left("after", F.lit(CONTEXT_CHARS)),
    }
    labelled_df = findings.selectExpr(
        "value", "before", "after", "path", "double(boolean(is_secret)) as label"
    )
    sample_df = draw(
        materialize(
            labelled_df.dropna(subset="label")
            .fillna("")
            .withColumns(context)
            .distinct()
        ),
        max_findings,
    )
    featurize = partial(_featurize_findings, dictionary=tuple(dictionary))
    train_df = materialize(
        map_batches(sample_df, featurize, "label double, features array<double>")
    )
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return SecretModel(None, tuple(dictionary))
    classifier = RandomForestClassifier(numTrees=num_trees, maxDepth=10, seed=0)
    return SecretModel(
        classifier.fit(train_df.withColumn("features", array_to_vector("features"))),
        tuple(dictionary),
    )


def _locate_candidates(doc: dict) -> Iterator[tuple]:
    """Yield each candidate in an excerpt, with its offsets in the original text and its context."""
    excerpt = "".join(part["text"] for part in doc["parts"])
    excerpt_offsets = list(accumulate(len(part["text"]) for part in doc["parts"]))
    doc_offsets = list(accumulate(part["length"] for part in doc["parts"]))
    for start, end, doc_start, doc_end in zip(
        excerpt_offsets[::2], excerpt_offsets[1::2], doc_offsets[::2], doc_offsets[1::2]
    ):
        context = (
            excerpt[max(start - CONTEXT_CHARS, 0) : start],
            excerpt[end : end + CONTEXT_CHARS],
        )
        yield doc["doc_id"], doc["path"], doc_start, doc_end, excerpt[
            start:end
        ], *context


def _featurize_candidates(
    docs: pa.RecordBatch, dictionary: tuple[str, ...]
) -> Iterator[Columns]:
    rows = (row for doc in docs.to_pylist() for row in _locate_candidates(doc))
    for batch in batched(rows, _FEATURE_BATCH_SIZE):
        columns = dict(
            zip(
                ("doc_id", "path", "start", "end", "value", "before", "after"),
                map(list, zip(*batch)),
            )
        )
        findings = pa.record_batch(
            columns | {"path": [path or "" for path in columns["path"]]}
        )
        yield columns | {"features": _feature_vectors(findings, dictionary)}


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, with its probability of being a secret (``chance``) and an ``is_secret`` flag.

    Rows also contain ``doc_id``, ``path``, the character offsets ``start`` and ``end`` (exclusive), the
    raw ``value`` and its ``before`` and ``after`` context, so protect the output like the documents
    themselves. ``path_col`` names the column of ``docs`` holding each document's origin: a file, URL or site.

    Texts are scanned in full, in linear time, with U+0000 treated as a space. Null and empty texts have
    no candidates, and a null path adds no signal. A probability equal to ``threshold`` counts as a secret.
    Rows are not deduplicated, ids may be null, and empty input gives empty output.
    """
    texts_df = keyed_texts(
        docs, F.make_valid_utf8(F.col(path_col).cast("string")).alias("path")
    )
    candidates_df = map_batches(
        texts_df.select(
            "doc_id", "path", F.explode(_extract_excerpts(F.col("text"))).alias("parts")
        ),
        partial(_featurize_candidates, dictionary=model.dictionary),
        """doc_id long, path string, start long, end long, value string, before string, after string,
           features array<double>""",
    )
    output_cols = candidates_df.drop("features").columns
    if model.forest is None:
        scored_df = candidates_df.withColumn("chance", F.lit(1.0))
    else:
        predictions_df = model.forest.transform(
            candidates_df.withColumn("features", array_to_vector("features"))
        )
        scored_df = predictions_df.withColumn(
            "chance", vector_to_array("probability")[1]
        )
    return scored_df.select(
        *output_cols, "chance", (F.col("chance") >= threshold).alias("is_secret")
    )
