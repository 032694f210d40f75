"""Score document toxicity using ordinal regression on term features.

The model is trained on a bounded sample of labelled documents, then scores every document without
a shuffle. Features are binary term indicators, so abusive terms are not diluted in long texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import lengths_to_offsets, parent_indices, to_lists
from ticketloom.llm.ordinal import fit_ordinal, sigmoid
from ticketloom.llm.tasks import Columns, map_texts
from ticketloom.llm.texts import draw, keyed_texts
from ticketloom.llm.words import EncodedWords
from ticketloom.session import materialize

# A term is considered abusive if it multiplies the odds of being flagged by at least e.
_ABUSIVE_WEIGHT = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and regularization strength for training.

    Training uses at most ``max_documents`` labelled documents, whose distinct term counts sum to at
    most ``max_terms``. These limits bound both training memory and model size. A higher ``penalty``
    requires more evidence for a term to get a nonzero weight.
    """

    max_documents: int = 20_000
    max_terms: int = 8_000_000
    penalty: float = 1


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: term hashes, their nonzero weights, grades, and thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _distinct_terms(
    words: EncodedWords, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document indices, term codes) for the terms selected by ``term_mask``, deduplicated per document."""
    positions = np.flatnonzero(term_mask[words.codes])
    vocab_size = max(len(words.distinct), 1)
    pairs = np.sort(
        parent_indices(words.bounds)[positions].astype(np.int64) * vocab_size
        + words.codes[positions]
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)


def _extract_terms(docs: pa.RecordBatch) -> Columns:
    words = EncodedWords.terms_of(docs["text"])
    doc_indices, codes = _distinct_terms(words, np.ones(len(words.distinct), bool))
    terms = to_lists(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(docs))),
        words.distinct_hashes[codes].view(np.int64),
    )
    return {"row_key": docs["row_key"], "grade": docs["grade"], "terms": terms}


class _TrainingSample:
    """A deterministic, hash-based sample of labelled documents, encoded as lists of term indices."""

    def __init__(
        self, docs: DataFrame, labels: DataFrame, grade: str, training: TrainingConfig
    ):
        doc_grades = (
            labels.select("doc_id", F.col(grade).cast("int").alias("grade"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("grade").alias("grade"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        labelled = keyed_texts(docs).join(
            F.broadcast(draw(doc_grades, training.max_documents)), "doc_id"
        )
        doc_terms = map_texts(
            labelled, _extract_terms, "row_key long, grade int, terms array<long>"
        )
        examples = materialize(
            doc_terms.withColumn("terms", F.sort_array("terms")).dropDuplicates(
                ["row_key"]
            )
        )

        term_counts = (
            examples.select("row_key", F.size("terms"))
            .orderBy("row_key")
            .limit(training.max_documents)
            .toArrow()
        )
        selected_keys = term_counts[0].to_numpy()[
            np.cumsum(term_counts[1].to_numpy()) <= training.max_terms
        ]
        table = examples.filter(
            F.col("row_key") <= int(selected_keys[-1])
            if len(selected_keys)
            else F.lit(False)
        ).toArrow()
        table = table.sort_by("row_key")
        encoded = pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
        self.grades = table["grade"].to_numpy()
        self.bounds = lengths_to_offsets(
            pc.list_value_length(table["terms"]).to_numpy()
        )
        self.features = encoded.indices.to_numpy()
        self.terms = encoded.dictionary.to_numpy()

    def fit(self, grades: np.ndarray, penalty: float) -> SeverityModel:
        """Fit a model to the sampled documents, using ``grades`` as the target."""
        if not len(grades):
            return SeverityModel(self.terms, np.empty(0), np.zeros(1), np.empty(0))
        distinct_grades, ranks = np.unique(grades, return_inverse=True)
        weights, thresholds = fit_ordinal(self.bounds, self.features, ranks, penalty)
        return SeverityModel(
            self.terms[weights != 0], weights[weights != 0], distinct_grades, thresholds
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model to ``labels``, which have a ``doc_id`` and an integer ``grade`` starting at 0 (non-toxic).

    Labels with nulls or no matching document are ignored. If a document has several labels, the
    highest is used. Documents are deduplicated. The model always predicts the same grade if the
    labels contain only that grade, and predicts 0 if there are no labels.
    """
    sample = _TrainingSample(docs, labels, grade, training)
    return sample.fit(sample.grades, training.penalty)


def fit_severity_to_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag_column: str = "toxic",
    severity_cutoffs: Sequence[int] = (3, 6),
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model as in :func:`fit_severity`, but from binary labels (1 = toxic, 0 = non-toxic).

    An initial binary model identifies the abusive terms. Each flagged document then gets grade 1,
    plus one for each value in ``severity_cutoffs`` that its count of distinct abusive terms reaches.
    The toxic/non-toxic boundary therefore comes from the labels, while higher grades are derived.
    """
    sample = _TrainingSample(docs, labels, flag_column, training)
    is_flagged = sample.grades > 0
    binary_model = sample.fit(is_flagged, training.penalty)
    is_abusive = np.isin(
        sample.terms, binary_model.terms[binary_model.weights >= _ABUSIVE_WEIGHT]
    )
    abusive_term_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_abusive[sample.features]), sample.bounds)
    )
    return sample.fit(
        is_flagged * (1 + np.digitize(abusive_term_counts, severity_cutoffs)),
        training.penalty,
    )


def _score_slice(docs: pa.RecordBatch, shared_model: Broadcast) -> Columns:
    model = shared_model.value
    words = EncodedWords.terms_of(docs["text"])
    term_indices = (
        pc.index_in(words.distinct_hashes.view(np.int64), pa.array(model.terms))
        .fill_null(-1)
        .to_numpy()
    )
    doc_indices, codes = _distinct_terms(words, term_indices >= 0)
    margins = np.bincount(doc_indices, model.weights[term_indices[codes]], len(docs))
    cumulative_probs = sigmoid(np.append(model.thresholds, np.inf) - margins[:, None])
    grade_probs = np.diff(cumulative_probs, prepend=0)
    return {
        "doc_id": docs["doc_id"],
        "severity": grade_probs @ model.grades,
        "toxic_chance": grade_probs @ (model.grades > 0),
        "grade": model.grades[(cumulative_probs < 0.5).sum(axis=1)].astype(np.int32),
    }


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, toxicity probability ``toxic_chance`` and median ``grade``.

    The median is the lowest grade whose cumulative probability is at least 0.5. Texts are not
    truncated, and memory use is linear in their length. Null or empty text scores the same as text
    with no weighted terms. Rows are scored independently, so IDs may be null or duplicated. Empty
    input returns no rows.
    """
    return map_texts(
        keyed_texts(docs).drop("row_key"),
        partial(
            _score_slice, shared_model=docs.sparkSession.sparkContext.broadcast(model)
        ),
        "doc_id long, severity double, toxic_chance double, grade int",
    )
