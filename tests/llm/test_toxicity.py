"""Tests for ordinal regression and toxicity grading. The insults are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, random_sentence
from ticketloom.llm.arrays import lengths_to_offsets
from ticketloom.llm.ordinal import fit_ordinal
from ticketloom.llm.queries import toxicity_grades
from ticketloom.llm.texts import read_table
from ticketloom.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    fit_severity,
    fit_severity_to_flags,
    score_toxicity,
)

INSULTS = {
    0: [""],
    1: ["Dull", "daft,"],
    2: ["NITWIT!", "oaf"],
    5: ["vermin.", "(wretch)"],
}


def make_graded_rows(doc_ids):
    """Generate a (doc_id, text, grade) row for each document ID."""
    rng = random.Random(doc_ids[0])
    grades = rng.choices(list(INSULTS), k=len(doc_ids))
    return [
        (n, f"{random_sentence(n, 30)} {rng.choice(INSULTS[grade])}", grade)
        for n, grade in zip(doc_ids, grades)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0, 0.5, 3, 0])
    thresholds = np.array([-0.5, 1, 3])
    features = rng.random((30_000, len(weights))) < 0.3
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        lengths_to_offsets(features.sum(axis=1)),
        np.nonzero(features)[1],
        ranks,
        penalty=1,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.08
    )


def make_noisy_ordinal_data(n_rows):
    """Generate a dense binary feature matrix and ordinal ranks derived from it with logistic noise."""
    rng = np.random.default_rng(3)
    features = rng.random((n_rows, 4)) < 0.4
    return features, np.searchsorted(
        [0, 1.5], features @ [1.5, -1, 0.5, 2] + rng.logistic(size=n_rows)
    )


def reference_ordinal_fit(features, ranks):
    """Estimate maximum-likelihood weights and thresholds by gradient descent with finite differences."""
    n_features = features.shape[1]

    def loss(params):
        cutpoints = np.array([-np.inf, *params[n_features:], np.inf])
        margins = features @ params[:n_features]
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(margins - cutpoints[indices]))
            for indices in (ranks, ranks + 1)
        )
        return -np.log(upper_cdf - lower_cdf).mean()

    params = np.concatenate([np.zeros(n_features), np.arange(ranks.max())])
    for _ in range(1_500):
        params -= [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in 1e-6 * np.eye(len(params))
        ]
    return params


def test_unregularized_fit_matches_dense_reference():
    features, ranks = make_noisy_ordinal_data(500)
    fitted = fit_ordinal(
        lengths_to_offsets(features.sum(axis=1)),
        np.nonzero(features)[1],
        ranks,
        penalty=1e-9,
    )
    assert np.concatenate(fitted) == pytest.approx(
        reference_ordinal_fit(features, ranks), abs=0.01
    )


def test_fit_warns_when_not_converged():
    features, ranks = make_noisy_ordinal_data(500)
    with pytest.warns(RuntimeWarning, match="did not converge in 1 passes"):
        fit_ordinal(
            lengths_to_offsets(features.sum(axis=1)),
            np.nonzero(features)[1],
            ranks,
            penalty=1e-9,
            max_passes=1,
        )


def test_probability_tie_resolves_to_lower_grade(spark):
    model = SeverityModel(
        np.empty(0, np.int64), np.empty(0), np.array([0, 1]), np.zeros(1)
    )
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "some text")]), model), [(1, 0.5, 0.5, 0)]
    )


def test_predicts_grades_of_held_out_documents(spark):
    training = make_graded_rows(range(800))
    held_out = make_graded_rows(range(1000, 1100))
    label_rows = [(doc_id, grade) for doc_id, _, grade in training] + [
        (0, 0),
        (1, None),
        (None, 2),
        (9000, 0),
        (5000, 2),
    ]
    model = fit_severity(
        documents(spark, [row[:2] for row in training] + make_edge_case_rows()),
        labels(spark, label_rows),
    )
    assert model.grades.tolist() == [0, 1, 2, 5] and np.all(
        np.diff(model.thresholds) > 0
    )

    scores = (
        score_toxicity(documents(spark, [row[:2] for row in held_out]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.grade for row in scores] == [row[2] for row in held_out]
    assert [row.severity for row in scores] == pytest.approx(
        [row[2] for row in held_out], abs=0.5
    )

    edge_case_df = score_toxicity(
        documents(spark, [*make_edge_case_rows(), (1, "fine " * 200_000 + "vermin")]),
        model,
    )
    assert_rows_equal(
        edge_case_df.select("doc_id", "grade"),
        [(doc_id, 0) for doc_id, _ in make_edge_case_rows()] + [(1, 5)],
    )


def test_training_sample_respects_document_and_term_limits(spark):
    docs = documents(spark, [(i, f"term{i} other{i}") for i in range(60)])
    unique_grades_df = labels(spark, [(i, i) for i in range(200)])
    assert (
        len(
            fit_severity(
                docs, unique_grades_df, training=TrainingConfig(max_documents=7)
            ).grades
        )
        == 7
    )
    assert (
        len(
            fit_severity(
                docs, unique_grades_df, training=TrainingConfig(max_terms=9)
            ).grades
        )
        == 4
    )


@pytest.mark.parametrize(
    ("given", "expected"), [([], (1, 0.0, 0.0, 0)), ([(1, 2)], (1, 2.0, 1.0, 2))]
)
def test_fewer_than_two_grades_yield_constant_prediction(spark, given, expected):
    docs = documents(spark, [(1, "some text")])
    model = fit_severity(docs, labels(spark, given))
    assert_rows_equal(score_toxicity(docs, model), [expected])
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_model_trained_on_flags_detects_held_out_toxic_documents(spark, larger_sample):
    docs, flags = (
        read_table(spark, larger_sample, name) for name in ("documents", "labels")
    )
    model = fit_severity_to_flags(docs, flags.filter("doc_id % 4 != 0"))
    assert model.grades.tolist() == [0, 1, 2, 3]
    scored_df = score_toxicity(docs, model).join(
        flags.filter("doc_id % 4 = 0"), "doc_id"
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(F.expr("avg(int(grade > 0))")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def test_query_grades_every_document(spark, sample, sample_rows):
    rows = toxicity_grades(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in sample_rows
    )
    assert all(
        0 <= row.severity <= 3 and row.toxic == (row.toxic_chance > 0.5) for row in rows
    )
