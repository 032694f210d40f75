"""Spark ML linear models that train on older tickets and score recent ones.

Training rows are aggregated into one weighted row per feature combination, so each training
iteration processes far fewer rows than there are tickets.
"""

import warnings
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY, day_start_micros, to_utc
from ticketloom.plans.changes import initial_values
from ticketloom.plans.closed import with_closed_flag
from ticketloom.plans.fields import with_hours
from ticketloom.session import materialize
from ticketloom.sources.tracker import Tracker

HOURS_FEATURES = ("type", "component", "priority", "severity")

# Milestones and versions are excluded because they are short-lived and would not generalize to new tickets.
RESOLUTION_FEATURES = ("type", "component", "priority", "severity", "status")

# Feature hashing maps each category value to a weight. This many buckets per value keeps collisions rare.
WEIGHTS_PER_VALUE = 32
_FEWEST_WEIGHTS = 2**14

# Every training iteration broadcasts all weights, at 8 bytes each.
MAX_WEIGHTS = 2**22

# Regularization strength: shrinks a category's weight as if it contained this many extra average tickets.
PRIOR_WEIGHT = 2.0

# Bound on log values that keeps exp() from overflowing or underflowing a double.
_MAX_LOG = 700.0


def _category_tokens(fields: Sequence[str]) -> Column:
    """Build an array with one token per field, such as ``type=defect``; a null value yields just the field name."""
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in fields)).alias(
        "categories"
    )


def _build_encoder(training: DataFrame, output_col: str, max_weights: int) -> HashingTF:
    cardinality = training.select(F.explode("categories")).distinct().count()
    if cardinality * WEIGHTS_PER_VALUE > max_weights:
        warnings.warn(
            f"{cardinality} category values have to share {max_weights} weights",
            RuntimeWarning,
            stacklevel=3,
        )
    num_features = min(
        max(cardinality * WEIGHTS_PER_VALUE, _FEWEST_WEIGHTS), max_weights
    )
    return HashingTF(
        inputCol="categories",
        outputCol=output_col,
        numFeatures=num_features,
        binary=True,
    )


def _total_weight(training: DataFrame) -> int:
    return training.agg(F.sum("weight")).first()[0] or 0


def spent_hours_forecast(
    tracker: Tracker, scored_from: date, max_weights: int = MAX_WEIGHTS
) -> DataFrame:
    """Predict the final spent hours of estimated tickets created on or after ``scored_from``.

    Fits a ridge regression to the log ratio of spent to estimated hours of closed tickets created
    earlier. With no training data, the prediction falls back to the estimate.

    Category values are hashed into at most ``max_weights`` buckets, which bounds the model size. If that
    leaves fewer than WEIGHTS_PER_VALUE per value, collisions increase and a RuntimeWarning is issued.
    """
    tickets = (
        with_hours(
            with_closed_flag(tracker.tickets, tracker),
            tracker,
            ["estimatedhours", "totalhours"],
        )
        .filter("estimatedhours > 0")
        .select(
            "id",
            "time",
            "estimatedhours",
            _category_tokens(HOURS_FEATURES),
            F.expr(f"least(ln(estimatedhours), {_MAX_LOG}d) as log_estimate"),
            F.expr("if(closed and totalhours > 0, totalhours, null) as actual_hours"),
        )
    )
    is_recent = F.col("time") >= day_start_micros(scored_from)
    training = materialize(
        tickets.filter(~is_recent & (F.log("actual_hours") < _MAX_LOG))
        .groupBy("categories", "log_estimate")
        .agg(
            F.count("*").alias("weight"),
            F.expr("avg(ln(actual_hours) - log_estimate) as label"),
        )
    )
    scored = tickets.filter(is_recent)
    if n_samples := _total_weight(training):
        stages = [
            _build_encoder(training, "indicators", max_weights),
            VectorAssembler(
                inputCols=["indicators", "log_estimate"], outputCol="features"
            ),
            LinearRegression(
                weightCol="weight",
                regParam=PRIOR_WEIGHT / n_samples,
                standardization=False,
                solver="l-bfgs",
                tol=1e-4,
            ),
        ]
        scored = Pipeline(stages=stages).fit(training).transform(scored)
    else:
        scored = scored.withColumn("prediction", F.lit(0.0))
    return scored.selectExpr(
        "id",
        "estimatedhours",
        "actual_hours",
        f"exp(greatest(-{_MAX_LOG}d, least(log_estimate + prediction, {_MAX_LOG}d))) as predicted_hours",
    )


def resolution_forecast(
    tracker: Tracker,
    as_of: datetime,
    scored_from: date,
    days: int = 14,
    max_weights: int = MAX_WEIGHTS,
) -> DataFrame:
    """Predict the probability that each ticket created on or after ``scored_from`` is resolved within ``days``.

    To avoid leakage, the logistic regression uses only field values at creation, and trains only on
    tickets whose horizon of ``days`` ended before ``scored_from``. ``actual`` is null for tickets whose
    horizon had not ended by the start of the ``as_of`` day. ``max_weights`` bounds the model size as in
    :func:`spent_hours_forecast`.
    """
    horizon = timedelta(days=days)
    resolutions = (
        tracker.changes.filter("field = 'resolution' and newvalue != ''")
        .groupBy(F.col("ticket").alias("id"))
        .agg(F.min("time").alias("resolved"))
    )
    tickets = (
        initial_values(tracker, RESOLUTION_FEATURES)
        .join(resolutions, "id", "left")
        .select(
            "id",
            "time",
            _category_tokens(RESOLUTION_FEATURES),
            F.expr(f"(resolved < time + {days * DAY}) is true as quick"),
        )
    )
    training = materialize(
        tickets.filter(F.col("time") < day_start_micros(scored_from - horizon))
        .groupBy("categories", F.expr("double(quick) as label"))
        .agg(F.count("*").alias("weight"))
    )
    scored = tickets.filter(F.col("time") >= day_start_micros(scored_from))
    probability = F.lit(0.5)
    if n_samples := _total_weight(training):
        regression = LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_WEIGHT / n_samples,
            standardization=False,
            family="binomial",
            tol=1e-4,
        )
        encoder = _build_encoder(training, "features", max_weights)
        scored = Pipeline(stages=[encoder, regression]).fit(training).transform(scored)
        probability = vector_to_array("probability")[1]
    horizon_elapsed = F.col("time") < day_start_micros(to_utc(as_of).date() - horizon)
    return scored.select(
        "id",
        F.when(horizon_elapsed, F.col("quick")).alias("actual"),
        probability.alias("probability"),
    )
