"""Predictions for tickets created from February 2014 onwards, using models trained on earlier tickets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import predictions
from ticketloom.queries.demo import AS_OF
from ticketloom.sources.tracker import Tracker

SCORING_START_DATE = date(2014, 2, 1)


def predict_spent_hours(spark: SparkSession, source: str) -> DataFrame:
    """Predict the final spent hours of recent tickets from their estimates."""
    return predictions.spent_hours_forecast(Tracker(spark, source), SCORING_START_DATE)


def predict_resolved_in_two_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Predict each recent ticket's probability of resolution within two weeks from features known at creation."""
    return predictions.resolution_forecast(
        Tracker(spark, source), AS_OF, SCORING_START_DATE
    )
