"""Tests comparing approximate results with exact ones, and predictions with held-out labels."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql
from tests.rows import at, change, ticket
from ticketloom import Tracker
from ticketloom.plans.changes import active_tickets
from ticketloom.plans.predictions import resolution_forecast, spent_hours_forecast
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF
from ticketloom.queries.predictions import (
    SCORING_START_DATE,
    predict_resolved_in_two_weeks,
    predict_spent_hours,
)
from ticketloom.queries.workflow import (
    COMPLETED_INTERVALS_SQL,
    approx_status_percentiles,
)

RECENT_FILTER = "t.time >= epoch_us(timestamp '2014-02-01')"


@pytest.fixture(params=["messy", "larger_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_tickets_is_unaffected_by_duplicates_and_row_order(spark, larger_sample):
    tracker = Tracker(spark, larger_sample)
    changes_with_duplicates = tracker.changes.unionByName(
        tracker.changes.filter("time % 3 = 0")
    ).repartition(7)
    trackers = (tracker, tracker.with_tables(ticket_change=changes_with_duplicates))
    # Use a low precision to force the sketches into estimation mode.
    assert_tables_equal(
        *(active_tickets(t, precision=8).drop("log_rows") for t in trackers)
    )


def test_status_duration_percentiles_are_within_one_percent_rank_error(spark, folder):
    durations_sql = "list_sort(list((enddate - startdate) / 3600000))"
    exact = run_sql(
        folder,
        f"select status, priority, {durations_sql} from ({COMPLETED_INTERVALS_SQL}) group by all",
    )
    hours_by_group = {
        (status, priority): hours for status, priority, hours in collect_rows(exact)
    }
    for status, priority, count, max_hours, *percentiles in collect_rows(
        approx_status_percentiles(spark, folder)
    ):
        hours = hours_by_group.pop((status, priority))
        assert (count, max_hours, percentiles) == (
            len(hours),
            hours[-1],
            sorted(percentiles),
        )
        for percent, value in zip((50, 90, 99), percentiles, strict=True):
            min_rank = (percent - 1) * count // 100
            max_rank = math.ceil((percent + 1) * count / 100)
            assert hours[max(min_rank, 1) - 1] <= value <= hours[max_rank - 1]
    assert not hours_by_group


def test_all_recent_estimated_tickets_get_finite_predicted_hours(spark, folder):
    predictions = predict_spent_hours(spark, folder).toArrow()
    expected_sql = f"""select id, estimatedhours, if({sql.closed()} and totalhours > 0, totalhours, null) as actual_hours
                   from {sql.TICKETS_WITH_HOURS} t where estimatedhours > 0 and {RECENT_FILTER}"""
    assert_tables_equal(
        predictions.drop_columns("predicted_hours"), run_sql(folder, expected_sql)
    )
    assert all(
        0 < hours < math.inf for hours in predictions["predicted_hours"].to_pylist()
    )


def test_predicted_hours_have_lower_error_than_estimates(spark, larger_sample):
    errors = (
        F.expr(f"avg(abs(ln({name} / actual_hours)))")
        for name in ("predicted_hours", "estimatedhours")
    )
    model_error, baseline_error = (
        predict_spent_hours(spark, larger_sample).agg(*errors).first()
    )
    assert model_error <= 0.8 * baseline_error


def test_all_recent_tickets_get_a_probability(spark, folder):
    predictions = predict_resolved_in_two_weeks(spark, folder).toArrow()
    label_sql = """exists (from ticket_change c where c.ticket = t.id and field = 'resolution' and newvalue <> ''
                       and c.time < t.time + 14 * 86400000000)"""
    expected_sql = f"select id, if(t.time < {at('2014-02-15')}, {label_sql}, null) as actual from ticket t where {RECENT_FILTER}"
    assert_tables_equal(
        predictions.drop_columns("probability"), run_sql(folder, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_resolution_model_meets_minimum_auc(spark, larger_sample):
    rows = collect_rows(predict_resolved_in_two_weeks(spark, larger_sample))
    positives, negatives = (
        [score for _, actual, score in rows if actual is label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.68


def test_scored_ticket_labels_do_not_leak_into_models(spark, sample):
    tracker = Tracker(spark, sample)
    recent_ids = [
        row.id
        for row in tracker.tickets.filter(F.col("time") >= at("2014-02-01")).collect()
    ]
    is_recent = F.col("ticket").isin(recent_ids)
    masked = tracker.with_tables(
        ticket_custom=tracker.custom.filter(
            ~(is_recent & (F.col("name") == "totalhours"))
        ),
        ticket_change=tracker.changes.filter(
            ~(is_recent & (F.col("field") == "resolution"))
        ),
    )
    assert_tables_equal(
        *(
            spent_hours_forecast(t, SCORING_START_DATE).drop("actual_hours")
            for t in (tracker, masked)
        )
    )
    assert_tables_equal(
        *(
            resolution_forecast(t, AS_OF, SCORING_START_DATE).drop("actual")
            for t in (tracker, masked)
        )
    )


def test_models_handle_zero_or_one_training_example(tracker_of):
    tracker = tracker_of(
        ticket=[
            ticket(1, "2014-01-01", type="task", status="done"),
            ticket(2, "2014-02-20", type="unseen"),
        ],
        ticket_change=[change(1, "2014-01-02", "resolution", None, "fixed")],
        ticket_custom=[
            (1, "estimatedhours", "1"),
            (1, "totalhours", "3"),
            (2, "estimatedhours", "2"),
        ],
        closed_statuses=[("task", "done")],
    )
    for scoring_start, hours, probability in (
        (SCORING_START_DATE, 6.0, 1.0),
        (date(2014, 1, 1), 2.0, 0.5),
    ):
        assert_rows_equal(
            spent_hours_forecast(tracker, scoring_start).filter("id = 2"),
            [(2, 2.0, None, hours)],
        )
        assert_rows_equal(
            resolution_forecast(tracker, AS_OF, scoring_start).filter("id = 2"),
            [(2, None, probability)],
        )
    with pytest.warns(
        RuntimeWarning, match="4 category values have to share 2 weights"
    ):
        assert_rows_equal(
            spent_hours_forecast(tracker, SCORING_START_DATE, max_weights=2),
            [(2, 2.0, None, 6.0)],
        )


def test_rare_category_in_high_cardinality_feature_affects_prediction(tracker_of):
    def make_task(id, created, component):
        return ticket(id, created, type="task", status="done", component=component)

    common_ids = range(10_000)
    rare_id = 10_000
    scored_tickets = {20_000: "rare", 20_001: "unseen"}
    tracker = tracker_of(
        ticket=[
            *(make_task(id, "2014-01-01", f"part {id // 2}") for id in common_ids),
            make_task(rare_id, "2014-01-01", "rare"),
            *(
                make_task(id, "2014-02-20", component)
                for id, component in scored_tickets.items()
            ),
        ],
        ticket_change=[
            change(id, "2014-01-02", "resolution", None, "fixed")
            for id in [*common_ids[::2], rare_id]
        ],
        ticket_custom=[
            *(
                (id, "estimatedhours", "2")
                for id in [*common_ids, rare_id, *scored_tickets]
            ),
            *(
                (id, "totalhours", "200" if id == rare_id else "2")
                for id in [*common_ids, rare_id]
            ),
        ],
        closed_statuses=[("task", "done")],
    )
    for forecast in (
        spent_hours_forecast(tracker, SCORING_START_DATE),
        resolution_forecast(tracker, AS_OF, SCORING_START_DATE),
    ):
        rare_prediction, unseen_prediction = (
            row[-1] for row in forecast.orderBy("id").collect()
        )
        assert rare_prediction > 1.05 * unseen_prediction
