"""Test data skipping for lookups in large stored tables and estimates on a small subset of tickets."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import at, ticket
from tests.scans import get_scan_row_counts, get_shuffle_row_counts
from ticketloom import Tracker
from ticketloom.operators.lookup import hint_hash_join
from ticketloom.operators.sieve import BitmapFilter
from ticketloom.plans.estimates import estimated_hours
from ticketloom.plans.progress import burndown
from ticketloom.queries.demo import AS_OF, RELEASE

DAY_BEFORE_CUTOVER = date(2013, 12, 31)


def replicate_tickets(tickets, num_copies: int):
    """Return ``num_copies`` copies of each ticket, with sparse IDs that do not increase with time."""
    replicated_df = tickets.repartition(8).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    )
    return replicated_df.withColumn("id", F.expr("copy * 1000000000000 + id * 7")).drop(
        "copy"
    )


@pytest.mark.parametrize("words", [1, 64, 2**21])
def test_bitmap_filter_has_no_false_negatives_at_any_size(spark, words):
    rng = random.Random(words)
    ids = [
        -(2**63),
        -1,
        0,
        63,
        64,
        2**63 - 1,
        *range(5_000, 9_000),
        *(rng.getrandbits(50) for _ in range(500)),
    ]
    target_ids = spark.createDataFrame([(id,) for id in ids], "id long")
    assert_tables_equal(
        BitmapFilter(target_ids.union(target_ids), words).sift(target_ids, "id"),
        target_ids,
    )
    assert BitmapFilter(target_ids.limit(0), words).sift(target_ids, "id").isEmpty()


@pytest.mark.parametrize(("step", "words"), [(1, 2**21), (64, 2**12), (1, 64)])
def test_bitmap_filter_has_few_false_positives_even_when_undersized(spark, step, words):
    target_ids, other_ids = (
        spark.range(start, start + 50_000).selectExpr(f"id * {step} as id")
        for start in (0, 50_000)
    )
    assert BitmapFilter(target_ids, words).sift(other_ids, "id").count() < 50_000 / 4


def test_post_cutover_tickets_are_filtered_before_shuffle(spark, no_broadcasts):
    ids = spark.range(50_000)
    # Some imported tickets with high IDs also predate the cutover, so an ID range filter is not enough.
    created_expr = (
        f"if(id < 500 or id % 97 = 0, {at('2013-12-30')}, {at('2014-02-01')})"
    )
    change_time = at("2014-02-02")
    tracker = Tracker(
        spark,
        ticket=ids.selectExpr("id", f"{created_expr} as time"),
        ticket_change=ids.selectExpr(
            "id as ticket",
            f"{change_time} as time",
            "'remaininghours' as field",
            "'5' as oldvalue",
            "'3' as newvalue",
        ),
        ticket_time=ids.selectExpr(
            "id as ticket",
            f"{change_time} div 1000000 - 1 as time_started",
            "3600L seconds_worked",
        ),
        ticket_custom=ids.selectExpr(
            "id as ticket", "'remaininghours' as name", "'3' as value"
        ),
    )
    spans = estimated_hours(tracker, DAY_BEFORE_CUTOVER, AS_OF)
    pre_cutover_ids = [id for id in range(50_000) if id < 500 or id % 97 == 0]
    assert max(get_shuffle_row_counts(spans)) < 5 * len(pre_cutover_ids)
    assert_rows_equal(
        spans.select("id", "remaininghours"), [(id, 6.0) for id in pre_cutover_ids]
    )


def test_burndown_computes_release_tickets_once(spark, sample, no_broadcasts):
    # Two scans find the release's tickets, three replay their changes, and five estimate pre-cutover hours.
    assert (
        len(get_scan_row_counts(burndown(Tracker(spark, sample), AS_OF, RELEASE))) == 10
    )


def test_hash_join_hint_avoids_sort(spark, no_broadcasts):
    daily_df = spark.range(3_000).selectExpr("id % 300 as id", "id div 300 as day")
    tickets = spark.range(200).selectExpr("id", "string(id % 7) as status")
    joined = daily_df.join(hint_hash_join(tickets), "id", "left")
    assert "Sort" not in joined._jdf.queryExecution().executedPlan().toString()
    assert_tables_equal(
        joined,
        daily_df.withColumn("status", F.expr("if(id < 200, string(id % 7), null)")),
    )
