"""Test skew-safe operators against brute-force results and check partition balance on hot keys."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from tests.rows import arrow_table
from ticketloom.operators import timeline
from ticketloom.operators.lookup import fits_broadcast, join_skewed, lookup, prefilter
from ticketloom.operators.ranges import MAX_RANGES, IdRanges
from ticketloom.operators.ranking import exact_percentiles, with_position
from ticketloom.operators.spans import (
    daily_totals,
    explode_days,
    explode_days_clustered,
)
from ticketloom.plans.changes import join_changes

examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
event_lists = st.dictionaries(
    st.tuples(st.integers(1, 2), st.integers(-40, 40)),
    st.none() | st.integers(-9, 9),
    min_size=20,
    max_size=90,
).map(
    lambda events: sorted((key, time, value) for (key, time), value in events.items())
)

EVENT_SCHEMA = "key bigint, time bigint, value bigint"


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def first_non_null(values):
    return next((value for value in values if value is not None), None)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_share(df):
    sizes = Counter(
        df.withColumn("partition", F.spark_partition_id())
        .toArrow()["partition"]
        .to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@examples
@given(events=event_lists, width=st.sampled_from([1, 7, 1000]))
def test_lag_and_lead_are_independent_of_slice_width(spark, events, width):
    df = timeline.with_previous(
        create_df(spark, EVENT_SCHEMA, events), ["key"], "value", "previous", width
    )
    df = timeline.with_next(df, ["key"], "value", "next", width)
    padded = [(None, None, None), *events, (None, None, None)]
    expected = [
        (
            *event,
            prev_event[2] if prev_event[0] == event[0] else None,
            next_event[2] if next_event[0] == event[0] else None,
        )
        for prev_event, event, next_event in zip(padded, events, padded[2:])
    ]
    assert_rows_equal(df, expected)


@examples
@given(events=event_lists, width=st.sampled_from([1, 7, 1000]))
def test_running_aggregates_are_independent_of_slice_width(spark, events, width):
    aggregations = {
        "sums": {"total": "value"},
        "latest": {"before": "value"},
        "upcoming": {"after": "value"},
    }
    expected = []
    for key, time, value in events:
        earlier = [v for k, t, v in events if k == key and t < time]
        later = [v for k, t, v in events if k == key and t > time]
        expected.append(
            (
                key,
                time,
                value,
                sum(filter(None, earlier)),
                first_non_null(earlier[::-1]),
                first_non_null(later),
            )
        )
    assert_rows_equal(
        timeline.with_running(
            create_df(spark, EVENT_SCHEMA, events), ["key"], width=width, **aggregations
        ),
        expected,
    )


def test_asof_join_treats_event_at_probe_time_as_upcoming(spark):
    events = create_df(spark, EVENT_SCHEMA, [(1, 10, 100), (1, 20, 200), (2, 5, 50)])
    probes = create_df(
        spark, "key bigint, time bigint", [(1, 10), (1, 11), (1, 21), (3, 10)]
    )
    actual = timeline.asof_join(
        probes, events, ["key"], latest={"before": "value"}, upcoming={"after": "value"}
    )
    assert_rows_equal(
        actual,
        [
            (1, 10, None, 100),
            (1, 11, 100, 200),
            (1, 21, 200, None),
            (3, 10, None, None),
        ],
    )


def test_sum_within_handles_overlapping_empty_and_reversed_intervals(spark):
    rng = random.Random(0)
    step = 10**9
    events = [
        (rng.randint(1, 2), time * step, rng.randint(-5, 9)) for time in range(40)
    ]
    intervals = list(
        {
            (rng.randint(1, 3), rng.randrange(42) * step, rng.randrange(42) * step)
            for _ in range(200)
        }
    )
    actual = timeline.sum_within(
        create_df(spark, "key bigint, start bigint, stop bigint", intervals),
        create_df(spark, EVENT_SCHEMA, events),
        *(["key"], F.col("start"), F.col("stop"), ["value"]),
    )
    assert_rows_equal(
        actual,
        [
            (k, a, b, sum(v for key, t, v in events if key == k and a <= t < b))
            for k, a, b in intervals
        ],
    )


def test_timeline_distributes_hot_key_across_partitions(spark, fixed_partitions):
    events = spark.range(60_000).selectExpr(
        "id div 50000 as key", "id * 10000000 as time", "id as value"
    )
    assert (
        largest_partition_share(
            timeline.with_previous(events, ["key"], "value", "previous")
        )
        < 0.25
    )
    assert (
        largest_partition_share(
            timeline.with_running(events, ["key"], sums={"total": "value"})
        )
        < 0.25
    )


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(8, 3600), (8_000, 90), (1_000_000, 30)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert timeline.slice_width(session) == seconds * 1_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_is_balanced(
    spark, no_broadcasts, fixed_partitions, how
):
    skewed_df = spark.range(90_000).selectExpr(
        "case id % 3 when 0 then 7 when 1 then null else id % 1000 end as key", "id"
    )
    lookup_df = (
        spark.range(500)
        .union(spark.range(7, 8))
        .selectExpr("id as key", "id * 2 as value")
    )
    assert not fits_broadcast(lookup_df)
    joined = lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_tables_equal(joined, skewed_df.join(lookup_df, "key", how))
    assert largest_partition_share(joined) < 0.3


def test_join_skewed_handles_hot_keys_on_either_side(
    spark, no_broadcasts, fixed_partitions
):
    left = spark.range(60_000).selectExpr("if(id < 100, id, -1) as key", "id as a")
    right = spark.range(-1, 60_000).selectExpr("if(id < 50, id, 7) as key", "id as b")
    joined = join_skewed(left, right, ["key"])
    assert_tables_equal(joined, left.join(right, "key"))
    assert largest_partition_share(joined) < 0.3


def test_join_changes_deduplicates_to_avoid_skew(spark, no_broadcasts):
    changes = spark.range(50_000).selectExpr("least(id, 3) as ticket", "7L as time")
    tickets = spark.range(2, 9).selectExpr("id as ticket")
    assert_rows_equal(
        join_changes(changes, tickets, "ticket", "left_semi"), [(2, 7), (3, 7)]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_filters_return_same_rows_with_and_without_broadcast(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    changes = session.range(5).selectExpr("least(id, 3) as ticket", "7L as time")
    tickets = session.range(2, 9).toDF("ticket")
    assert_rows_equal(
        join_changes(changes, tickets, "ticket", "left_semi"), [(2, 7), (3, 7)]
    )
    for salt_columns in ((), ["time"]):
        assert_rows_equal(
            prefilter(changes, tickets, salt_columns), [(2, 7), (3, 7), (3, 7)]
        )


def test_id_ranges_cover_all_ids_and_exclude_largest_gaps(spark):
    assert IdRanges.around(
        spark.range(900_000, 900_500).union(spark.range(7, 8))
    ).pairs == ((7, 7), (900_000, 900_499))
    sparse_ids = spark.range(-62, 63).selectExpr(
        "bigint(sign(id)) * shiftleft(1L, abs(id)) as id"
    )
    ranges = IdRanges.around(sparse_ids)
    assert (
        len(ranges.pairs) == MAX_RANGES
        and sparse_ids.filter(~ranges.hold("id")).isEmpty()
    )
    assert not IdRanges.around(spark.range(0))


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_daily_totals_match_explode_and_aggregate(spark):
    spans = spark.range(300).selectExpr(
        "nullif(id % 3, 0) as key",
        "int(id % 17 - 9) as first_day",
        "int(id % 17 - 9 + id % 23) as last_day",
        "id",
    )
    daily_df = explode_days(spans)
    expected = daily_df.groupBy("day", "key").agg(
        F.sum("id").alias("total"), F.min("id").alias("lowest")
    )
    assert_tables_equal(
        daily_totals(spans, ["key"], {"total": F.col("id")}, {"lowest": F.col("id")}),
        expected,
    )
    assert_tables_equal(
        explode_days_clustered(
            spans, "day", spans.selectExpr("first_day as start_day"), last_day=30
        ),
        daily_df,
    )


@pytest.mark.parametrize("days", [1, 10, 60])
def test_clustered_partitions_are_balanced_and_span_few_days(spark, days):
    spans = spark.range(60_000).selectExpr(
        "id", f"int(id % {days}) as first_day", f"{days - 1} as last_day"
    )
    daily_df = explode_days_clustered(
        spans, "day", spans.selectExpr("first_day as start_day"), last_day=days - 1
    )
    partition_stats = (
        daily_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_distinct("day"))
        .collect()
    )
    _, sizes, file_counts = zip(*partition_stats)
    assert len(partition_stats) == spark.sparkContext.defaultParallelism
    assert max(sizes) < 1.25 * sum(sizes) / len(partition_stats)
    assert sum(file_counts) <= days + 7 * (len(partition_stats) - 1)


def test_clustered_partition_size_is_capped_for_large_tables(spark):
    num_tickets = 40_000 * spark.sparkContext.defaultParallelism
    spans = spark.range(num_tickets).selectExpr(
        "id", "0 as first_day", "99 as last_day"
    )
    daily_df = explode_days_clustered(
        spans, "day", spans.selectExpr("first_day as start_day"), last_day=99
    )
    sizes = [
        size for _, size in daily_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 100 * num_tickets and max(sizes) < 1_600_000


def test_adjacent_ids_share_a_partition_in_large_tables(spark):
    num_tickets = 64_000 * spark.sparkContext.defaultParallelism
    spans = spark.range(num_tickets).selectExpr(
        "id", "0 as first_day", "27 as last_day"
    )
    daily_df = explode_days_clustered(
        spans, "day", spans.selectExpr("first_day as start_day"), last_day=27
    )
    id_blocks = (
        daily_df.filter("unix_date(day) = 0")
        .select(F.spark_partition_id(), F.shiftright("id", 6))
        .distinct()
    )
    assert id_blocks.count() == num_tickets // 64


def test_presorted_spans_keep_row_order_without_sort_after_explode(spark):
    spans = spark.range(400).selectExpr(
        "id", "int(id % 17) as first_day", "29 as last_day"
    )
    start_days = spans.selectExpr("first_day as start_day")
    daily_df = explode_days_clustered(
        spans,
        "day",
        start_days,
        29,
        lambda df, period: df.sortWithinPartitions(period, -df.id),
    )
    assert (
        "Sort"
        not in daily_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Generate")[0]
    )
    assert_tables_equal(daily_df, explode_days(spans))
    ids_by_file = {}
    for partition_id, day, id in daily_df.select(
        F.spark_partition_id(), "day", "id"
    ).collect():
        ids_by_file.setdefault((partition_id, day), []).append(id)
    assert all(ids == sorted(ids, reverse=True) for ids in ids_by_file.values())


def test_with_position_assigns_global_row_numbers(spark, fixed_partitions):
    df = spark.range(5000).selectExpr("id", "nullif(id % 3, 0) as kind")
    sorted_ids = sorted(range(5000), key=lambda id: (id % 3 or 3, id))
    expected = [
        (id, id % 3 or None, position)
        for position, id in enumerate(sorted_ids, start=1)
    ]
    assert_rows_equal(
        with_position(df, [F.asc_nulls_last("kind"), F.asc("id")], "position"), expected
    )


@pytest.mark.parametrize("bits", [6, 20, 36, 62])
def test_exact_percentiles(spark, bits):
    rng = random.Random(bits)
    groups = {
        1: [5],
        2: [3] * 40,
        3: list(range(10)),
        4: [rng.randint(-(2**bits), 2**bits) for _ in range(333)],
    }
    df = create_df(
        spark,
        "key bigint, value bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    percents = {"lowest": 0, "median": 50, "high": 90, "highest": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1]
                for percent in percents.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, "key", "value", percents), expected)
