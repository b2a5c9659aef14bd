"""Tests that skew-resistant operators match their plain Spark equivalents and distribute hot keys."""

import statistics
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spanledger.operators.bounds import covering_ranges
from spanledger.operators.cumulative import (
    median,
    percentile,
    rank_values,
    running_total,
)
from spanledger.operators.joins import (
    Salt,
    join_as_of,
    join_lookup,
    join_many_to_many,
    filter_by_keys,
)
from spanledger.operators.sessions import sessionize
from spanledger.operators.sizing import (
    is_broadcastable,
    materialize_if_large,
    repartition_for_parallelism,
)
from tests.rows import utc_time, values
from tests.sessions import create_large_scale_session

MINUTE = timedelta(minutes=1)


def make_skewed_df(session, num_rows=3000):
    """Build a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return session.range(num_rows).select(key.alias("key"), row_id.alias("fact"))


def make_lookup_df(session, num_keys=400):
    return session.range(2 * num_keys).select(
        (F.col("id") % num_keys).alias("key"), F.col("id").alias("entry")
    )


def largest_partition_share(df):
    partition_sizes = Counter(values(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "threshold", ["10m", "1k", "-1"], ids=["small lookup", "few facts", "both large"]
)
def test_join_lookup_matches_plain_join_for_every_strategy(spark, threshold, how):
    session = create_large_scale_session(spark, threshold)
    facts_df = make_skewed_df(session, 120)
    lookup_df = make_lookup_df(session)
    condition = F.col("entry") % 7 != F.col("fact") % 7
    expected_df = facts_df.join(
        lookup_df.toDF("other", "entry"),
        (F.col("key") == F.col("other")) & condition,
        how,
    ).drop("other")
    assert values(
        join_lookup(facts_df, lookup_df, ["key"], how, where=condition)
    ) == values(expected_df)


def test_salting_distributes_hot_and_null_keys(spark_at_scale):
    facts_df = make_skewed_df(spark_at_scale)
    lookup_df = make_lookup_df(spark_at_scale)
    is_hot_key = F.col("key") == 0
    assert (
        largest_partition_share(
            facts_df.join(lookup_df, "key", "left").filter(is_hot_key)
        )
        == 1
    )
    assert (
        largest_partition_share(
            join_lookup(facts_df, lookup_df, ["key"]).filter(is_hot_key)
        )
        < 0.6
    )
    bucket_sizes = Counter(
        values(Salt(facts_df, ["key"]).deal(facts_df), "key", "_salt")
    )
    assert max(bucket_sizes.values()) / bucket_sizes.total() < 0.08


def test_salting_distributes_exact_duplicates(spark_at_scale):
    duplicates_df = spark_at_scale.range(0, 800, 1, 8).select(
        (F.col("id") * 0).alias("key")
    )
    assert len(set(values(Salt(duplicates_df, ["key"]).deal(duplicates_df)))) > 3


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_filter_by_keys_preserves_duplicates_for_every_strategy(request, session):
    spark = request.getfixturevalue(session)
    df = spark.range(0, 900, 1, 1).select(
        F.greatest(F.col("id") - 300, F.lit(0)).alias("key")
    )
    keys_df = spark.range(0, 600, 2).toDF("key")
    assert values(filter_by_keys(df, keys_df)) == [(0,)] * 300 + values(keys_df)


@pytest.mark.parametrize(
    ("numbers", "ranges"),
    [
        ([None], []),
        ([7, None, 7], [(7, 7)]),
        ([-3, 900_000, 900_001, 900_002], [(-3, -3), (900_000, 900_002)]),
        ([-(2**63), 2**63 - 1], [(-(2**63), -(2**63)), (2**63 - 1, 2**63 - 1)]),
        (
            [n * n for n in range(40)],
            [(0, 64), *((n * n, n * n) for n in range(9, 40))],
        ),
    ],
)
def test_covering_ranges_exclude_widest_gaps(spark, numbers, ranges):
    assert (
        covering_ranges(
            spark.range(1).select(F.explode(F.lit(numbers).cast("array<bigint>")))
        )
        == ranges
    )


def test_uniform_keys_are_not_salted(spark_at_scale):
    df = make_lookup_df(spark_at_scale)
    assert Salt(df, ["key"]).deal(df) is df


def test_join_many_to_many_handles_skew_on_both_sides(spark_at_scale):
    left_df = make_skewed_df(spark_at_scale, 150)
    right_df = spark_at_scale.range(60).select(
        F.when(F.col("id") < 50, F.col("id") % 2).alias("key"), "id"
    )
    assert values(join_many_to_many(left_df, right_df, ["key"])) == values(
        left_df.join(right_df, "key")
    )


def test_small_subset_of_large_table_is_broadcastable_once_materialized(spark):
    subset_df = spark.range(5_000_000).filter("id < 3")
    assert not is_broadcastable(subset_df)
    assert is_broadcastable(materialize_if_large(subset_df))


def test_repartitions_single_row_group_but_not_parallel_scan(spark, output_dir):
    df = spark.range(100_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    df.coalesce(1).write.parquet(f"{output_dir}/one")
    df.write.parquet(f"{output_dir}/many")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("one", "many")
    )
    assert largest_partition_share(repartition_for_parallelism(single_file_df)) < 0.2
    assert repartition_for_parallelism(multi_file_df) is multi_file_df


def test_as_of_join_matches_latest_row_within_tolerance(spark_at_scale):
    rng, start = Random(0), utc_time("01")
    history = sorted(
        {(rng.choice("ab"), start + rng.randrange(300) * MINUTE) for _ in range(25)}
    )
    facts = [
        (key, start + minute * MINUTE) for key in "abc" for minute in range(-5, 330)
    ]

    def find_latest_match(key, event_time):
        candidates = (
            since
            for history_key, since in history
            if history_key == key and event_time - 20 * MINUTE <= since <= event_time
        )
        return max(candidates, default=None)

    facts_df = spark_at_scale.createDataFrame(facts, "key string, at timestamp")
    history_df = spark_at_scale.createDataFrame(history, "key string, since timestamp")
    joined_df = join_as_of(facts_df, history_df, ["key"], "at", "since", 20 * MINUTE)
    assert values(joined_df) == [(*fact, find_latest_match(*fact)) for fact in facts]


def test_running_total_matches_plain_window_without_single_partition_per_group(
    spark_at_scale,
):
    df = make_skewed_df(spark_at_scale)
    amount = F.col("fact") % 5 - 2
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        amount,
        F.sum(amount).over(window.orderBy("fact")),
        F.sum(amount).over(window),
    )
    actual_df = running_total(df, ["key"], "fact", amount)
    assert values(actual_df) == values(expected_df)
    assert largest_partition_share(running_total(df, [], "fact", amount)) < 1


def test_order_statistics_are_exact(spark_at_scale):
    rng = Random(0)
    groups = {
        size: sorted(float(rng.randrange(50)) for _ in range(size))
        for size in (1, 2, 5, 20, 21, 700)
    }
    rows = [(size, value) for size, group in groups.items() for value in [*group, None]]
    ranked_df = rank_values(
        spark_at_scale.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    expected = [
        (size, statistics.median(group), group[-(-95 * size // 100) - 1])
        for size, group in groups.items()
    ]
    assert (
        values(ranked_df.groupBy("key").agg(median("value"), percentile("value", 95)))
        == expected
    )


def test_gap_equal_to_timeout_continues_session(spark):
    times = ["10:00", "10:30", "10:30", "11:00", "11:30:00.000001", "13:00", "13:29"]
    events_df = spark.createDataFrame(
        [("a", utc_time(f"01 {time}")) for time in times], "key string, at timestamp"
    )
    session_bounds = values(
        sessionize(events_df, ["key"], "at", 30 * MINUTE),
        "session_start",
        "session_end",
    )
    assert session_bounds == [
        (utc_time(f"01 {times[first]}"), utc_time(f"01 {times[last]}"))
        for first, last in ((0, 3), (4, 4), (5, 6))
    ]
