"""Test that skew handling for hot keys and large groups preserves results and distributes work across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airledger.operators.crowding import apply_by_skew
from airledger.operators.joins import fits_broadcast, lookup, salted_join
from airledger.operators.quantiles import (
    group_medians,
    percentile_rank,
    order_statistics_from_counts,
    with_rank,
)
from airledger.runtime import MAX_BROADCAST_BYTES, create_small_df
from airledger.schemas import DOUBLE, LONG, STRING, build_schema
from tests.compare import assert_same_rows
from tests.made_up import collect_tuples
from tests.sessions import NO_COALESCE_CONF, LOW_LIMITS_CONF, create_session


def make_skewed_facts(session):
    """Build a fact table where half the rows are duplicates with key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return session.range(0, 4000, 1, 8).select(key.alias("key"))


def names(session):
    return create_small_df(
        session,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (2, "e")],
        build_schema(key=LONG, name=STRING),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(tight_spark, how):
    facts_df = make_skewed_facts(tight_spark)
    dimension_df = names(tight_spark)
    assert_same_rows(
        lookup(facts_df, dimension_df, ["key"], how),
        facts_df.join(dimension_df, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys_across_tasks(spark):
    session = create_session(spark, LOW_LIMITS_CONF | NO_COALESCE_CONF)
    joined_df = salted_join(
        make_skewed_facts(session), names(session), ["key"]
    ).withColumn("task", F.spark_partition_id())
    tasks_per_key = dict(
        collect_tuples(joined_df.groupBy("key").agg(F.count_distinct("task")))
    )
    assert tasks_per_key[0] >= 4 and tasks_per_key[None] >= 4


def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    session = create_session(spark, LOW_LIMITS_CONF | NO_COALESCE_CONF)
    facts_df = session.range(0, 4000, 1, 1).select(
        F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    joined_df = salted_join(facts_df, names(session), ["key"])
    assert_same_rows(joined_df, facts_df.join(names(session), "key", "left"))
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert (
        max(collect_tuples(task_counts_df, "count")) <= (3000,)
        and task_counts_df.count() >= 4
    )


def test_fits_broadcast_accounts_for_string_size(spark):
    session = create_session(spark, {MAX_BROADCAST_BYTES: "1000"})
    assert fits_broadcast(names(session))
    assert not fits_broadcast(names(session).withColumn("name", F.repeat("name", 300)))


def test_medians_are_exact_for_skewed_and_regular_groups(spark):
    rng = random.Random(1)
    group_sizes = {None: 40, 1: 1, 2: 2, 3: 5, 4: 6, 5: 3001}
    rows = [
        (key, rng.choice([7.0, rng.uniform(-50, 50)]))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    session = create_session(spark, LOW_LIMITS_CONF | NO_COALESCE_CONF)

    def compute_medians(df, crowded):
        return group_medians(
            df, ["key"], "value", "median", F.max("value").alias("top"), crowded=crowded
        ).withColumn("crowded", F.lit(crowded))

    result_df = apply_by_skew(
        create_small_df(session, rows, build_schema(key=LONG, value=DOUBLE)),
        "key",
        compute_medians,
    )
    assert set(
        collect_tuples(result_df, "key", "group_size", "median", "top", "crowded")
    ) == {
        (key, len(values), statistics.median(values), max(values), len(values) > 5)
        for key, values in values_by_key.items()
    }


def test_apply_by_skew_splits_many_hot_keys_using_join(tight_spark):
    key = F.when(F.col("id") < 1200, F.floor(F.col("id") / 6)).when(
        F.col("id") >= 1210, F.col("id")
    )
    input_df = tight_spark.range(1250).select(key.alias("key"))
    counts_df = apply_by_skew(
        input_df,
        "key",
        lambda df, crowded: df.agg(F.lit(crowded), F.count("*")).toDF("crowded", "n"),
    )
    assert collect_tuples(counts_df) == [(False, 40), (True, 1210)]


@pytest.mark.parametrize("range_width", [None, 7])
def test_percentiles_from_counts_match_sorted_values(spark, range_width):
    rng = random.Random(2)
    counts = {
        value: rng.choice([1, 1, 50]) for value in rng.sample(range(-300, 300), 200)
    }
    sorted_values = sorted(
        value for value, count in counts.items() for _ in range(count)
    )
    percentiles = [1, 50, 95, 100]
    counts_df = create_small_df(
        spark,
        [("k", *pair) for pair in counts.items()],
        build_schema(key=STRING, value=LONG, count=LONG),
    )
    result_df = order_statistics_from_counts(
        counts_df,
        ["key"],
        "value",
        {f"p{p}": percentile_rank(p) for p in percentiles},
        range_width,
    )
    assert collect_tuples(result_df) == [
        (
            "k",
            len(sorted_values),
            *[
                sorted_values[-(-len(sorted_values) * p // 100) - 1]
                for p in percentiles
            ],
        )
    ]


def test_ranks_are_consecutive_across_partitions(spark):
    session = create_session(spark, NO_COALESCE_CONF)
    df = session.range(500).withColumn("key", F.when(F.col("id") >= 100, 1))
    assert collect_tuples(with_rank(df, [], F.desc("id")), "id", "rank") == [
        (i, 500 - i) for i in range(500)
    ]
    assert collect_tuples(with_rank(df, ["key"], "id"), "id", "rank", "group_size") == [
        (i, i + 1, 100) if i < 100 else (i, i - 99, 400) for i in range(500)
    ]
