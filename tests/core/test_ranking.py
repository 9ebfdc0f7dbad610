"""Tests that compare range-partitioned ranking with Spark's built-in window functions."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.ordering import sort_columns
from tallymill.operators.ranking import number_rows, rank, top_ranks
from tallymill.session import overridden
from tests.support import assert_rows, physical_plan, rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, score double, name string"
ORDER = ["score desc", "name"]
METHODS = {
    "rank": (lambda df, partition_by: rank(df, ORDER, partition_by, name="n"), F.rank),
    "dense": (
        lambda df, partition_by: rank(df, ORDER, partition_by, dense=True, name="n"),
        F.dense_rank,
    ),
    "position": (
        lambda df, partition_by: number_rows(df, ORDER, partition_by, name="n"),
        F.row_number,
    ),
}


def _rank_with_window(df, window_fn, partition_by):
    window = Window.partitionBy(*partition_by).orderBy(*sort_columns(ORDER))
    return df.withColumn("n", window_fn().over(window))


def _make_skewed_rows(seed, count=600):
    """Generate rows skewed toward one team and one sort value, so both span several partitions."""
    rng = random.Random(seed)
    teams = ["big"] * 8 + [None, None, "a", "z"]
    scores = [5.0] * 14 + [None, None, None, float("nan"), 0.0, -0.0, 1.0, 9.0]
    names = ["x"] * 10 + [None, "é"]
    return [
        (rng.choice(teams), rng.choice(scores), rng.choice(names)) for _ in range(count)
    ]


@pytest.mark.parametrize("within", [[], ["team"]], ids=["global", "grouped"])
@pytest.mark.parametrize("method", METHODS)
def test_matches_window_when_groups_and_ties_span_partitions(frame, method, within):
    rank_fn, window_fn = METHODS[method]
    df = frame(SCHEMA, *_make_skewed_rows(seed=1))
    assert_rows(rank_fn(df, within), rows(_rank_with_window(df, window_fn, within)))


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "b"]),
            st.sampled_from([None, 1.0, 2.0, 3.0]),
            st.sampled_from([None, "x"]),
        ),
        min_size=12,
        max_size=60,
    ),
    st.sampled_from(list(METHODS)),
)
def test_matches_window_on_arbitrary_small_input(frame, records, method):
    rank_fn, window_fn = METHODS[method]
    df = frame(SCHEMA, *records)
    assert_rows(rank_fn(df, ["team"]), rows(_rank_with_window(df, window_fn, ["team"])))


@pytest.mark.parametrize("method", METHODS)
def test_empty_input(frame, method):
    ranked_df = METHODS[method][0](frame(SCHEMA), [])
    assert ranked_df.dtypes[-1] == ("n", "bigint")
    assert rows(ranked_df) == []


def test_large_tie_is_distributed_across_partitions(spark):
    tied_df = spark.range(0, 80_000, numPartitions=16).select(F.lit(1).alias("score"))
    ranked_df = rank(tied_df, "score desc")
    assert rows(ranked_df.groupBy("rank").count()) == [(1, 80_000)]
    partition_ids_df = ranked_df.select("rank", F.spark_partition_id().alias("task"))
    assert (
        max(values(partition_ids_df.groupBy("rank", "task").count(), "count")) <= 20_000
    )


@pytest.mark.parametrize("tasks", [1, 6, 37])
def test_repartitions_once_and_evenly_for_any_partition_count(
    spark, written_plans, tasks
):
    df = spark.range(30_000).selectExpr(
        "id % 3 AS team", "id AS score", "string(id) AS note"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        ranked_df = rank(df, "score desc", "team").withColumn(
            "task", F.spark_partition_id()
        )
        actual = rows(ranked_df, "score", "rank", "task")
        plan = "".join([*written_plans, physical_plan(ranked_df)])
    assert all(row_rank == 10_000 - score // 3 for score, row_rank, _ in actual)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        <= 1.5 * 30_000 / tasks
    )
    assert plan.count("REPARTITION") == 1


def test_plan_limits_copies_of_range_bounds_with_many_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "repeat(string(id % 7), 100) AS team", "id AS score"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "10000"}):
        plan = physical_plan(rank(df, "score desc", "team", dense=True))
    assert len(plan) < 10 * 10_000 * 100


def test_top_ranks_includes_all_ties(frame):
    df = frame(SCHEMA, *_make_skewed_rows(seed=2))
    expected_df = _rank_with_window(df, F.dense_rank, ["team"]).filter("n <= 5")
    assert_rows(top_ranks(df, ORDER, "team", 5, name="n"), rows(expected_df))
