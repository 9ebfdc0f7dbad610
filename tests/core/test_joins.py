"""Tests that salted and unsalted joins match native Spark joins and that salting reduces skew."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators import skew
from tallymill.operators.joins import (
    prepare_dimension,
    flag_members,
    join,
    semi_join,
    anti_join,
)
from tests.support import assert_rows, physical_plan, rows, values


@pytest.fixture
def whole_sample(monkeypatch):
    """Sample every row so hot key detection is reliable on small tables."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


def _make_keyed_df(frame, name, **key_counts):
    """Build a DataFrame with the given row count per key, interleaving keys across partitions."""
    keys = [
        None if key == "null" else key
        for key, n in key_counts.items()
        for _ in range(n)
    ]
    indexed_keys = sorted(enumerate(keys), key=lambda pair: pair[0] % 7)
    return frame(
        f"{name} int, key string", *((index % 3, key) for index, key in indexed_keys)
    )


KEY_COUNTS = {
    "hot left": ({"a": 40, "b": 2, "c": 1, "null": 2}, dict.fromkeys("abdefghijkl", 1)),
    "hot right": (
        dict.fromkeys("acdefghijkl", 1),
        {"a": 40, "b": 30, "c": 1, "null": 3},
    ),
    "hot on both": ({"a": 20, "b": 2, "x": 20}, {"a": 2, "b": 9, "c": 1}),
    "hot null": ({"null": 40, "a": 1}, {"null": 40, "a": 2}),
    "empty right": ({"a": 9}, {}),
}


@pytest.mark.usefixtures("as_if_large", "whole_sample")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("case", KEY_COUNTS)
def test_salted_join_matches_native_join(frame, case, how):
    left_df = _make_keyed_df(frame, "x", **KEY_COUNTS[case][0])
    right_df = _make_keyed_df(frame, "y", **KEY_COUNTS[case][1])
    joined_df = join(left_df, right_df, "key", how)
    assert joined_df.columns == ["key", "x", "y"]
    assert_rows(joined_df, rows(left_df.join(right_df, "key", how)))


@pytest.mark.usefixtures("as_if_large", "whole_sample")
@pytest.mark.parametrize("case", ["hot left", "hot on both", "hot null"])
def test_salted_semi_and_anti_joins_match_native_joins(frame, case):
    left_df = _make_keyed_df(frame, "x", **KEY_COUNTS[case][0])
    right_df = _make_keyed_df(frame, "y", **KEY_COUNTS[case][1])
    assert_rows(
        semi_join(left_df, right_df, "key"),
        rows(left_df.join(right_df, "key", "left_semi")),
    )
    assert_rows(
        anti_join(left_df, right_df, "key"),
        rows(left_df.join(right_df, "key", "left_anti")),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_distributes_duplicate_rows_across_partitions(spark, hot_side):
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 997).alias("key")
    fact_df = spark.range(0, 200_000, numPartitions=32).select(key)
    dimension_df = spark.range(997).toDF("key")
    join_inputs = (
        (fact_df, dimension_df) if hot_side == "left" else (dimension_df, fact_df)
    )
    partition_counts_df = (
        join(*join_inputs, "key").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == 200_000
    assert (
        max(partition_sizes) < 0.35 * 200_000
    ), "the hot key alone has three quarters of the rows"


@pytest.mark.usefixtures("whole_sample")
def test_find_hot_keys_returns_only_skewed_keys(frame):
    df = _make_keyed_df(frame, "x", a=40, null=20, **dict.fromkeys("bcde", 5))
    assert_rows(skew.find_hot_keys(df, "key"), [("a", 16), (None, 8)])


def test_small_table_is_broadcast_without_sampling(spark, frame):
    plan = physical_plan(join(spark.range(10**12), frame("id bigint", 1), "id", "left"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_unsupported_join_type_raises_even_for_small_inputs(frame):
    with pytest.raises(ValueError, match="full"):
        join(frame("key int", 1), frame("key int", 1), "key", "full")


@pytest.mark.usefixtures("either_ansi_mode")
def test_string_and_numeric_join_keys_are_compared_as_strings(frame):
    feed_df = frame("n int, id string", (1, "007"), (2, "n/a"), (3, "7"))
    master_df = frame("id int, name string", (7, "Ada"), (8, "Bo"))
    expected = [("007", 1, None), ("n/a", 2, None), ("7", 3, "Ada")]
    assert_rows(join(feed_df, master_df, "id", "left"), expected)
    assert_rows(anti_join(master_df, feed_df, "id"), [("8", "Bo")])
    assert_rows(
        flag_members(master_df, feed_df, "id", "fed"),
        [("7", "Ada", True), ("8", "Bo", None)],
    )


def test_semi_and_anti_joins_filter_right_side_by_condition(frame):
    shops_df = frame("shop string", "paid", "failed", "idle", None)
    payments_df = frame(
        "shop string, ok boolean", ("paid", True), ("failed", False), (None, True)
    )
    assert_rows(semi_join(shops_df, payments_df, "shop", "ok"), [("paid",)])
    assert_rows(
        anti_join(shops_df, payments_df, "shop", "ok"),
        [("failed",), ("idle",), (None,)],
    )


def test_flag_members_does_not_duplicate_rows(frame):
    flagged_df = flag_members(
        frame("id int", 1, 2, None), frame("id int", 1, 1, None), "id", "member"
    )
    assert_rows(flagged_df, [(1, True), (2, None), (None, None)])


def test_prepare_dimension_fills_nulls_before_building_labels(frame):
    shops_df = frame(
        "name string, town string", ("Deli", None), (None, "Ely"), ("Bar", "")
    )
    dimension_df = prepare_dimension(
        shops_df, {"town": "Unknown"}, {"label": ["name", "town"]}
    )
    assert values(dimension_df, "label") == ["Deli - Unknown", "Ely", "Bar - "]
