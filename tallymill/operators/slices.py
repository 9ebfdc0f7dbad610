"""Assign rows to ordered, similarly sized range slices with a column expression, without a shuffle.

Range bounds are sampled and embedded in the plan, so every read assigns rows to the same slices.
The sample affects only how balanced the slices are, never their order.
"""

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallymill.operators.ordering import SortKey

SAMPLES_PER_TASK, MAX_SAMPLES = 200, 1_000_000

# `_slice` increases in sort order, and rows with equal keys share a slice. `_task` also increases,
# but a skewed key that is too large for one task gets its own slice and several tasks. `_lower` and
# `_upper` are the keys of the row's range bounds, null where the range is unbounded.
ADDED_COLUMNS = ("_slice", "_task", "_lower", "_upper")

_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _compute_range_bounds(
    materialized_df: DataFrame, keys: list[SortKey], num_tasks: int
) -> list[str]:
    """Return up to `num_tasks - 1` evenly spaced bounds as JSON, each with its repeat count."""
    sample_size = min(SAMPLES_PER_TASK * num_tasks, MAX_SAMPLES)
    sample_df = materialized_df.sample(
        min(sample_size / max(materialized_df.count(), 1), 1.0), seed=0
    )
    sorted_df = sample_df.orderBy(*(key.column for key in keys)).limit(2 * sample_size)
    json_keys = [
        row[0]
        for row in sorted_df.select(
            F.to_json(key_struct(keys), _FULL_PRECISION_TIMESTAMP_OPTIONS)
        ).collect()
    ]
    bounds = [
        json_keys[len(json_keys) * task // num_tasks]
        for task in range(1, num_tasks)
        if json_keys
    ]
    bound_counts = Counter(bounds)
    return [f'{{"key": {bound}, "repeats": {bound_counts[bound]}}}' for bound in bounds]


def key_struct(keys: list[SortKey]) -> Column:
    """Return a struct of the sort key columns."""
    return F.struct(*(key.name for key in keys))


def matches_bound(bound: Column, column_names: Iterable[str]) -> Column:
    """Return whether a row equals a non-null bound on the given columns (null-safe)."""
    return reduce(
        and_,
        (F.col(name).eqNullSafe(bound[name]) for name in column_names),
        bound.isNotNull(),
    )


def _is_after_bound(bound: Column, keys: list[SortKey]) -> Column:
    """Return whether a row sorts lexicographically after `bound`, treating null as smallest."""
    is_after = F.when(bound.isNull(), False)
    for key in keys:
        left, right = (bound[key.name], F.col(key.name))[:: -1 if key.descending else 1]
        is_after = is_after.when(
            ~left.eqNullSafe(right), F.coalesce(left < right, left.isNull())
        )
    return is_after.otherwise(False)


def with_slices(
    materialized_df: DataFrame, keys: list[SortKey], num_tasks: int, salt: Column
) -> DataFrame:
    """Add `ADDED_COLUMNS` by binary search of the bounds. `salt` spreads skewed keys over tasks."""
    bounds = _compute_range_bounds(materialized_df, keys, num_tasks)
    key_type = materialized_df.select(*(key.name for key in keys)).schema
    bounds_type = ArrayType(StructType().add("key", key_type).add("repeats", "integer"))

    # Unlike a subscript, `element_at` is not inlined, along with the bounds array, at every use.
    def get_bound(candidates: list[str], index: Column) -> Column:
        bounds_array = F.from_json(
            F.lit(f"[{','.join(['null', *candidates])}]"),
            bounds_type,
            _FULL_PRECISION_TIMESTAMP_OPTIONS,
        )
        return F.try_element_at(bounds_array, index + 2)

    bound_index = F.col("_passed")
    bound = F.col("_bound")
    search_df = materialized_df.withColumn("_passed", F.lit(0))
    next_index = bound_index * 2 + _is_after_bound(bound.key, keys).cast("int")
    for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
        search_df = search_df.withColumn(
            "_bound", get_bound(bounds[step - 1 :: 2 * step], bound_index)
        )
        search_df = search_df.withColumn("_passed", next_index)
    # The optimizer traces join keys back through projections, and each search step would multiply
    # the size of the expression it builds. A generator column acts as an optimization barrier.
    search_df = search_df.withColumn("_passed", F.explode(F.array(bound_index)))

    bound_columns = {
        "_bound": get_bound(bounds, bound_index),
        "_lower": get_bound(bounds, bound_index - 1).key,
    }
    is_on_bound = matches_bound(bound.key, (key.name for key in keys))
    slice_columns = {
        "_slice": bound_index * 2 + is_on_bound.cast("int"),
        "_task": bound_index + F.when(is_on_bound, salt % bound.repeats).otherwise(0),
        "_upper": bound.key,
    }
    return (
        search_df.withColumns(bound_columns)
        .withColumns(slice_columns)
        .drop("_passed", "_bound")
    )
