"""Skew-aware joins on a single key.

As with `DataFrame.join(other, key)`, the join key appears once as the first column, null keys never
match and duplicate keys fan out. For null-safe or composite keys, join on a struct. If the key is a
string on only one side, both sides are compared as strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import default
from tallymill.functions.text import build_label
from tallymill.operators.conform import column_type
from tallymill.operators.filters import Condition
from tallymill.operators.skew import salted_join
from tallymill.plans.sizing import fits_broadcast


def join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    unique_right: bool = False,
) -> DataFrame:
    """Perform a skew-aware inner or left join on one column.

    Spark broadcasts a side that passes the size check, which avoids skew. Otherwise the join key is
    sampled eagerly and hot keys are salted, so filter before joining. `unique_right` declares that
    keys are unique on the right, which skips sampling that side and also allows `left_semi` and
    `left_anti` joins.
    """
    if how not in ("inner", "left") + (
        ("left_semi", "left_anti") if unique_right else ()
    ):
        raise ValueError(f"cannot balance a {how!r} join")
    left, right = _with_comparable_keys(left, right, key)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, key, how)
    return salted_join(left, right, key, how, unique_right)


def _with_comparable_keys(
    left: DataFrame, right: DataFrame, key: str
) -> list[DataFrame]:
    """Cast both join keys to string if only one is a string.

    Spark's implicit cast would otherwise match `007` with 7.
    """
    key_types = {column_type(left, key), column_type(right, key)} - {None}
    if len(key_types) == 2 and "string" in key_types:
        return [df.withColumn(key, F.col(key).cast("string")) for df in (left, right)]
    return [left, right]


def _distinct_keys(
    df: DataFrame, key: str, where: Condition | None = None
) -> DataFrame:
    return (df if where is None else df.filter(where)).select(key).distinct()


def semi_join(
    left: DataFrame, right: DataFrame, key: str, where: Condition | None = None
) -> DataFrame:
    """Return left rows with a matching key in `right`, optionally filtering `right` by `where`."""
    return join(
        left, _distinct_keys(right, key, where), key, "left_semi", unique_right=True
    )


def anti_join(
    left: DataFrame, right: DataFrame, key: str, where: Condition | None = None
) -> DataFrame:
    """Return the left rows that `semi_join` excludes, including those with a null key."""
    return join(
        left, _distinct_keys(right, key, where), key, "left_anti", unique_right=True
    )


def flag_members(
    df: DataFrame, members_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a flag that is true if the key exists in `members_df` and null otherwise."""
    flags_df = _distinct_keys(members_df, key).withColumn(name, F.lit(True))
    return join(df, flags_df, key, "left", unique_right=True)


def prepare_dimension(
    dimension: DataFrame,
    defaults: Mapping[str, str],
    labels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Fill a dimension's missing string attributes, then build labels from the given columns.

    Doing this before the join evaluates them once per dimension row instead of once per fact row.
    """
    fill_exprs = {
        name: default(F.col(name).cast("string"), value)
        for name, value in defaults.items()
    }
    label_exprs = {
        name: build_label(*source_cols) for name, source_cols in labels.items()
    }
    return dimension.withColumns(fill_exprs).withColumns(label_exprs)
