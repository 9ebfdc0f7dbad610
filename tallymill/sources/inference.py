"""Lossless type inference for string columns.

Spark's schema inference reads `007` as 7 and `2025-03-01T12:00` as a timestamp, unless another row
has a malformed value. Here a column is cast only if all its values match the target type's format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import to_date, to_timestamp
from tallymill.functions.text import matches

# In order of preference.
_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")
_INTEGER_PATTERN = "0|-?[1-9][0-9]*+"
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity"
)
_DOUBLE_PRECISION_DIGITS = 15


def _type_bitmask(*types: str) -> int:
    return sum(1 << _TYPES.index(name) for name in types)


def _compatible_types(text: Column) -> Column:
    integer_mask = (
        F.when(
            text.try_cast("int").isNotNull(), _type_bitmask("int", "bigint", "double")
        )
        .when(
            F.length(text) <= _DOUBLE_PRECISION_DIGITS,
            _type_bitmask("bigint", "double"),
        )
        .when(text.try_cast("bigint").isNotNull(), _type_bitmask("bigint"))
        .otherwise(0)
    )
    return (
        F.when(matches(text, _INTEGER_PATTERN), integer_mask)
        .when(matches(text, _FLOAT_PATTERN), _type_bitmask("double"))
        .when(text.isin("true", "false"), _type_bitmask("boolean"))
        .when(to_date(text).isNotNull(), _type_bitmask("date"))
        .when(to_timestamp(text).isNotNull(), _type_bitmask("timestamp"))
        .when(text != "", 0)
    )


def _cast_to_inferred_type(text: Column, type_mask: int | None) -> Column:
    data_type = next(
        (name for name in _TYPES if (type_mask or 0) & _type_bitmask(name)), "string"
    )
    return to_timestamp(text) if data_type == "timestamp" else text.try_cast(data_type)


def infer_types(df: DataFrame, string_columns: Sequence[str] = ()) -> DataFrame:
    """Cast all columns except `string_columns` to types inferred in at most one scan."""
    excluded = {name.lower() for name in string_columns}
    indices = [
        index for index, name in enumerate(df.columns) if name.lower() not in excluded
    ]
    if not indices:
        return df
    # Rename by position: headers may contain dots or other characters that break column references.
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    masks = renamed.agg(
        *(F.bit_and(_compatible_types(renamed[i])) for i in indices)
    ).first()
    casts = {
        f"c{i}": _cast_to_inferred_type(renamed[i], mask)
        for i, mask in zip(indices, masks, strict=True)
    }
    return renamed.withColumns(casts).toDF(*df.columns)
