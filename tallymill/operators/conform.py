"""Cast columns to the types a job requires, regardless of their source type.

The same column may be a string in one export and typed in the next, so these helpers choose a
conversion based on the schema. String columns are parsed with the date and timestamp formats in
their metadata, if `with_datetime_formats` has set any.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.functions.columns import as_names
from tallymill.functions.dates import date_of, elapsed, midnight
from tallymill.functions.parsing import to_date, to_timestamp, to_truncated_integer


def column_type(df: DataFrame, name: str) -> str | None:
    """Return a column's SQL type, or None if it is missing. Case-insensitive, as in Spark."""
    return next(
        (dtype for column, dtype in df.dtypes if column.lower() == name.lower()), None
    )


def with_datetime_formats(
    df: DataFrame,
    date_formats: Sequence[str] = (),
    timestamp_formats: Sequence[str] = (),
) -> DataFrame:
    """Store date and timestamp parsing formats in every column's metadata.

    These override the default format. Each value is trimmed and parsed with the first format that
    matches the entire string and yields a valid result.
    """
    if not date_formats and not timestamp_formats:
        return df
    format_metadata = {
        "date_layouts": as_names(date_formats),
        "time_layouts": as_names(timestamp_formats),
    }
    fields = [
        StructField(f.name, f.dataType, f.nullable, f.metadata | format_metadata)
        for f in df.schema
    ]
    return df.to(StructType(fields))


def column_metadata(df: DataFrame, name: str) -> dict:
    """Return a column's metadata, including any datetime formats."""
    return next((f.metadata for f in df.schema if f.name.lower() == name.lower()), {})


def _parse_with_formats(
    name: str, parse: Callable, formats: list[str] | None, default_format: str | None
) -> Column:
    text = F.col(name).cast("string")
    if not formats:
        return parse(text, default_format)
    return F.coalesce(*(parse(F.trim(text), fmt) for fmt in formats))


def as_date(df: DataFrame, name: str, pattern: str | None = None) -> Column:
    """Convert a column of `df` to dates; unparseable values become null."""
    match column_type(df, name):
        case "date" | "timestamp_ntz":
            return F.col(name).cast("date")
        case "timestamp":
            return date_of(name)
        case _:
            return _parse_with_formats(
                name, to_date, column_metadata(df, name).get("date_layouts"), pattern
            )


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a column of `df` to timestamps, treating values without a time zone as UTC."""
    match column_type(df, name):
        case "timestamp":
            return F.col(name)
        case "date":
            return midnight(name)
        case "timestamp_ntz":
            return F.concat(F.col(name).cast("string"), F.lit("Z")).try_cast(
                "timestamp"
            )
        case _:
            return _parse_with_formats(
                name, to_timestamp, column_metadata(df, name).get("time_layouts"), None
            )


def as_type(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast a column of `df` to a SQL type; invalid values become null and integer casts truncate."""
    if data_type == "date":
        return as_date(df, name)
    if data_type == "timestamp":
        return as_timestamp(df, name)
    if data_type in ("int", "bigint") and column_type(df, name) == "string":
        return to_truncated_integer(name, data_type)
    return F.col(name).try_cast(data_type)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, replacing the originals. This operation is idempotent."""
    return df.withColumns(
        {name: as_type(df, name, dtype) for name, dtype in types.items()}
    )


def add_column_if_missing(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a derived column unless one with that name already exists."""
    return df if column_type(df, name) else df.withColumn(name, expression)


def add_elapsed(
    df: DataFrame, name: str, start_col: str, end_col: str, unit: str
) -> DataFrame:
    """Add the `elapsed` time between two columns, which may be strings and are left unchanged."""
    parsed_df = df.withColumns(
        {"_start": as_timestamp(df, start_col), "_end": as_timestamp(df, end_col)}
    )
    return parsed_df.withColumn(name, elapsed("_start", "_end", unit)).drop(
        "_start", "_end"
    )
