"""Readers for tabular sources: CSV exports and their Parquet copies."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.filesystem import first_data_file
from tallymill.operators.conform import cast_columns, with_datetime_formats
from tallymill.sources.inference import infer_types

# Options shared by all CSV readers and writers. Quotes in a quoted field are escaped by doubling.
CSV_DIALECT = {"header": True, "escape": '"', "timeZone": "UTC"}
# Use a null sentinel absent from the data, so only unquoted empty fields are null and `""` is
# read as an empty string.
CSV_READ_OPTIONS = CSV_DIALECT | {"mode": "PERMISSIVE", "nullValue": "\uffff"}


@dataclass(frozen=True)
class SourceSpec:
    """A source with custom parsing options. Every job accepts one in place of a path.

    `date_layouts` and `time_layouts` are Spark datetime patterns, tried in order. `multiline`
    allows line breaks in quoted CSV fields, at the cost of reading each file in a single task.
    """

    rows: str | os.PathLike | DataFrame
    date_layouts: Sequence[str] = ()
    time_layouts: Sequence[str] = ()
    multiline: bool = False


# A CSV or Parquet path (file, directory or glob), an existing DataFrame, or a SourceSpec.
Source = str | os.PathLike | DataFrame | SourceSpec
Schema = StructType | str


def as_source_spec(source: Source) -> SourceSpec:
    """Wrap a source in a `SourceSpec` with default options, unless it already is one."""
    return source if isinstance(source, SourceSpec) else SourceSpec(source)


def read_csv(
    spark: SparkSession,
    path: str | os.PathLike,
    schema: Schema | None = None,
    *,
    header: bool = True,
    text: Sequence[str] = (),
    **options: str | bool,
) -> DataFrame:
    """Read CSV files into a DataFrame.

    An explicit schema is applied by position, ignoring header names, and malformed values become
    null. Without a schema, types are inferred for all columns except those in `text` if there is
    a header. Otherwise the file is read as string columns `_c0`, `_c1` and so on.
    """
    reader = spark.read.options(**(CSV_READ_OPTIONS | {"header": header} | options))
    df = reader.csv(os.fspath(path), schema)
    return infer_types(df, text) if header and schema is None else df


def is_parquet_path(spark: SparkSession, path: str | os.PathLike) -> bool:
    """Return whether the path or its first data file has a `.parquet` extension."""
    location = os.fspath(path).rstrip("/")
    if location.endswith(".parquet"):
        return True
    return (first_data_file(spark.sparkContext, location) or "").endswith(".parquet")


def read_source(
    spark: SparkSession,
    source: Source,
    schema: Schema | None = None,
    *,
    text: Sequence[str] = (),
) -> DataFrame:
    """Read a source. `schema` and `text` apply only to CSV, as Parquet stores its own schema."""
    spec = as_source_spec(source)
    if isinstance(spec.rows, DataFrame):
        df = spec.rows
    elif is_parquet_path(spark, spec.rows):
        df = spark.read.parquet(os.fspath(spec.rows))
    else:
        df = read_csv(spark, spec.rows, schema, text=text, multiLine=spec.multiline)
    return with_datetime_formats(df, spec.date_layouts, spec.time_layouts)


def read_typed(
    spark: SparkSession,
    source: Source,
    types: Mapping[str, str],
    string_columns: Sequence[str],
) -> DataFrame:
    """Read a source with named columns and cast those listed in `types`.

    `string_columns`, such as IDs and names, stay strings. Only the remaining columns are inferred,
    so how a job interprets one row never depends on other rows.
    """
    return cast_columns(
        read_source(spark, source, text=[*string_columns, *types]), types
    )


def feed_path(data_dir: str | os.PathLike, name: str) -> str:
    """Return the path of a feed, `<data_dir>/<name>.parquet`."""
    return f"{os.fspath(data_dir).rstrip('/')}/{name}.parquet"
