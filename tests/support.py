"""Helpers for comparing results with literal rows and with DuckDB."""

import datetime as dt
import inspect
import math
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def utc(text: str) -> dt.datetime:
    """Parse a timezone-naive ISO string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def day(text: str) -> dt.date:
    """Parse an ISO date string."""
    return dt.date.fromisoformat(text)


def _to_tuples(table: pa.Table) -> list[tuple]:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        col.cast(utc_type) if pa.types.is_timestamp(col.type) else col for col in table
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in row order, with UTC timestamps."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    """Collect a single column as a list, preserving row order."""
    return [value for (value,) in rows(df, column)]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors do not reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(v), f"{v + 0.0:.8e}") for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, in any order, with a 1e-9 float tolerance."""
    got = sorted(rows(df), key=_sort_key)
    wanted = sorted(expected, key=_sort_key)
    assert len(got) == len(
        wanted
    ), f"{len(got)} rows, not {len(wanted)}: {got[:5]} {wanted[:5]}"
    for row, expected_row in zip(got, wanted, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_agree, row, expected_row)
        ), f"{row} != {expected_row}"


def public_functions(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def sql_file_path(query: Callable) -> Path:
    """Return the path to a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def duckdb_table(statement: str, data_dir: Path) -> pa.Table:
    """Run a statement in DuckDB, registering the referenced tables in `data_dir` as views."""
    with duckdb.connect() as connection:
        for table in data_dir.glob("*.parquet"):
            if table.stem in statement:
                files = table / "*.parquet" if table.is_dir() else table
                connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def duckdb_rows(statement: str, data_dir: Path) -> list[tuple]:
    """Return the result of `duckdb_table` as a list of tuples."""
    return _to_tuples(duckdb_table(statement, data_dir))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that `result` has the same columns and rows as the statement returns in DuckDB."""
    expected = duckdb_table(statement, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, _to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After `collect`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_plan_violations(*plans: str) -> list[str]:
    """Find plan operators that run Python on the executors or join without a join key."""
    return re.findall("Python|Pandas|CartesianProduct|NestedLoop", "".join(plans))
