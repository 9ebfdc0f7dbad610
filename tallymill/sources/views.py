"""Run SQL queries over DataFrames registered as temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, object] | None = None,
    /,
    **tables: DataFrame,
) -> DataFrame:
    """Create or replace a temporary view for each table and return the query as a DataFrame.

    `parameters` binds the `:name` markers in `text`. The views stay registered in the session.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(parameters or {}))
