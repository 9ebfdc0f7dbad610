"""Small lookup tables defined in code or passed as parameters."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.files import Schema


def lookup_table(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Create a DataFrame from literal rows and an explicit schema.

    Converting through Arrow embeds the rows in the query plan. Spark then knows their size,
    broadcasts them when they are small, and needs no Python worker to read them.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
