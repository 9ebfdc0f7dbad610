"""Profile incoming CSV files before loading: sizes, anomalies, fields and inferred types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import classify_by_rules
from tallymill.functions.parsing import (
    DECIMAL_PATTERN,
    to_date,
    to_integer,
    to_timestamp,
)
from tallymill.functions.text import is_blank, matches
from tallymill.operators.aggregates import summarize
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source
from tallymill.sources.lines import (
    filter_data_lines,
    get_field,
    read_lines,
    split_fields,
    starts_with_bom,
    unescape,
    strip_bom,
    with_fields,
)

# Bit flag for each candidate type, in order of preference.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Compute total, blank and distinct line counts, max line length and a BOM flag per file."""
    return summarize(
        lines_df,
        "file_name",
        line_count=F.count("*"),
        blank_lines=F.count_if(is_blank("line_text")),
        distinct_lines=F.count_distinct("line_text"),
        max_line_length=F.max(F.length("line_text")),
        has_bom=F.bool_or(starts_with_bom()),
    )


def split_csv_lines(lines_df: DataFrame, width: int) -> DataFrame:
    """Extract the first `width` fields of each non-blank line as string columns `c0`, `c1`, ..."""
    fields = [get_field("cells", index).alias(f"c{index}") for index in range(width)]
    return with_fields(lines_df.filter(~is_blank("line_text"))).select(
        "file_name", "line_no", *fields
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a value can be parsed as. Space-padded values are strings."""

    def build_mask(*types: str) -> int:
        return sum(TYPE_BITS[name] for name in types)

    numeric_mask = (
        F.when(
            to_integer(text, "int").isNotNull(), build_mask("int", "bigint", "double")
        )
        .when(to_integer(text, "bigint").isNotNull(), build_mask("bigint", "double"))
        .otherwise(build_mask("double"))
    )
    return (
        F.when(matches(text, DECIMAL_PATTERN), numeric_mask)
        .when(~text.contains("-") | (text != F.trim(text)), 0)
        .when(to_date(text).isNotNull(), build_mask("date", "timestamp"))
        .when(to_timestamp(text).isNotNull(), build_mask("timestamp"))
        .otherwise(0)
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values, per file and header column.

    Spark's built-in inference produces one schema for all files, which hides schema drift.
    """
    column_keys = ["file_name", "index"]
    fields = F.posexplode(split_fields(strip_bom())).alias("index", "text")
    headers_df = lines_df.filter("line_no = 1").select("file_name", fields)
    values_df = (
        filter_data_lines(lines_df).select("file_name", fields).filter("text != ''")
    )
    masks_df = summarize(
        values_df, column_keys, fits=F.bit_and(_compatible_type_mask(F.col("text")))
    )
    type_rules = {
        name: F.col("fits").bitwiseAND(bit) > 0 for name, bit in TYPE_BITS.items()
    }
    return headers_df.join(masks_df, column_keys, "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        unescape("text").alias("column_name"),
        classify_by_rules(type_rules, "string").alias("inferred_type"),
    )


def run(spark: SparkSession, files: Source, *, width: int = 11) -> Reports:
    """Profile CSV files, or a table of their raw lines, without assuming a schema."""
    lines_df = read_lines(spark, files)
    return Reports(
        inventory=lambda: profile_files(lines_df),
        column_types=lambda: infer_column_types(lines_df),
        cells=lambda: split_csv_lines(lines_df, width),
    )
