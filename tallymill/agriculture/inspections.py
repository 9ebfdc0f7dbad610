"""Field inspections: cleaned records and average soil moisture per crop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import default
from tallymill.functions.dates import calendar_columns
from tallymill.operators.aggregates import summarize
from tallymill.operators.conform import as_date
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

INSPECTION_TYPES = {"inspection_date": "date", "moisture_level": "double"}
INSPECTION_STRING_COLUMNS = ("inspection_id", "field_id", "inspector_name", "crop_type")
REQUIRED_COLUMNS = ("inspection_id", "field_id", "moisture_level")


def load_field_inspections(spark: SparkSession, path: Source) -> DataFrame:
    """Load inspections, casting the date and moisture level."""
    return read_typed(spark, path, INSPECTION_TYPES, INSPECTION_STRING_COLUMNS)


def drop_incomplete_inspections(df: DataFrame) -> DataFrame:
    """Drop inspections with a null or NaN in any of `REQUIRED_COLUMNS`."""
    return df.dropna(subset=REQUIRED_COLUMNS)


def fill_missing_inspector(df: DataFrame) -> DataFrame:
    """Fill null inspector names with `Unknown`."""
    return df.withColumn("inspector_name", default("inspector_name", "Unknown"))


def add_inspection_year_month(df: DataFrame) -> DataFrame:
    """Add `inspection_year` and `inspection_month`."""
    return df.withColumns(
        calendar_columns(as_date(df, "inspection_date"), "inspection")
    )


def average_moisture_by_crop(df: DataFrame) -> DataFrame:
    """Compute `avg_moisture` per crop."""
    return summarize(df, "crop_type", avg_moisture=F.avg("moisture_level"))


def run(spark: SparkSession, inspections: Source) -> Reports:
    """Clean the inspection records and compute the average moisture per crop."""
    complete_df = drop_incomplete_inspections(
        load_field_inspections(spark, inspections)
    )
    cleaned_df = add_inspection_year_month(fill_missing_inspector(complete_df))
    return Reports(
        moisture=lambda: average_moisture_by_crop(cleaned_df),
        inspections=lambda: cleaned_df,
    )
