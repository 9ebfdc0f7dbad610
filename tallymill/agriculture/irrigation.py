"""Farm irrigation: water usage by crop and month, and the crop with the highest usage."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import exact_sum
from tallymill.operators.aggregates import summarize
from tallymill.operators.answers import collect_scalar
from tallymill.operators.conform import as_date
from tallymill.operators.ordering import top_group, flag_top_group
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

IRRIGATION_TYPES = {"irrigation_date": "date", "liters_used": "double"}
IRRIGATION_STRING_COLUMNS = ("crop_type",)


def load_irrigation_data(spark: SparkSession, path: Source) -> DataFrame:
    """Load irrigation records, casting the date and volume."""
    return read_typed(spark, path, IRRIGATION_TYPES, IRRIGATION_STRING_COLUMNS)


def with_month(df: DataFrame) -> DataFrame:
    """Add `month`, the irrigation date truncated to the first day of the month."""
    return df.withColumn("month", month_start(as_date(df, "irrigation_date")))


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep irrigation records with a non-negative volume."""
    return df.filter("liters_used >= 0")


def monthly_crop_water(df: DataFrame) -> DataFrame:
    """Compute `total_liters` per crop and `month`."""
    return summarize(df, ["crop_type", "month"], total_liters=exact_sum("liters_used"))


def get_top_crop_by_water_usage(monthly_df: DataFrame) -> DataFrame:
    """Return one row with the top crop by water usage across all months and its total volume."""
    return top_group(monthly_df, "crop_type", total_liters=exact_sum("total_liters"))


def top_crop_by_month(df: DataFrame) -> str | None:
    """Return the crop name from `get_top_crop_by_water_usage` (overall, not per month)."""
    return collect_scalar(get_top_crop_by_water_usage(df))


def run(spark: SparkSession, waterings: Source) -> Reports:
    """Sum valid water usage by crop and month, and flag the crop with the highest usage."""
    monthly_df = monthly_crop_water(
        with_month(filter_valid(load_irrigation_data(spark, waterings)))
    )
    top_crop_df = get_top_crop_by_water_usage(monthly_df)
    return Reports(
        monthly_water=lambda: flag_top_group(
            monthly_df, top_crop_df, "crop_type", "is_top_crop"
        ),
        top_crop=lambda: top_crop_df,
    )
