"""Battery swap stations: energy delivered by battery type and month."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import exact_sum
from tallymill.operators.aggregates import summarize
from tallymill.operators.answers import DEFAULT_TOP_RESULT, collect_row
from tallymill.operators.conform import as_date
from tallymill.operators.ordering import top_group, flag_top_group, or_default
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

SWAP_TYPES = {"swap_date": "date", "energy_kwh": "double"}
SWAP_STRING_COLUMNS = ("battery_type",)


def load_battery_swap_data(spark: SparkSession, path: Source) -> DataFrame:
    """Load battery swaps, casting `swap_date` to a date and `energy_kwh` to a double."""
    return read_typed(spark, path, SWAP_TYPES, SWAP_STRING_COLUMNS)


def add_swap_month(df: DataFrame) -> DataFrame:
    """Add `swap_month`, the swap date truncated to the start of the month, as a timestamp."""
    return df.withColumn(
        "swap_month", month_start(as_date(df, "swap_date"), as_date=False)
    )


def filter_valid_swaps(df: DataFrame) -> DataFrame:
    """Return the swaps with a non-null battery type and non-negative energy."""
    return df.filter("battery_type IS NOT NULL AND energy_kwh >= 0")


def monthly_battery_energy(df: DataFrame) -> DataFrame:
    """Compute `total_energy_kwh` per battery type and `swap_month`."""
    return summarize(
        df, ["battery_type", "swap_month"], total_energy_kwh=exact_sum("energy_kwh")
    )


def top_battery_type_by_energy(monthly_energy: DataFrame) -> DataFrame:
    """Return the battery type with the highest total energy across all months as one row.

    Falls back to `DEFAULT_TOP_RESULT` if there is none.
    """
    top_type = top_group(
        monthly_energy, "battery_type", total_energy_kwh=exact_sum("total_energy_kwh")
    )
    return or_default(top_type, *DEFAULT_TOP_RESULT)


def top_battery_type(df: DataFrame) -> tuple[str, float]:
    """Collect the battery type and total energy from `top_battery_type_by_energy`."""
    return collect_row(top_battery_type_by_energy(df))


def run(spark: SparkSession, swaps: Source) -> Reports:
    """Sum the energy of valid swaps by battery type and month, and flag the top type."""
    valid_swaps = filter_valid_swaps(load_battery_swap_data(spark, swaps))
    monthly_energy = monthly_battery_energy(add_swap_month(valid_swaps))
    top_type = top_battery_type_by_energy(monthly_energy)
    return Reports(
        monthly_energy=lambda: flag_top_group(
            monthly_energy, top_type, "battery_type", "is_top_type"
        ),
        top_type=lambda: top_type,
    )
