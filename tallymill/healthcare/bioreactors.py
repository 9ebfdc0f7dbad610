"""Bioreactor run metrics: duration, yield and yield ranking by process type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import Names, as_names
from tallymill.functions.numbers import floor_at_zero
from tallymill.operators.conform import add_elapsed, cast_columns
from tallymill.operators.joins import prepare_dimension, join
from tallymill.operators.ranking import rank
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# Run log schema, in file column order.
RUN_SCHEMA = """
    run_id string, reactor_id string, process_type string, start_ts string, end_ts string,
    input_mass double, output_mass double, run_status string
"""
RUN_TYPES = {"start_ts": "timestamp", "end_ts": "timestamp"}
REACTOR_STRING_COLUMNS = ("reactor_id", "reactor_name", "facility")


def define_run_schema() -> StructType:
    """Return the run log schema."""
    return StructType.fromDDL(RUN_SCHEMA)


def load_bioreactor_data(
    spark: SparkSession,
    runs_path: Source,
    reactors_path: Source,
    schema: Schema = RUN_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Load the runs, with parsed timestamps, and the reactor metadata."""
    runs = cast_columns(read_source(spark, runs_path, schema), RUN_TYPES)
    return runs, read_source(spark, reactors_path, text=REACTOR_STRING_COLUMNS)


def compute_run_metrics(df: DataFrame) -> DataFrame:
    """Add `duration_minutes` and `yield_pct`, both clamped at zero.

    The yield is null if the input mass is null or zero.
    """
    duration_df = add_elapsed(df, "duration_minutes", "start_ts", "end_ts", "minutes")
    yield_ratio = F.try_divide("output_mass", "input_mass")
    return duration_df.withColumn("yield_pct", floor_at_zero(yield_ratio * 100))


def join_reactor_metadata(runs_df: DataFrame, reactors_df: DataFrame) -> DataFrame:
    """Inner join runs to reactors and add `reactor_label`. Facility defaults to `Unknown`."""
    reactors = prepare_dimension(
        reactors_df,
        {"facility": "Unknown"},
        {"reactor_label": ["reactor_name", "facility"]},
    )
    return join(runs_df, reactors, "reactor_id")


def _has_final_yield() -> Column:
    return (F.col("run_status") == "COMPLETED") & F.isnotnull("yield_pct")


def dense_rank_runs_by_yield(df: DataFrame, extra_columns: Names = ()) -> DataFrame:
    """Dense-rank completed runs by descending yield within each process type, as `yield_rank`.

    `extra_columns` lists additional columns to include in the output.
    """
    runs = df.filter(_has_final_yield())
    selected_df = runs.select(
        "run_id", "process_type", *as_names(extra_columns), "yield_pct"
    )
    return rank(
        selected_df, "yield_pct desc", "process_type", dense=True, name="yield_rank"
    )


def yield_ranking(metrics_df: DataFrame, reactors: DataFrame) -> DataFrame:
    """Rank the runs of known reactors by yield, including reactor label and duration."""
    enriched_df = join_reactor_metadata(metrics_df.filter(_has_final_yield()), reactors)
    return dense_rank_runs_by_yield(enriched_df, ["reactor_label", "duration_minutes"])


def run(spark: SparkSession, runs: Source, reactors: Source) -> Reports:
    """Compute each run's duration and yield, and rank completed runs within each process type."""
    runs_df, reactors_df = load_bioreactor_data(spark, runs, reactors)
    metrics_df = compute_run_metrics(runs_df)
    return Reports(
        yield_ranking=lambda: yield_ranking(metrics_df, reactors_df),
        runs=lambda: join_reactor_metadata(metrics_df, reactors_df),
    )
