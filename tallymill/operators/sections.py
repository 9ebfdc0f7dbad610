"""Build reports with different groupings from a single scan and shuffle of the input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, make_struct


@dataclass(frozen=True, eq=False)
class Section:
    """A report section with one aggregate, grouped by the column `by`.

    `best_only` keeps only the group with the largest value. Nulls sort last, and ties are broken by
    ascending group key.
    """

    name: str
    by: str
    value: Column
    best_only: bool = False


def sectioned_report(
    df: DataFrame, sections: Sequence[Section], /, **extra_sections: DataFrame
) -> DataFrame:
    """Return `section`, `label` (the group key as a string) and `value` rows for all sections.

    Every aggregate is computed for every key, which suits low-cardinality keys. Aggregate
    high-cardinality keys separately and pass them in `extra_sections` as (label, value) DataFrames.
    """
    keys = list(dict.fromkeys(section.by for section in sections))
    aggregated_df = df.groupingSets([[key] for key in keys], *keys).agg(
        F.array(*map(_section_struct, sections)).alias("_entries")
    )
    entries_df = aggregated_df.select(*keys, F.inline_outer("_entries")).filter(
        "_applies"
    )
    entries_df = entries_df.withColumn(
        "_label", F.coalesce(*(F.col(key).cast("string") for key in keys))
    )

    if any(section.best_only for section in sections):
        # In sections without `best_only`, each group is its own window partition, so all are kept.
        rank_window = Window.partitionBy(
            "_section", F.when(~F.col("_best_only"), F.col("_label"))
        )
        row_number = F.row_number().over(rank_window.orderBy(F.desc("_value"), *keys))
        entries_df = entries_df.withColumn("_place", row_number).filter("_place = 1")
    report_df = entries_df.select("_section", "_label", "_value").toDF(
        "section", "label", "value"
    )
    for name, section_df in extra_sections.items():
        label, value = (section_df[column] for column in section_df.columns)
        report_df = report_df.union(
            section_df.select(F.lit(name), label.cast("string"), value.cast("double"))
        )
    return report_df


def _section_struct(section: Section) -> Column:
    return make_struct(
        _section=F.lit(section.name),
        _value=section.value.cast("double"),
        _best_only=F.lit(section.best_only),
        _applies=F.grouping(section.by) == 0,
    )


def summarize_by_dimension(
    df: DataFrame, dimensions: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Aggregate the measures by each dimension separately, one row per `dimension` and `label`."""
    dimension_structs = [
        make_struct(dimension=F.lit(name), label=F.col(name).cast("string"))
        for name in dimensions
    ]
    unpivoted_df = df.select(F.inline(F.array(*dimension_structs)), "*")
    return unpivoted_df.groupBy("dimension", "label").agg(*alias_columns(measures))


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's tag as a leading column `name`."""
    if not dfs_by_tag:
        raise ValueError(f"there is no {name} to report on")
    tagged_dfs = (
        df.select(F.lit(tag).alias(name), "*") for tag, df in dfs_by_tag.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)
