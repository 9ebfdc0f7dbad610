"""Referential integrity checks between employees and departments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import default
from tallymill.operators.joins import join, semi_join, anti_join
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source

STRING_COLUMNS = ("employee_id", "department_id", "department_name")


def join_employees_with_departments(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Join employees to their departments on `department_id`."""
    return join(employees, departments, "department_id")


def find_employees_with_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the employees whose department exists; duplicate departments do not add rows."""
    return semi_join(employees, departments, "department_id")


def find_orphan_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the employees whose `department_id` is null or has no matching department."""
    return anti_join(employees, departments, "department_id")


def check_department_integrity(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the inner, semi and anti join results with a single left join.

    Rows are tagged in `section` as `joined`, `known` and `orphan` respectively. The semi join is
    emulated by adding one key-only row per distinct `department_id` to the right side.
    """
    department_rows = departments.withColumn("section", F.lit("joined"))
    department_keys = (
        departments.select("department_id")
        .distinct()
        .withColumn("section", F.lit("known"))
    )
    lookup_df = department_rows.unionByName(department_keys, allowMissingColumns=True)
    joined_df = join(employees, lookup_df, "department_id", "left")
    return joined_df.withColumn("section", default("section", "orphan"))


def run(spark: SparkSession, employees: Source, departments: Source) -> Reports:
    """Validate each employee's `department_id` against the departments table."""
    employees_df, departments_df = (
        read_source(spark, source, text=STRING_COLUMNS)
        for source in (employees, departments)
    )
    return Reports(
        check=lambda: check_department_integrity(employees_df, departments_df),
        joined=lambda: join_employees_with_departments(employees_df, departments_df),
        known=lambda: find_employees_with_department(employees_df, departments_df),
        orphans=lambda: find_orphan_employees(employees_df, departments_df),
    )
