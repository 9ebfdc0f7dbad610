"""Payroll reports built with Spark SQL queries against an `employees` view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import number_rows
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed
from tallymill.sources.views import sql

HIGH_EARNERS_SQL = (
    "SELECT first_name, last_name, salary FROM employees WHERE salary > :floor"
)

# Sum salaries as exact decimals so equal totals tie. A salary that overflows raises an error.
DEPARTMENT_TOTALS_SQL = """
    SELECT department_id,
           sum(coalesce(
               try_cast(salary AS decimal(28, 2)),
               if(abs(salary) < double('inf'), raise_error('a salary is too large to add up'), NULL)
           )) AS total_salary
    FROM employees
    WHERE {condition}
    GROUP BY department_id
"""


def query_employees(
    employees: DataFrame, query: str, **parameters: object
) -> DataFrame:
    """Run a SQL query against `employees`, binding keyword arguments to `:name` parameters."""
    return sql(employees.sparkSession, query, parameters, employees=employees)


def find_high_earners(
    employees: DataFrame, salary_threshold: float = 4000
) -> DataFrame:
    """Return names and salaries of employees earning strictly more than `salary_threshold`."""
    return query_employees(employees, HIGH_EARNERS_SQL, floor=salary_threshold)


def department_payroll(
    employees: DataFrame,
    salary_threshold: float = 7000,
    condition: str = "salary > :floor",
) -> DataFrame:
    """Return `total_salary` per department, with its `position` in descending order of total.

    Employees are filtered by the SQL predicate `condition`, which can reference
    `salary_threshold` as `:floor`.
    """
    totals_df = query_employees(
        employees,
        DEPARTMENT_TOTALS_SQL.format(condition=condition),
        floor=salary_threshold,
    )
    return number_rows(totals_df, ["total_salary desc", "department_id"]).select(
        "position", "department_id", F.col("total_salary").cast("double")
    )


def run(
    spark: SparkSession,
    employees: Source,
    *,
    payroll_floor: float = 7000,
    condition: str = "salary > :floor",
    earner_floor: float = 4000,
    query: str | None = None,
) -> Reports:
    """Build the department payroll and high earner reports, plus an optional ad hoc query."""
    employees_df = read_typed(
        spark, employees, {"salary": "double"}, ["first_name", "last_name"]
    )
    builders = {
        "department_payroll": lambda: department_payroll(
            employees_df, payroll_floor, condition
        ),
        "high_earners": lambda: find_high_earners(employees_df, earner_floor),
    }
    if query:
        builders["answer"] = lambda: query_employees(employees_df, query)
    return Reports(**builders)
