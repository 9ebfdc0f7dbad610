"""Column reference helpers and type-agnostic expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Names = str | Iterable[str]


def as_column(column: ColumnOrName) -> Column:
    """Normalize a column or column name to a `Column`."""
    return F.col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*alias_columns(fields))


def default(column: ColumnOrName, value: object) -> Column:
    """Replace nulls in the column with `value`."""
    return F.coalesce(column, F.lit(value))


def classify_by_rules(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule. Null conditions are treated as false."""
    (first_name, first_condition), *remaining_rules = rules.items()
    case_expr = F.when(first_condition, first_name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
