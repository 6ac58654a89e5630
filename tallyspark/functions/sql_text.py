"""Helpers for composing Spark SQL expression strings.

Rules over fixed column names are most readable as SQL, and need a single JVM call where the
equivalent Column API expression needs dozens.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per SQL expression."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def case_by_system(expressions: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a SQL CASE expression that branches on `crm_name`."""
    branches = " ".join(
        f"WHEN '{system}' THEN {sql}" for system, sql in expressions.items()
    )
    return f"CASE crm_name {branches} ELSE {otherwise} END" if branches else otherwise


def sql_in(column: str, constants: Iterable[str]) -> str:
    """Build a SQL IN predicate. Values are not escaped, so pass only library string constants."""
    literals = ", ".join(f"'{constant}'" for constant in constants)
    return f"{column} IN ({literals})" if literals else "false"
