"""Helpers for SQL identifiers, literals and predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return `text` as a SQL string literal. Dollar signs are escaped to prevent `${variable}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_string_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def alias_expressions(**expressions: str) -> list[str]:
    """Alias each SQL expression with its keyword name, for use in `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def named(**expressions: str) -> list[Column]:
    """Like `alias_expressions`, but return Columns for use in `agg` and `groupBy`."""
    return [expr(expression) for expression in alias_expressions(**expressions)]


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"
