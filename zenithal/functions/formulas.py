"""Helpers for Spark SQL expression strings, which mirror published equations and run in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"


def derive_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace one column per expression. Each may reference new columns defined before it."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def select_columns(df: DataFrame, *kept: str, **exprs: str) -> DataFrame:
    """Select the `kept` columns, followed by one aliased column per expression."""
    return df.selectExpr(*kept, *(f"{expr} AS {name}" for name, expr in exprs.items()))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without evaluating them twice.

    Predicate pushdown moves a regular filter below the projection, inlining a column's expression
    at every reference. Generators are not pushed down, so `explode` emits zero or one row instead.
    """
    return derive_columns(
        df, _kept=f"explode(IF({condition}, array(true), NULL))"
    ).drop("_kept")


def struct_expr(*kept: str, **exprs: str) -> str:
    """Return SQL for a struct of the `kept` columns, followed by one field per expression."""
    fields = [*kept, *(f"{expr} AS {name}" for name, expr in exprs.items())]
    return f"struct({', '.join(fields)})"


def double(value: float) -> str:
    """Return a SQL DOUBLE literal; Spark would parse a bare `0.1` as a DECIMAL."""
    return f"({float(value)!r}D)"


def is_finite(value: str) -> str:
    """Return a predicate excluding null, NaN and infinity. Plain comparisons allow Parquet pushdown."""
    return f"({value} > -{INFINITY} AND {value} < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def clamp(value: str, low: float | str, high: float | str) -> str:
    """Return SQL that clamps a non-null value between `low` and `high`."""
    return f"least(greatest({value}, {low}), {high})"
