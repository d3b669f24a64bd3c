"""Schema validation, and helpers for adding columns and aggregating."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.functions.keys import quoted


class SchemaError(ValueError):
    """Raised when an input is missing a column or has a column of the wrong type."""


def missing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in `names` that are missing from `rows`."""
    existing = set(rows.columns)
    return [name for name in names if name not in existing]


def require_columns(rows: DataFrame, names: Iterable[str], input_name: str) -> None:
    """Raise a `SchemaError` listing any columns in `names` that are missing from `rows`."""
    if missing := missing_columns(rows, names):
        raise SchemaError(f"{input_name} lacks required columns: {', '.join(missing)}")


def require_types(actual: StructType, expected: StructType, input_name: str) -> None:
    """Raise a `SchemaError` if a shared column differs in type. Types are never implicitly cast."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    for field in actual:
        actual_type = field.dataType.simpleString()
        if expected_types.get(field.name, actual_type) != actual_type:
            raise SchemaError(
                f"{input_name}: {field.name} must be {expected_types[field.name]}, not {actual_type}"
            )


def conform_to_schema(
    rows: DataFrame, schema: StructType, input_name: str = "input"
) -> DataFrame:
    """Validate types against `schema` and add missing columns as nulls. Extra columns are kept."""
    require_types(rows.schema, schema, input_name)
    missing = missing_columns(rows, schema.names)
    null_exprs = {
        name: f"CAST(NULL AS {schema[name].dataType.simpleString()})"
        for name in missing
    }
    return with_columns(rows, **null_exprs)


def with_columns(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL expression."""
    if not columns:
        return rows
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column | str
) -> DataFrame:
    """Group by `keys` and compute named aggregates, each given as a Column or a SQL expression."""
    agg_exprs = [
        (
            F.expr(f"{expr} AS {quoted(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
