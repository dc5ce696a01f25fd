"""Helpers for building safely quoted and escaped Spark SQL fragments."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType

# Escape dollar signs because Spark applies variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote an identifier so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Return text as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def type_sql(data_type: DataType) -> str:
    """Return the DDL string for a data type, with nested field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{schema_sql(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    return data_type.simpleString()


def schema_sql(schema: StructType) -> str:
    """Return a schema as comma-separated DDL column definitions."""
    return ", ".join(
        f"{quoted(field.name)} {type_sql(field.dataType)}" for field in schema
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that don't accept strings."""
    return [expr(expression) for expression in expressions]


def columns(names: Iterable[str]) -> list[Column]:
    """Return references to top-level columns by their exact names."""
    return exprs(*map(quoted, names))
