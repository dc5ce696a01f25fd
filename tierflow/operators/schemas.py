"""Merge the schemas of incoming data and conform DataFrames to a target schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tierflow.functions.sql import literal, quoted, type_sql

_NUMBERS_BY_WIDTH = [IntegerType(), LongType(), DoubleType()]


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL strings such as ``"id bigint"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_string_schema(col_names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in col_names])


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def wider_type(first: DataType, second: DataType) -> DataType:
    """Return the narrowest common type of the two inputs, falling back to string."""
    if first == second:
        return first
    if isinstance(first, StructType) and isinstance(second, StructType):
        types = {field.name: field.dataType for field in first}
        for field in second:
            types[field.name] = wider_type(
                types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(first, ArrayType) and isinstance(second, ArrayType):
        return ArrayType(wider_type(first.elementType, second.elementType))
    if first in _NUMBERS_BY_WIDTH and second in _NUMBERS_BY_WIDTH:
        return max(first, second, key=_NUMBERS_BY_WIDTH.index)
    return StringType()


def build_cast_expr(field: StructField, target_type: DataType) -> str:
    """Build SQL that casts a column to ``target_type``, yielding null where the cast fails.

    Nested values are converted via JSON so that fields are matched by name rather than position.
    """
    col_expr = quoted(field.name)
    if field.dataType.simpleString() == target_type.simpleString():
        return col_expr
    if is_nested(field.dataType):
        col_expr = f"to_json({col_expr})"
    if is_nested(target_type):
        return f"from_json(string({col_expr}), {literal(type_sql(target_type))})"
    return f"try_cast({col_expr} AS {type_sql(target_type)})"


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_fields = {field.name: field for field in df.schema}
    projection = []
    for target_field in as_schema(schema):
        if target_field.name in source_fields:
            col_expr = build_cast_expr(
                source_fields[target_field.name], target_field.dataType
            )
        else:
            col_expr = f"CAST(NULL AS {type_sql(target_field.dataType)})"
        projection.append(f"{col_expr} AS {quoted(target_field.name)}")
    return df.selectExpr(*projection)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)
