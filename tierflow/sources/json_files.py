"""Read JSON Lines files, optionally compressed. Keys map to columns by name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline_outer, struct
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tierflow.functions.names import check_name_collisions, sanitise
from tierflow.functions.sql import literal, quoted
from tierflow.operators.audit_columns import (
    CORRUPT_RECORD,
    SOURCE_FILE,
    get_payload_schema,
)
from tierflow.operators.schemas import wider_type
from tierflow.sources.files import (
    SOURCE_FILE_EXPR,
    RECURSIVE_READ_OPTIONS,
    Reader,
    escape_glob_paths,
)

# Disable the non-standard JSON syntax that Spark's parser accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parsers ignore trailing content after a line's first value. Wrapping it in an array detects that.
IS_SINGLE_JSON_OBJECT = (
    r"btrim(value, ' \t') LIKE '{%}' AND json_array_length('[' || value || ',0]') <=> 2"
)


def is_valid_json(json_expr: str) -> str:
    """Build a SQL predicate that checks a string is exactly one standard JSON value of any type.

    Only such a string parses as both an array element and an object value. Duplicate keys are
    allowed.
    """
    options = ", ".join(
        literal(part) for option in _STRICT_JSON_OPTIONS.items() for part in option
    )
    object_expr = f"""'{{"line":' || {json_expr} || ',"end":true}}'"""
    parsed_expr = f"from_json({object_expr}, 'end boolean, {CORRUPT_RECORD} string', map({options}))"
    is_single_element = f"json_array_length('[' || {json_expr} || ',0]') <=> 2"
    return f"({is_single_element} AND {parsed_expr} <=> struct(true AS end, string(NULL) AS {CORRUPT_RECORD}))"


def read_lines(reader: Reader, paths: str | list[str]) -> DataFrame:
    """Read non-blank lines into a ``value`` column."""
    return (
        reader.options(**RECURSIVE_READ_OPTIONS)
        .text(paths)
        .filter(r"value RLIKE '\\S'")
    )


@dataclass(frozen=True)
class JsonFormat:
    """Format settings and readers for a feed's JSON Lines files.

    Attributes:
        options: Options for Spark's JSON parser.
    """

    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, reader: Reader, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        """Read the keys in ``schema`` into columns with sanitised names.

        Missing values and type mismatches become null. A line that isn't a single JSON object is
        preserved verbatim in ``_corrupt_record``, and its data columns are null.
        """
        check_name_collisions(schema.names)
        read_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
        record = from_json("value", read_schema, self._parser_options())
        parse_result = struct(
            record.alias("record"), expr(IS_SINGLE_JSON_OBJECT).alias("one_object")
        )
        # The generator blocks predicate pushdown, which would re-parse the line for each filter.
        lines_df = read_lines(reader, paths).selectExpr("value", SOURCE_FILE_EXPR)
        parsed_df = lines_df.select("*", inline_outer(array(parse_result)))
        # The parser flags type mismatches and syntax errors alike. Revalidate only flagged lines.
        is_well_formed = f"record.{CORRUPT_RECORD} IS NULL OR {is_valid_json('value')}"
        select_exprs = [
            f"if(valid, record.{quoted(key)}, NULL) AS {quoted(sanitise(key))}"
            for key in schema.names
        ]
        validated_df = parsed_df.selectExpr(
            "*", f"one_object AND ({is_well_formed}) AS valid"
        )
        corrupt_record_expr = f"if(valid, NULL, value) AS {CORRUPT_RECORD}"
        return validated_df.selectExpr(*select_exprs, corrupt_record_expr, SOURCE_FILE)

    def read_new(
        self,
        spark: SparkSession,
        files: Sequence[str],
        current_schema: StructType,
        num_declared: int,
        pinned_schema: StructType,
    ) -> DataFrame:
        """Read files with schema evolution, allowing new keys and wider types.

        The first ``num_declared`` columns keep their types. Columns in ``pinned_schema`` use the
        types specified there.
        """
        inferred_schema = self.infer_schema(spark, escape_glob_paths(files))
        check_name_collisions(inferred_schema.names)
        declared_names = current_schema.names[:num_declared]
        fields_by_name = {column.name: column for column in current_schema}
        for inferred_field in inferred_schema:
            name = sanitise(inferred_field.name)
            data_type = fields_by_name.get(name, inferred_field).dataType
            if name in pinned_schema.names:
                data_type = pinned_schema[name].dataType
            elif name not in declared_names:
                data_type = wider_type(data_type, inferred_field.dataType)
            fields_by_name[name] = StructField(inferred_field.name, data_type)
        return self.read(
            spark.read,
            escape_glob_paths(files),
            StructType(list(fields_by_name.values())),
        )

    def infer_schema(self, spark: SparkSession, paths: str | list[str]) -> StructType:
        """Infer a schema from single-object lines, keeping raw key names and dropping all-null keys.

        Reading the files directly would include lines with trailing content. PySpark's reader only
        accepts filtered lines through Python workers, so they are passed to the JVM reader instead.
        """
        lines_df = read_lines(spark.read, paths).filter(IS_SINGLE_JSON_OBJECT)
        java_dataset = getattr(lines_df._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = spark.read.options(**self._parser_options(), dropFieldIfAllNull=True)
        return _merge_duplicate_fields(
            get_payload_schema(
                DataFrame(reader._jreader.json(java_dataset), spark).schema
            )
        )

    def query_in_place(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read a folder's JSON files with an inferred schema, without creating a table."""
        input_files = read_lines(spark.read, folder).inputFiles()
        schema = self.infer_schema(spark, folder) if input_files else StructType()
        return self.read(spark.read, folder, schema)

    def _parser_options(self) -> dict[str, str]:
        return {
            **_STRICT_JSON_OPTIONS,
            **self.options,
            "columnNameOfCorruptRecord": CORRUPT_RECORD,
        }


def _merge_duplicate_fields(data_type: DataType) -> DataType:
    """Recursively merge the duplicate fields that Spark infers when an object repeats a key."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_merge_duplicate_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, _merge_duplicate_fields(f.dataType)) for f in data_type
        ]
        return wider_type(StructType(), StructType(fields))
    return data_type
