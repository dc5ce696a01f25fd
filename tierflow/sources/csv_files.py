"""Read delimited text files with a header. Fields map to columns by position."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tierflow.functions.names import check_name_collisions, sanitise
from tierflow.functions.sql import exprs, literal, quoted, type_sql
from tierflow.operators.audit_columns import CORRUPT_RECORD, MALFORMED, SOURCE_FILE
from tierflow.operators.schemas import build_string_schema, wider_type
from tierflow.sources.files import (
    SOURCE_FILE_EXPR,
    RECURSIVE_READ_OPTIONS,
    Reader,
    escape_glob_paths,
    percent_decode,
)

# Type inference patterns, narrowest type first. Integers that overflow 64 bits remain strings.
_TYPE_PATTERNS = {
    "int": r"[+-]?0*\d{1,10}",
    "bigint": r"[+-]?0*\d{1,19}",
    "string": r"[+-]?\d+",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]\d.*",
}


@dataclass(frozen=True)
class CsvFormat:
    """Format settings and readers for a feed's CSV files.

    Attributes:
        delimiter: Field separator.
        quote: Encloses fields that contain delimiters or line breaks.
        escape: Escapes a quote inside a quoted field. Set it to ``quote`` for doubled quotes.
        multi_line: Whether fields can span lines. If not, large files are read in parallel.
        flag_malformed: Whether to add a column that flags rows where a value fails to cast.
        options: Additional options for Spark's CSV reader.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    multi_line: bool = True
    flag_malformed: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, reader: Reader, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        """Read records with the given schema. Empty, missing and unparseable fields become null."""
        if not self.flag_malformed:
            return self._records(reader, paths, schema)
        # Cast explicitly, as Spark would also flag records with too few or too many fields.
        select_exprs, malformed_conditions = [], []
        for column in schema:
            quoted_name = quoted(column.name)
            cast_expr = f"try_cast({quoted_name} AS {type_sql(column.dataType)})"
            select_exprs.append(f"{cast_expr} AS {quoted_name}")
            malformed_conditions.append(
                f"{quoted_name} IS NOT NULL AND {cast_expr} IS NULL"
            )
        raw_df = self._records(reader, paths, build_string_schema(schema.names))
        return raw_df.selectExpr(
            *select_exprs,
            f"{' OR '.join(malformed_conditions)} AS {MALFORMED}",
            SOURCE_FILE,
        )

    def read_new(
        self,
        spark: SparkSession,
        files: Sequence[str],
        current_schema: StructType,
        num_declared: int,
        pinned_schema: StructType,
    ) -> DataFrame | None:
        """Read files with schema evolution, allowing new columns and wider types.

        The first ``num_declared`` columns keep their types. Additional fields are read only if the
        file's header names them. They use their type in ``pinned_schema`` if they have one. If not,
        they are strings when any column is declared, and inferred otherwise. Returns None if all
        the files are blank.
        """
        names = current_schema.fieldNames()
        files_by_width: dict[int, list[str]] = {}
        for file, line in _read_first_lines(spark, escape_glob_paths(files)).take(
            len(files)
        ):
            header = self._split(line)
            check_name_collisions(header)
            names.extend(map(sanitise, header[len(names) :]))
            files_by_width.setdefault(max(len(header), num_declared), []).append(file)
        if not files_by_width:
            return None
        check_name_collisions(names)

        def read_with_schema(schema: StructType) -> DataFrame:
            dfs = [
                self.read(
                    spark.read, escape_glob_paths(files_by_width[width]), schema[:width]
                )
                for width in sorted(files_by_width, reverse=True)
            ]
            return reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
            )

        undeclared_names = names[num_declared : max(files_by_width)]
        columns_to_infer = (
            []
            if num_declared
            else [name for name in undeclared_names if name not in pinned_schema.names]
        )
        inferred_fields = (
            _infer(
                read_with_schema(build_string_schema(names)),
                columns_to_infer,
                current_schema,
            )
            if columns_to_infer
            else []
        )
        fields_by_name = {
            column.name: column
            for column in (
                *build_string_schema(undeclared_names),
                *inferred_fields,
                *pinned_schema,
            )
        }
        return read_with_schema(
            StructType(
                [
                    *current_schema[:num_declared],
                    *map(fields_by_name.get, undeclared_names),
                ]
            )
        )

    def infer_schema(self, spark: SparkSession, folder: str) -> StructType:
        """Infer a schema, with sanitised names from the first header and types from all files."""
        first_file = _read_first_lines(spark, folder).first()
        if first_file is None:
            return StructType()
        first_header = self._split(first_file.line)
        positional_schema = build_string_schema(map(str, range(len(first_header))))
        inferred_fields = _infer(
            self.read(spark.read, folder, positional_schema),
            positional_schema.names,
            StructType(),
        )
        return StructType(
            [
                StructField(sanitise(name), f.dataType)
                for name, f in zip(first_header, inferred_fields)
            ]
        )

    def _records(
        self, reader: Reader, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        read_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
        records_df = (
            reader.options(**self._reader_options()).schema(read_schema).csv(paths)
        )
        # In multiline mode, Spark parses a whitespace-only line as a short record. It disallows
        # scanning only the corrupt record column, so the filter also references the first field.
        content_expr = (
            f"concat_ws('', {CORRUPT_RECORD}, string({quoted(schema[0].name)}))"
        )
        non_blank_df = records_df.filter(
            rf"{CORRUPT_RECORD} IS NULL OR {content_expr} RLIKE '\\S'"
        )
        return non_blank_df.selectExpr(f"* EXCEPT ({CORRUPT_RECORD})", SOURCE_FILE_EXPR)

    def _reader_options(self) -> dict[str, str]:
        return {
            **RECURSIVE_READ_OPTIONS,
            "header": "true",
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": str(self.multi_line),
            "timeZone": "UTC",
            **self.options,
            "columnNameOfCorruptRecord": CORRUPT_RECORD,
        }

    def _split(self, header: str) -> list[str]:
        escape = None if self.escape == self.quote else self.escape
        (names,) = csv.reader(
            [header], delimiter=self.delimiter, quotechar=self.quote, escapechar=escape
        )
        return [name or f"_c{position}" for position, name in enumerate(names)]


def query_in_place(
    spark: SparkSession, folder: str, fields: int | None = None
) -> DataFrame:
    """Read a folder's CSV files as string columns ``_c0``, ``_c1``, etc., with headers as rows.

    If ``fields`` is omitted, the column count comes from the first line that Spark reads.
    """
    schema = (
        build_string_schema([f"_c{position}" for position in range(fields)])
        if fields
        else None
    )
    return spark.read.options(**RECURSIVE_READ_OPTIONS).csv(folder, schema=schema)


def _read_first_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the first non-blank ``line`` of each ``file``, ordered by path."""
    return (
        spark.read.options(**RECURSIVE_READ_OPTIONS)
        .text(paths)
        .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS position"
        )
        .groupBy("file_path")
        .agg(*exprs("min_by(value, position) AS line"))
        .selectExpr(f"{percent_decode('file_path')} AS file", "line")
        .orderBy(*exprs("split(file, '/')"))
    )


def _infer(
    raw_df: DataFrame, column_names: Sequence[str], current_schema: StructType
) -> list[StructField]:
    """Infer the narrowest type for each string column that fits its values and any existing type.

    Spark's ``inferSchema`` is unsuitable: it infers an all-null column as string, which would widen
    an existing numeric column, and it treats the decimal comma in ``12,5`` as a thousands separator.
    """
    type_masks = raw_df.selectExpr(
        *(f"bit_or({_type_bit(quoted(name))})" for name in column_names)
    ).first()
    inferred_fields = []
    for name, mask in zip(column_names, type_masks):
        type_names = (
            type_name
            for bit, type_name in enumerate(_TYPE_PATTERNS)
            if (mask or 0) & 1 << bit
        )
        types = list(map(DataType.fromDDL, type_names))
        if name in current_schema.names:
            types.append(current_schema[name].dataType)
        inferred_fields.append(
            StructField(name, reduce(wider_type, types or [StringType()]))
        )
    return inferred_fields


def _type_bit(value_expr: str) -> str:
    """Build SQL for a value's narrowest type, as a bit flag in ``_TYPE_PATTERNS`` order."""
    type_bits = {
        type_name: 1 << position for position, type_name in enumerate(_TYPE_PATTERNS)
    }
    cases = []
    for type_name, pattern in _TYPE_PATTERNS.items():
        anchored_pattern = literal(rf"\A(?:{pattern})\z")
        condition = f"{value_expr} RLIKE {anchored_pattern} AND try_cast({value_expr} AS {type_name}) IS NOT NULL"
        cases.append(f"WHEN {condition} THEN {type_bits[type_name]}")
    return f"CASE WHEN {value_expr} IS NULL THEN 0 {' '.join(cases)} ELSE {type_bits['string']} END"
