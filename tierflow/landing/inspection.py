"""Profile landed files before ingestion."""

import re

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.names import sanitise_sql
from tierflow.functions.sql import exprs, literal
from tierflow.functions.text import ascii_lower
from tierflow.operators.audit_columns import CORRUPT_RECORD, SOURCE_FILE
from tierflow.operators.joins import join_skewed
from tierflow.operators.schemas import conform_to_schema
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.files import SOURCE_FILE_EXPR, RECURSIVE_READ_OPTIONS
from tierflow.sources.json_files import JsonFormat, is_valid_json
from tierflow.storage.scratch import materialise

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_FILE_REPORT_SCHEMA = f"""{SOURCE_FILE} string, header_text string, verdict string, record_count bigint,
    short_records bigint, long_records bigint, marker_records bigint, corrupt_records bigint"""


def inspect_folder(
    spark: SparkSession, folder: str, file_format: CsvFormat | JsonFormat
) -> DataFrame:
    """Return one report row per file under a folder, without ingesting or modifying anything.

    For CSV, each header is compared with that of the first file in path order, and records count
    as short or long relative to their own file's header. For JSON, invalid lines count as
    corrupt. The report is based on the files alone.
    """
    lines_df = spark.read.options(**RECURSIVE_READ_OPTIONS).text(folder)
    if isinstance(file_format, JsonFormat):
        non_blank = r"value RLIKE r'\S'"
        corrupt_count = (
            f"count_if({non_blank} AND NOT {is_valid_json('value')}) AS corrupt_records"
        )
        counts = exprs(f"count_if({non_blank}) AS record_count", corrupt_count)
        return conform_to_schema(
            lines_df.groupBy(*exprs(SOURCE_FILE_EXPR)).agg(*counts), _FILE_REPORT_SCHEMA
        )
    file_stats_df = materialise(
        _count_records(_parse_csv_records(lines_df, file_format))
    )
    totals = ["count(*) AS file_count", "sum(record_count) AS record_count"]
    headers_df = file_stats_df.groupBy("header_text").agg(
        *exprs(f"min(split({SOURCE_FILE}, '/')) AS first_file", *totals)
    )
    drift_df = classify_header_drift(
        headers_df.selectExpr(
            "'' AS feed", "*", f"{_header_names_sql(file_format)} AS names"
        )
    )
    verdicts_df = drift_df.select("header_text", "verdict")
    return conform_to_schema(
        join_skewed(file_stats_df, verdicts_df, "header_text"), _FILE_REPORT_SCHEMA
    )


def summarise_header_usage(
    archive_df: DataFrame, feed: str, csv: CsvFormat
) -> DataFrame:
    """Return each distinct header's sanitised names, first file, and file and record counts."""
    file_counts_df = archive_df.groupBy("header_text", "landed_on", "file_name").count()
    headers_df = file_counts_df.groupBy("header_text").agg(
        *exprs(
            "min(struct(landed_on, file_name)) AS first_file",
            "count(*) AS file_count",
            "sum(count) AS record_count",
        )
    )
    return headers_df.selectExpr(
        f"{literal(feed)} AS feed", "*", f"{_header_names_sql(csv)} AS names"
    )


def classify_header_drift(usage_df: DataFrame) -> DataFrame:
    """Classify each header against its feed's baseline, the first header delivered.

    Fields are mapped by position, so only ``same`` and ``extended`` headers load correctly.
    """
    baselines_df = usage_df.groupBy("feed").agg(
        *exprs("min_by(names, struct(first_file, header_text)) AS baseline")
    )
    lowercase_names = f"transform(names, name -> {ascii_lower('name')})"
    verdict_expr = f"""CASE
        WHEN size(array_distinct({lowercase_names})) < size(names) THEN 'clash'
        WHEN names = baseline THEN 'same'
        WHEN slice(names, 1, size(baseline)) = baseline THEN 'extended'
        WHEN sort_array(names) = sort_array(baseline) THEN 'reordered'
        ELSE 'different' END"""
    return join_skewed(usage_df, baselines_df, "feed").selectExpr(
        "feed",
        "header_text",
        f"{verdict_expr} AS verdict",
        "file_count",
        "record_count",
    )


def profile_json_keys(lines_df: DataFrame) -> DataFrame:
    """Return each top-level JSON key with its inferred type and non-null row count.

    Invalid lines count under ``_corrupt_record``, and valid non-object lines contribute no keys.
    Unlike Spark's schema inference, this handles duplicate keys and keys that differ only in case.
    """
    # Values are parsed as strings, so prefix every JSON string first to distinguish "12" from 12.
    prefixed_json = f"""regexp_replace(value, {literal(_JSON_STRING)}, '"s$1"')"""
    corrupt_placeholder = literal(f'{{"s{CORRUPT_RECORD}": "s"}}')
    map_expr = f"from_json(if({is_valid_json('value')}, {prefixed_json}, {corrupt_placeholder}), 'map<string, string>')"
    type_expr = r"""CASE
        WHEN entry.value LIKE 's%' THEN 'string' WHEN entry.value LIKE '{%' THEN 'struct'
        WHEN entry.value LIKE '[%' THEN 'array' WHEN entry.value IN ('true', 'false') THEN 'boolean'
        WHEN entry.value RLIKE r'^-?\d+$' THEN 'bigint' WHEN entry.value != '' THEN 'double' END"""
    to_typed_entry = (
        f"entry -> struct(substr(entry.key, 2) AS key, {type_expr} AS kind)"
    )
    # Nulls sort first, so a key's last entry in a line shows whether it has a non-null value.
    non_null_count = "count_if(kind IS NOT NULL AND NOT get(entries, place + 1).key <=> key) AS filled_rows"
    key_stats_df = (
        lines_df.selectExpr(
            f"sort_array(transform(map_entries({map_expr}), {to_typed_entry})) AS entries"
        )
        .selectExpr("entries", "posexplode_outer(entries) AS (place, entry)")
        .selectExpr("entries", "place", "entry.*")
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*exprs("sort_array(collect_set(kind)) AS kinds", non_null_count))
    )
    return key_stats_df.selectExpr(
        "key AS field_name",
        f"{sanitise_sql('key')} AS column_name",
        """CASE WHEN size(kinds) = 1 THEN kinds[0]
            WHEN kinds = array('bigint', 'double') THEN 'double'
            ELSE 'string' END AS data_type""",
        "filled_rows",
    )


def _parse_csv_records(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return each non-blank record's ``first_line``, ``fields`` count and ``marker`` flag.

    Spark's CSV reader can't distinguish an empty field from a missing one, so this parses raw
    lines, using a running quote count per file to detect continuation lines. As during ingestion,
    each file is processed by a single task.
    """
    delimiter, quote, escape = map(re.escape, (csv.delimiter, csv.quote, csv.escape))
    escape_pattern = literal(f"{escape}[{escape}{quote}]")
    quoted_pattern = literal(f"{quote}(#?)[^{quote}]*{quote}?")

    def build_line_stats_expr(line_expr: str) -> str:
        masked_line = f"regexp_replace({line_expr}, {quoted_pattern}, '$1x')"
        marker_expr = f"{masked_line} RLIKE {literal(f'(^|{delimiter})#')} AS marker"
        return f"struct(regexp_count({masked_line}, {literal(delimiter)}) AS delimiters, {marker_expr})"

    running_window = f"OVER (PARTITION BY {SOURCE_FILE} ORDER BY place)"
    return (
        lines_df.filter(r"value RLIKE r'\S'")
        .selectExpr(
            SOURCE_FILE_EXPR,
            "value",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            f"regexp_replace(value, {escape_pattern}, 'x') AS plain",
        )
        .selectExpr("*", f"regexp_count(plain, {literal(quote)}) AS quotes")
        .selectExpr(
            "*",
            f"(sum(quotes) {running_window} - quotes) % 2 = 1 AND {csv.multi_line} AS goes_on",
        )
        .selectExpr(
            SOURCE_FILE,
            f"count_if(NOT goes_on) {running_window} AS number",
            "if(goes_on, NULL, value) AS first_line",
            build_line_stats_expr(
                f"if(goes_on, {literal(csv.quote + 'x')} || plain, plain)"
            )
            + " AS shape",
        )
        .groupBy(SOURCE_FILE, "number")
        .agg(
            *exprs(
                "max(first_line) AS first_line",
                "sum(shape.delimiters) + 1 AS fields",
                "any(shape.marker) AS marker",
            )
        )
    )


def _count_records(records_df: DataFrame) -> DataFrame:
    header_width = (
        f"first(fields) OVER (PARTITION BY {SOURCE_FILE} ORDER BY number) AS width"
    )
    return (
        records_df.selectExpr("*", header_width)
        .groupBy(SOURCE_FILE)
        .agg(
            *exprs(
                "min_by(first_line, number) AS header_text",
                "count(*) - 1 AS record_count",
                "count_if(fields < width) AS short_records",
                "count_if(fields > width) AS long_records",
                "count_if(marker AND number > 1) AS marker_records",
            )
        )
    )


def _header_names_sql(csv: CsvFormat) -> str:
    """Return SQL that splits ``header_text`` into sanitised column names."""
    delimiter, quote, escape = map(re.escape, (csv.delimiter, csv.quote, csv.escape))
    field_pattern = (
        f"({quote}(?:{escape}{quote}|[^{quote}])*{quote}|[^{delimiter}]*){delimiter}"
    )
    fields_expr = f"regexp_extract_all(header_text || {literal(csv.delimiter)}, {literal(field_pattern)}, 1)"
    unquoted_field = f"regexp_replace(field, {literal(f'^{quote}(.*){quote}$')}, '$1')"
    return f"transform({fields_expr}, field -> {sanitise_sql(unquoted_field)})"
