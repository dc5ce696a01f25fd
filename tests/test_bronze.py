import os
from collections import Counter
from dataclasses import replace
from math import ceil

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.builders import day, create_df
from tests.support import assert_same_rows, reset_catalog, collect_sorted_rows, sql_rows
from tierflow.errors import CheckpointMissing
from tierflow.landing.inspection import (
    summarise_header_usage,
    classify_header_drift,
    profile_json_keys,
)
from tierflow.landing.queries import rate_limited_backfill
from tierflow.operators.schemas import build_string_schema
from tierflow.plans.bronze import load_bronze, build_load_log
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.feed import Feed
from tierflow.sources.files import SOURCE_FILE_EXPR, RECURSIVE_READ_OPTIONS
from tierflow.sources.json_files import JsonFormat
from tierflow.sources.recording import build_original_file_exprs, restore_files
from tierflow.storage.evolving import EvolvingTable
from tierflow.storage.filesystem import Location
from tierflow.streaming.runner import Trigger

CSV = Feed("things", CsvFormat())
JSON = Feed("things", JsonFormat())


@pytest.fixture
def load(lake, landing):
    def load_feed(feed, **kwargs):
        load_bronze(lake, feed, landing.source, day(0), **kwargs)
        return lake.bronze(feed).read().drop("ingestion_date")

    return load_feed


def test_each_run_loads_only_unprocessed_files(lake, landing):
    landing.text(CSV, "a.csv", "n (code),text", '004,"two', 'lines, \\"quoted\\""')
    load_bronze(lake, CSV, landing.source, day(0))
    reset_catalog(lake)
    old_file = landing.text(
        CSV, "later/b.csv", "n (code),text", "5", "", " \t", "6,x,surplus"
    )
    os.utime(old_file, (1e9, 1e9))
    for load_day in (1, 2):
        load_bronze(lake, CSV, landing.source, day(load_day))
    bronze_df = lake.spark.table(f"{lake.database}.bronze_things")
    assert bronze_df.dtypes == [
        ("n_code", "int"),
        ("text", "string"),
        ("ingestion_date", "date"),
    ]
    assert collect_sorted_rows(bronze_df) == [
        (4, 'two\nlines, "quoted"', day(0)),
        (5, None, day(1)),
        (6, "x", day(1)),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_skips_blank_lines_but_keeps_records_with_empty_fields(
    spark, landing, multi_line
):
    file = landing.text(CSV, "a.csv", "k,v", "  ", ",", '""', "", "x,1")
    df = CsvFormat(multi_line=multi_line).read(
        spark.read, str(file), build_string_schema("kv")
    )
    assert df.count() == 3
    assert collect_sorted_rows(df.select("k", "v")) == [
        ("x", "1"),
        (None, None),
        (None, None),
    ]


def test_fields_beyond_file_header_are_dropped(landing, load):
    landing.text(CSV, "a.csv", "k", "1")
    assert load(CSV).columns == ["k"]
    landing.text(CSV, "b.csv", "k", "2,surplus")
    landing.text(CSV, "c.csv", "k,risk (tier)", "3,low")
    assert load(CSV).columns == ["k", "risk_tier"]
    assert collect_sorted_rows(load(CSV)) == [(1, None), (2, None), (3, "low")]


def test_csv_types_widen_for_values_but_not_for_empty_columns(landing, load):
    landing.text(CSV, "a.csv", "k,v", "1,2")
    load(CSV)
    landing.text(CSV, "b.csv", "k,v", "1.5,")
    landing.text(CSV, "blank.csv", "")
    bronze_df = load(CSV)
    assert bronze_df.dtypes == [("k", "double"), ("v", "int")]
    assert_same_rows(collect_sorted_rows(bronze_df), [(1.0, 2), (1.5, None)])


@pytest.mark.parametrize("feed, lines", [(CSV, ["k", "1"]), (JSON, ['{"k": 1}'])])
def test_file_names_are_not_treated_as_globs(landing, load, feed, lines):
    for name in ("a [1].txt", "a 1.txt", "b*{x}+50%.txt"):
        landing.text(feed, name, *lines)
    assert collect_sorted_rows(load(feed).select("k")) == [(1,)] * 3


@pytest.mark.parametrize(
    "feed, lines",
    [(CSV, ["fee due,fee (due)", "1,2"]), (JSON, ['{"a b": 1, "a_b": 2}'])],
)
def test_load_fails_on_column_name_collision(landing, load, feed, lines):
    landing.text(feed, "a.txt", *lines)
    with pytest.raises(StreamingQueryException, match="ColumnClash"):
        load(feed)


def test_load_fails_on_missing_source_directory(load):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(CSV)


def test_only_type_mismatches_are_flagged_as_malformed(landing, load):
    csv_format = CsvFormat(delimiter=";", flag_malformed=True)
    feed = Feed("things", csv_format, schema="id bigint, amount double", evolve=False)
    landing.text(feed, "a.csv", "id;amount", "1;12,5", "2.5;3", "3", "4;-1.5;more")
    expected = [(1, None, True), (None, 3.0, True), (3, None, False), (4, -1.5, False)]
    assert_same_rows(collect_sorted_rows(load(feed)), expected)


def test_double_quote_escaping_preserves_backslashes(landing, load):
    feed = Feed("things", CsvFormat(escape='"'))
    landing.text(feed, "a.csv", 'k,"the ""text"""', '1," say ""hi"", C:\\"')
    bronze_df = load(feed)
    assert (bronze_df.columns, collect_sorted_rows(bronze_df)) == (
        ["k", 'the_"text"'],
        [(1, ' say "hi", C:\\')],
    )


def test_corrupt_json_records_are_preserved_verbatim(landing, load):
    # Synthetic corrupt records, typical of an interrupted export.
    corrupt_lines = ['{"k": 2, "v', "retrying", "{'k': 3}", '{"k": NaN}']
    corrupt_lines += ['{"k": 4} ok', '{"k": 5}{"k": 6}', '{"k": 7}]', "[8]"]
    landing.text(JSON, "a.json", ' {"k": 1} ', "", " \t", *corrupt_lines)
    bronze_df = load(replace(JSON, schema="k bigint"))
    assert_same_rows(
        collect_sorted_rows(bronze_df),
        [(1, None), *((None, line) for line in corrupt_lines)],
    )


def test_json_keys_are_read_by_source_name_as_schema_evolves(landing, load):
    records = [
        {"terminal": 41, "fee (local)": None},
        {"terminal": 42, "fee (local)": 2},
        {"fee (local)": 2.5, "terminal": "T-9"},
    ]
    for i, record in enumerate(records):
        landing.json(JSON, f"{i}.json", record)
        bronze_df = load(JSON)
    expected = [("41", None), ("42", 2.0), ("T-9", 2.5)]
    assert collect_sorted_rows(bronze_df.select("terminal", "fee_local")) == expected


def test_rate_limited_backfill_resumes_after_failure(lake, landing, load, monkeypatch):
    feed = replace(JSON, trace_files=True)
    for i in range(5):
        landing.json(feed, f"{i}.json", {"k": i})
    original_append = EvolvingTable.append

    def fail_after_second_batch(table, label, df):
        original_append(table, label, df)
        assert not label.endswith("1"), "made-up failure"

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(EvolvingTable, "append", fail_after_second_batch)
        load(feed, trigger=Trigger(max_files=2))
    bronze_df = load(feed, trigger=Trigger(max_files=2))
    assert collect_sorted_rows(bronze_df.select("k")) == [(n,) for n in range(5)]
    assert collect_sorted_rows(
        build_load_log(bronze_df).groupBy("_batch_no").count()
    ) == [(0, 2), (1, 2), (2, 1)]


def test_backfill_logs_every_recorded_file(spark, recording):
    log_rows = collect_sorted_rows(rate_limited_backfill(spark, recording))
    per_file_sql = """SELECT file_name, landed_on, count(*), count(*) - count(j)
        FROM json_lines GROUP BY ALL"""
    assert_same_rows(
        [row[:4] for row in log_rows], sql_rows(recording, "json_lines", per_file_sql)
    )
    files_per_batch = Counter(row[4] for row in log_rows)
    assert sorted(files_per_batch) == list(range(len(files_per_batch)))
    assert max(files_per_batch.values()) == ceil(len(log_rows) / 4)


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    lake, landing, load, tmp_path
):
    landing.text(CSV, "a.csv", "k", "1")
    load(CSV)
    os.rename(lake.bronze(CSV).checkpoint.uri, tmp_path / "mislaid")
    with pytest.raises(CheckpointMissing):
        load(CSV)


def test_restored_files_preserve_names_and_headers(spark, tmp_path):
    schema = "file_name string, landed_on date, header_text string, record_text string"
    records = [("a+b %/c.csv", day(0), "h", "1")] * 2 + [
        ("a+b %/c.csv", day(0), "g", "2")
    ]
    records += [("_hidden", day(1), "h", "3")]
    output_dir = Location(spark, str(tmp_path / "files"))
    assert list(restore_files(create_df(spark, schema, *records), output_dir)) == [
        day(0),
        day(1),
    ]
    files_df = spark.read.options(**RECURSIVE_READ_OPTIONS).text(
        output_dir.uri, wholetext=True
    )
    restored_df = files_df.selectExpr("*", SOURCE_FILE_EXPR).selectExpr(
        *build_original_file_exprs("_source_file"), "value"
    )
    assert collect_sorted_rows(restored_df) == [
        ("_hidden", day(1), "h\n3\n"),
        ("a+b %/c.csv", day(0), "g\n2\n"),
        ("a+b %/c.csv", day(0), "h\n1\n1\n"),
    ]


def test_header_drift_is_classified_against_first_header(spark):
    expected = {
        "id,full name": "same",
        '"id",full (name)': "same",
        'id,full name,"a,b"': "extended",
        "full name,id": "reordered",
        "id,full name,ID": "clash",
        "Id,full name": "different",
        "id": "different",
    }
    files = [("a.csv", day(i), header) for i, header in enumerate(expected)]
    archive_df = create_df(
        spark, "file_name string, landed_on date, header_text string", *files
    )
    drift_df = classify_header_drift(
        summarise_header_usage(archive_df, "things", CsvFormat())
    )
    assert (
        dict(collect_sorted_rows(drift_df.select("header_text", "verdict"))) == expected
    )


def test_json_keys_are_profiled_exactly(spark):
    lines = [
        '{"a": 1, "A": 1.0, "b (c)": "", "n": null}',
        '{"a": 2, "A": 2, "b (c)": 3}',
        "{",
    ]
    assert collect_sorted_rows(
        profile_json_keys(create_df(spark, "value string", *zip(lines)))
    ) == [
        ("A", "A", "double", 2),
        ("_corrupt_record", "_corrupt_record", "string", 1),
        ("a", "a", "bigint", 2),
        ("b (c)", "b_c", "string", 2),
        ("n", "n", "string", 0),
    ]
