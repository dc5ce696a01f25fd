from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.builders import day, create_df
from tests.support import collect_sorted_rows
from tierflow.errors import ColumnClash
from tierflow.functions.names import check_name_collisions, sanitise
from tierflow.operators.cleaning import (
    DIMENSION,
    LENIENT,
    STRICT,
    clean_and_deduplicate,
    clean_with_first_day,
)
from tierflow.plans.silver import with_balance_changes

TEXT = "01-02-2024 03:04:05"
TIME = datetime(2024, 1, 2, 3, 4, 5)


def test_sanitise_changes_only_spaces_and_parentheses():
    assert sanitise("AGE BAND (Code) a.b") == "AGE_BAND_Code_a.b"


@pytest.mark.parametrize("names", [["a b", "a_b"], ["fee (due)", "Fee due"]])
def test_collision_error_reports_both_column_names(names):
    with pytest.raises(ColumnClash) as exc_info:
        check_name_collisions(["other", *names])
    assert str(names) in str(exc_info.value)


def test_markers_are_matched_without_trimming_and_nulls_follow_policy(spark):
    df = create_df(spark, "v string", ("a",), ("#x",), (" #x",), ("",), (None,))
    assert set(collect_sorted_rows(clean_and_deduplicate(df))) == {
        ("a",),
        (" #x",),
        ("",),
    }
    assert set(collect_sorted_rows(clean_and_deduplicate(df, LENIENT))) == {
        ("a",),
        (" #x",),
        ("",),
        (None,),
    }


def test_lenient_rules_fill_missing_numbers_but_require_country(spark):
    schema = "country string, i int, d double, s string, b boolean"
    df = create_df(
        spark, schema, ("X", None, float("nan"), None, None), (None, 1, 1.0, "s", True)
    )
    cleaned_df = clean_and_deduplicate(df, LENIENT)
    assert collect_sorted_rows(cleaned_df) == [("X", 0, 0.0, None, None)]
    assert cleaned_df.dtypes == df.dtypes


def test_optional_column_allows_nulls_but_not_markers(spark):
    df = create_df(spark, "id int, tier string", (1, None), (2, "#tag"), (None, "low"))
    assert collect_sorted_rows(
        clean_and_deduplicate(df, replace(STRICT, optional=("tier",)))
    ) == [(1, None)]


def test_date_columns_are_detected_by_name_unless_configured(spark):
    schema = "creation_date string, updated_by string, creationDate string, date date, dates int"
    df = create_df(spark, schema, (TEXT, TEXT, TEXT, date(2024, 1, 2), 5))
    assert collect_sorted_rows(clean_and_deduplicate(df)) == [
        (TIME, TIME, TEXT, datetime(2024, 1, 2), 5)
    ]
    rules = replace(STRICT, date_columns=("creationDate",))
    assert collect_sorted_rows(clean_and_deduplicate(df, rules)) == [
        (TEXT, TEXT, TIME, date(2024, 1, 2), 5)
    ]


def test_invalid_dates_drop_dimension_rows_but_not_fact_rows(spark):
    invalid_dates = [
        "",
        "1-2-2024 03:04:05",
        "02-30-2024 09:00:00",
        "01-02-2024 24:00:00",
        f"{TEXT} ",
    ]
    invalid_dates += ["01-02-+12024 03:04:05", "2024-01-02T03:04:05"]
    df = create_df(spark, "id int, event_date string", *enumerate(invalid_dates))
    assert collect_sorted_rows(clean_and_deduplicate(df)) == [
        (n, None) for n in range(len(invalid_dates))
    ]
    assert collect_sorted_rows(clean_and_deduplicate(df, DIMENSION)) == []


def test_missing_id_column_falls_back_to_numeric_code(spark):
    assert collect_sorted_rows(
        clean_and_deduplicate(create_df(spark, "numeric_code int", (4,)))
    ) == [(4, 4)]
    assert collect_sorted_rows(
        clean_and_deduplicate(create_df(spark, "numeric_code int, id int", (4, 9)))
    ) == [(4, 9)]


def test_deduplicates_after_cleaning_and_keeps_earliest_ingestion_date(spark):
    duplicates = [(float("nan"), day(3)), (0.0, day(1)), (-0.0, day(2))]
    df = create_df(spark, "a.b double, ingestion_date date", *duplicates)
    assert collect_sorted_rows(clean_with_first_day(df)) == [(0.0, day(1))]


def test_rows_are_not_filtered_on_nested_values(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, array('#x')), (1, NULL), (1, NULL) AS t(id, tags)"
    )
    assert collect_sorted_rows(clean_and_deduplicate(df)) == [(1, None), (1, ["#x"])]


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_and_deduplicate(
        create_df(spark, "n int, event_date string", (None, TEXT), (1, "soon")), LENIENT
    )
    assert collect_sorted_rows(
        clean_and_deduplicate(cleaned_df, LENIENT)
    ) == collect_sorted_rows(cleaned_df)


def test_balance_changes_cast_strings_and_return_null_if_invalid(spark):
    balance_columns = [
        "oldBalanceOrig",
        "newBalanceOrig",
        "oldBalanceDest",
        "newBalanceDest",
    ]
    df = create_df(
        spark,
        ", ".join(f"{name} string" for name in balance_columns),
        ("0.25", "1.5", "12,5", "3"),
    )
    assert collect_sorted_rows(with_balance_changes(df).drop(*balance_columns)) == [
        (1.25, None)
    ]
