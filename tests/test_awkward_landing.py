"""Test every landing query on edge-case files against hand-computed expected rows.

All records, including the malformed ones, are synthetic.
"""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.builders import arrow_table, customer, day, payment, feed_timestamp_at
from tests.support import assert_same_rows, collect_sorted_rows
from tierflow.landing import queries
from tierflow.registry import all_queries

FIRST, SECOND = day(0), day(1)
CUSTOMERS_HEADER = ",".join(customer(1))
PARTNER_HEADER = "id;customer id;amount;event date;oldOrig;newOrig;oldDest;newDest"
INDICATORS_HEADER = (
    "MEASURE (CODE),MEASURE (LABEL),MEASURE (LINK),YEAR (CODE),YEAR (LABEL),COUNTRY (CODE),"
    "COUNTRY (LABEL),AGE BAND (CODE),SEX (CODE),Shown Value,Exact Value,Low,High,Remarks"
)


def customer_csv_line(customer_id, *extra_fields):
    return ",".join([*map(str, customer(customer_id).values()), *extra_fields])


CSV_FILES = {
    "countries": [(FIRST, "country,numeric code", ['"Aria, North",004'])],
    "customers": [
        (FIRST, CUSTOMERS_HEADER, [customer_csv_line(1, "surplus")]),
        (
            SECOND,
            f"{CUSTOMERS_HEADER},risk (tier)",
            [customer_csv_line(2, "01"), customer_csv_line(3, "2.50")],
        ),
    ],
    "fraud_reports": [
        (FIRST, "id,is_fraud,report_date", ["1,1,", "2", "3,0,x,y"]),
        (SECOND, "is_fraud,id,report_date", ['0,4,"#tag"']),
    ],
    "partner_transactions": [
        (
            FIRST,
            PARTNER_HEADER,
            [f"1;2;3.5;{feed_timestamp_at(0)};10;6.5;n/a;0", "#id;;;;;;;", " "],
        ),
    ],
    "indicators": [
        (FIRST, INDICATORS_HEADER, ["M,,,2020,,,,004,1e3,1.50,,1,2,"]),
        (
            SECOND,
            INDICATORS_HEADER,
            ["#code", 'N,"a \\",\n\n#b",,2020.5,,,,007,2,10,,,x,'],
        ),
    ],
}
JSON_FILES = {
    FIRST: [
        json.dumps(payment(1) | {"terminal": 12}),
        '{"terminal":1.5} junk',
        *["[1,2]", "42", "null", "nope", " ", '{"id":2}]'],
    ],
    SECOND: ['{"id":3,"x":1,"x":2,"terminal":"007","fee (local)":2}'],
}

# Query name -> (columns to select, filter condition, expected rows).
EXPECTED = {
    "bronze_indicators": (
        "MEASURE_CODE YEAR_CODE AGE_BAND_CODE SEX_CODE Shown_Value High",
        "true",
        [
            ("M", 2020, "004", "1e3", "1.50", 2.0),
            ("N", None, "007", "2", "10", None),
            ("#code", None, None, None, None, None),
        ],
    ),
    "silver_indicators": (
        "MEASURE_LABEL YEAR_CODE AGE_BAND_CODE SEX_CODE Shown_Value High",
        "true",
        [
            (None, 2020, "004", "1e3", "1.50", 2.0),
            ('a ",\n\n#b', 0, "007", "2", "10", 0.0),
        ],
    ),
    "csv_schema_growth": ("id risk_tier", "true", [(1, None), (2, "01"), (3, "2.50")]),
    "silver_rebuild_new_column": (
        "id risk_tier",
        "true",
        [(1, None), (2, "01"), (3, "2.50")],
    ),
    "csv_schema_inference": (
        "column_name data_type",
        "feed = 'countries'",
        [("country", "string"), ("numeric_code", "int")],
    ),
    "csv_header_drift": (
        "feed verdict record_count",
        "verdict != 'same'",
        [("customers", "extended", 2), ("fraud_reports", "reordered", 1)],
    ),
    "csv_declared_schema_load": (
        "id amount oldBalanceDest malformed",
        "true",
        [(1, 3.5, None, True), (None, None, None, True)],
    ),
    "text_balance_deltas": ("id diffOrig diffDest", "true", [("1", -3.5, None)]),
    "raw_csv_query": (
        "_c0 _c1 _c2",
        "_c0 NOT LIKE 'i%'",
        [("1", "1", None), ("2", None, None), ("3", "0", "x"), ("0", "4", "#tag")],
    ),
    "raw_json_query": (
        "kind row_count amount_sum",
        "true",
        [("transfer", 1, 10.0), (None, 1, None)],
    ),
    "json_nested_cleaning": ("id device_channel tags", "true", [(1, None, None)]),
    "json_schema_growth": (
        "id fee_local terminal",
        "true",
        [(1, None, "12"), (3, 2.0, "007")],
    ),
    "json_schema_inference": (
        "field_name data_type filled_rows",
        "field_name IN ('id', 'x', 'terminal', 'amount', '_corrupt_record')",
        [
            ("id", "bigint", 2),
            ("x", "bigint", 1),
            ("terminal", "string", 2),
            ("amount", "double", 1),
            ("_corrupt_record", "string", 3),
        ],
    ),
    "rate_limited_backfill": (
        "landed_on row_count corrupt_rows",
        "true",
        [(FIRST, 7, 3), (SECOND, 1, 0)],
    ),
    "landing_folder_inspection": (
        "feed verdict record_count short_records long_records marker_records corrupt_records",
        "true",
        [
            ("countries", "same", 1, 0, 0, 0, None),
            ("customers", "same", 1, 0, 1, 0, None),
            ("customers", "extended", 2, 0, 0, 0, None),
            ("fraud_reports", "same", 3, 1, 1, 0, None),
            ("fraud_reports", "reordered", 1, 0, 0, 1, None),
            ("partner_transactions", "same", 2, 0, 0, 1, None),
            ("indicators", "same", 1, 0, 0, 0, None),
            ("indicators", "same", 2, 1, 0, 1, None),
            ("transactions", None, 7, None, None, None, 3),
            ("transactions", None, 1, None, None, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    metadata_schema = "file_name string, landed_on date"
    for feed, files in CSV_FILES.items():
        rows = [
            ("a.csv", landed_on, header, record)
            for landed_on, header, records in files
            for record in records
        ]
        table = arrow_table(
            rows, f"{metadata_schema}, header_text string, record_text string"
        )
        pq.write_table(table, landing_dir / f"landing_{feed}.parquet")
    lines = [
        ("a.json.gz", landed_on, line)
        for landed_on in JSON_FILES
        for line in JSON_FILES[landed_on]
    ]
    table = arrow_table(lines, f"{metadata_schema}, line_text string")
    pq.write_table(table, landing_dir / "landing_transactions.parquet")

    def run_query(name):
        columns, condition, _ = EXPECTED[name]
        result_df = all_queries()[name](spark, str(landing_dir))
        return collect_sorted_rows(result_df.filter(condition).select(columns.split()))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][2])


def test_all_landing_queries_are_covered():
    landing_queries = {
        name
        for name, query in all_queries().items()
        if query.__module__ == queries.__name__
    }
    assert landing_queries <= set(EXPECTED)
