"""Test data builders. All people, accounts and payments are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import count
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierflow.landing.feeds import PARTNER_PAYMENTS
from tierflow.operators.cleaning import clean_and_deduplicate
from tierflow.plans.feeds import COUNTRIES, CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.sources.feed import Feed

BASE_TIME = datetime(2023, 12, 25)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
}
_load_counter = count()


def day(offset: int) -> date:
    return BASE_TIME.date() + timedelta(offset)


def timestamp_at(seconds: int) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def feed_timestamp_at(seconds: int) -> str:
    """Return ``BASE_TIME`` plus ``seconds`` in the source feeds' timestamp format."""
    return f"{timestamp_at(seconds):%m-%d-%Y %H:%M:%S}"


def arrow_table(rows: list[tuple | dict], schema: str) -> pa.Table:
    fields = dict(column.split() for column in schema.split(","))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, *rows: tuple | dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(rows), schema))


def payment(payment_id: int, at: int = 0, **overrides) -> dict:
    defaults = {
        "id": payment_id,
        "customer_id": 1,
        "kind": "transfer",
        "amount": 10.0,
        "event_date": feed_timestamp_at(at),
        "accountOrig": "A1",
        "accountDest": "A2",
        "countryOrig": "XAA",
        "countryDest": "XBB",
        "oldBalanceOrig": 100.0,
        "newBalanceOrig": 90.0,
        "oldBalanceDest": 0.0,
        "newBalanceDest": 0.0,
        "memo": "",
    }
    return defaults | overrides


def report(payment_id: int, is_fraud: int, at: int = 0) -> dict:
    return {
        "id": payment_id,
        "is_fraud": is_fraud,
        "report_date": feed_timestamp_at(at),
    }


def customer(customer_id: int, **overrides) -> dict:
    defaults = {
        "id": customer_id,
        "full_name": "Ona Velt",
        "email": f"c{customer_id}@mail.test",
        "address": f"{customer_id} Mill Lane",
        "country": "XAA",
        "age_group": 3,
        "credit": 500.0,
        "status": "active",
        "creation_date": feed_timestamp_at(0),
        "last_activity_date": feed_timestamp_at(0),
    }
    return defaults | overrides


def clean_payments(spark: SparkSession, *payments: dict) -> DataFrame:
    return clean_and_deduplicate(create_df(spark, TRANSACTIONS.schema, *payments))


def add_to_bronze(lake: Lakehouse, feed: Feed, ingestion_day: int, *rows: dict) -> None:
    dated_rows = [row | {"ingestion_date": day(ingestion_day)} for row in rows]
    batch_df = create_df(lake.spark, f"{feed.schema}, ingestion_date date", *dated_rows)
    lake.bronze(feed).append(f"load-{next(_load_counter)}", batch_df)


class LandingZone:
    """A landing directory that tests write source files to."""

    def __init__(self, root: Path):
        self.root = root
        self.source = str(root)

    def text(self, feed: Feed, filename: str, *lines: str) -> Path:
        path = self.root / feed.folder_name / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}")
        temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return temp_path.rename(path)

    def json(self, feed: Feed, filename: str, *records: dict) -> Path:
        return self.text(feed, filename, *map(json.dumps, records))

    def csv(self, feed: Feed, filename: str, *records: dict) -> Path:
        lines = (",".join(map(str, record.values())) for record in records)
        return self.text(feed, filename, ",".join(records[0]), *lines)


def write_edge_case_recording(output_dir: Path, seed: int = 7) -> str:
    """Write low-cardinality bronze tables with many ties, boundary values and hot keys."""
    rng = random.Random(seed)
    codes = ["XAA", "XAA", "XBB", "XCC", "xaa", "", "004", "É/=%"]
    amounts = [0.0, -0.0, 0.004, 9.0, 8.99, 10.0, 10.0, 10.005, -5.0, 1e9, nan]
    offsets = [0, 0, 1, 299, 300, 600, 1_800, 1_801, 3_600, 3_601, 86_399]
    timestamps = [
        feed_timestamp_at(days * 86_400 + offset)
        for days in (0, 1, 2, 8, 15)
        for offset in offsets
    ]
    timestamps += ["", "soon", "02-30-2024 09:00:00"]
    accounts = ["A0", "A0", "A0", *(f"A{n}" for n in range(1, 7)), "", "𝒜", "ｚ"]
    domains = {
        TRANSACTIONS.name: [
            range(300),
            [1, 1, 1, 1, 2, 3, 4, 5, 6, 99],
            ["transfer", "transfer", "cash_out", "Transfer", ""],
            amounts,
            timestamps,
            *[accounts] * 2,
            *[codes] * 2,
            *[amounts] * 4,
            ["", " #2", "two\nlines", "NaN"],
        ],
        FRAUD_REPORTS.name: [range(-10, 150), [0, 0, 0, 1, 2, -1], timestamps],
        CUSTOMERS.name: [
            [1, 1, 1, *range(2, 12)],
            ["Ona Velt"],
            [
                "",
                " ",
                "a@mail.test",
                " A@MAIL.TEST",
                "É@mail.test",
                "é@mail.test",
                "b@mail.test",
            ],
            [
                "",
                "a@mail.test",
                "1 Mill Lane",
                "1 MILL LANE ",
                "2 Mill Lane",
                "3 Mill Lane",
            ],
            ["XAA"],
            [3],
            [0.0, nan],
            ["active", "active", "dormant", "closed"],
            [feed_timestamp_at(0)] * 9 + ["never"],
            [feed_timestamp_at(0), feed_timestamp_at(1)],
        ],
        COUNTRIES.name: [
            ["Aria", "Brel"],
            codes,
            range(14),
            [0.0, 48.5, nan],
            [0.0, 180.0],
        ],
        PARTNER_PAYMENTS.name: [
            range(900),
            [None] * 300 + list(range(-10, 100)),
            *[accounts[:5]] * 2,
            amounts,
            timestamps,
        ],
    }
    sizes = [
        (TRANSACTIONS, 900),
        (FRAUD_REPORTS, 200),
        (CUSTOMERS, 250),
        (COUNTRIES, 60),
    ]
    for feed, size in [*sizes, (PARTNER_PAYMENTS, 1200)]:
        rows = [
            [rng.choice(domain) for domain in domains[feed.name]] for _ in range(size)
        ]
        for row in rng.sample(rows[1:], size // 10):
            col_index = rng.randrange(len(row))
            row[col_index] = (
                rng.choice(["#tag", None]) if isinstance(row[col_index], str) else None
            )
        rows += rng.choices(rows, k=size // 2) + [rows[0]] * (size // 2)
        dated_rows = [
            (*row, day(rng.choice([0, 1, 2, 6, 7, 13, 14, 20]))) for row in rows
        ]
        table = arrow_table(dated_rows, f"{feed.schema}, ingestion_date date")
        pq.write_table(table, output_dir / f"raw_{feed.name}.parquet")
    fix_domains = [
        [*codes, None],
        [*codes, None],
        [True, True, True, False, None],
        [day(0), day(1)],
    ]
    fix_rows = [tuple(map(rng.choice, fix_domains)) for _ in range(30)]
    schema = "wrong_code string, right_code string, approved boolean, decided_on date"
    pq.write_table(
        arrow_table(fix_rows, schema), output_dir / "country_code_fixes.parquet"
    )
    return str(output_dir)
