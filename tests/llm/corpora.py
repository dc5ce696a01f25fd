"""Test corpus builders. All texts are synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "size digest kept score ids start copy leaf count document language shard".split()
)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One short text."),
    (4, "One short text."),
    (4, "The same id with another text"),
    (None, "A text without an id"),
    (None, None),
    (-7, "Ünïcödé 漢字かな 🙂 it's\r\nI'll  <|endoftext|> \x00\x1c 12,345"),
    (2**62, " ".join(f"word{i % 9973}x{i % 7}" for i in range(250_000))),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, insert or delete words, using a small vocabulary so that edits repeat."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice([[], ["so"], ["then"]])
    return " ".join(words)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
