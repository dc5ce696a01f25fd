"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tierflow.functions.sql import exprs
from tierflow.operators.joins import join_skewed
from tierflow.operators.ordered import with_running_total

# Normalised document text for tasks: null becomes empty, and invalid UTF-8 becomes U+FFFD.
VALID_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

_MAX_BLOOM_FILTER_WORDS = 1 << 20

T = TypeVar("T")


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, avoiding conflicts with other columns."""
    return documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VALID_TEXT_SQL} AS text"
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily builds a value and caches it per Python worker.

    A worker keeps its copy of a broadcast value between tasks and releases it with the job.
    Results must not depend on tasks sharing the cached value.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def with_index_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index per key. Range partitioning lets a key span multiple tasks."""
    counted_df = with_running_total(
        df.withColumn(index_col, lit(1)), keys, order_by, index_col
    )
    return counted_df.withColumn(index_col, expr("running_total - 1")).drop(
        "running_total"
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Filter wide rows to those whose 64-bit hash ``join_key`` is in the materialised ``keys_df``.

    A broadcast Bloom filter, capped at 2^20 words regardless of key count, drops most non-matching
    rows before the shuffle. An exact join then removes false positives. It is an inner join
    because Spark would push a semi-join below the filter.
    """
    word_index_expr = f"{join_key} & {_MAX_BLOOM_FILTER_WORDS - 1} AS _word"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({join_key}, {shift}) & 63))"
        for shift in (20, 26, 32)
    )
    bloom_df = keys_df.groupBy(*exprs(word_index_expr)).agg(
        *exprs(f"bit_or({bitmask_expr}) AS _bits")
    )
    candidates_df = (
        df.selectExpr("*", word_index_expr)
        .join(broadcast(bloom_df), "_word")
        .filter(f"(({bitmask_expr}) & ~_bits) = 0")
        .drop("_word", "_bits")
    )
    return join_skewed(candidates_df, keys_df.select(join_key).distinct(), join_key)
