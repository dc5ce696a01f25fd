"""Streaming deduplication by row fingerprint."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tierflow.functions.hashing import FINGERPRINT_COLUMNS, fingerprint


def deduplicate_stream(
    df: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream, including rows seen in previous runs.

    The state holds a 16-byte fingerprint per row, regardless of row width. It is retained
    indefinitely unless ``watermark`` gives an event-time column and a delay, in which case older
    state is evicted and late rows are dropped.
    """
    dedup_keys = list(FINGERPRINT_COLUMNS)
    fingerprinted_df = _deduplicate_map_side(
        df.selectExpr("*", *fingerprint(df.schema))
    )
    if watermark:
        fingerprinted_df = fingerprinted_df.withWatermark(*watermark)
        dedup_keys.append(watermark[0])
    return fingerprinted_df.dropDuplicates(dedup_keys).drop(*FINGERPRINT_COLUMNS)


def _deduplicate_map_side(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a frequent row would go to
    a single task. This keeps one per Arrow batch. Only the fingerprints leave the JVM.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(high: pa.Array, low: pa.Array) -> pa.Array:
        fingerprints = np.column_stack([high.to_numpy(), low.to_numpy()])
        is_first = np.zeros(len(fingerprints), dtype=bool)
        is_first[np.unique(fingerprints, axis=0, return_index=True)[1]] = True
        return pa.array(is_first)

    return df.filter(is_first_in_batch.asNondeterministic()(*FINGERPRINT_COLUMNS))
