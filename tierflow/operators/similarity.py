"""Find near-duplicate texts by comparing their trigram sets.

MinHash LSH generates candidate pairs, which are then verified with exact Jaccard similarity. Two
sources of skew could blow up the candidate count, and both are handled without losing pairs:
identical texts are deduplicated before comparison, and pairs in oversized buckets are pruned with
the prefix and positional filters of Xiao et al. (2008).
"""

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tierflow.functions.sql import exprs
from tierflow.functions.text import trigrams
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import materialise

CROWD_SIZE = 64


def find_similar_pairs(
    df: DataFrame, threshold: float, miss_rate: float = 0.005, band_length: int = 8
) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose ``similarity`` is at least ``threshold``.

    ``df`` must have ``id`` and ``text`` columns. Texts without trigrams never match.
    ``miss_rate`` is the false negative probability for a pair exactly at the threshold. It falls
    quickly for more similar pairs and is zero for identical trigram sets. A larger ``band_length``
    produces fewer false positive candidates but requires more bands.
    """
    docs = materialise(df.filter("length(text) >= 3").select("id", "text"))
    unique_texts = docs.groupBy("text").agg(
        *exprs("min(id) AS key", "count(*) > 1 AS shared")
    )
    num_bands = ceil(log(miss_rate, 1 - threshold**band_length)) if threshold < 1 else 1
    buckets = _band_buckets(
        expr("transform(grams, gram -> xxhash64(gram))"), (num_bands, band_length)
    )
    with_grams = unique_texts.selectExpr("*", f"{trigrams('text')} AS grams")
    gram_sets = materialise(with_grams.withColumn("buckets", buckets))

    def select_with_suffix(suffix: str) -> DataFrame:
        return gram_sets.selectExpr(
            f"key AS key_{suffix}", f"text AS text_{suffix}", f"grams AS {suffix}"
        )

    candidates = join_skewed(
        _find_candidate_pairs(gram_sets, threshold), select_with_suffix("a"), "key_a"
    )
    candidates = join_skewed(candidates, select_with_suffix("b"), "key_b").selectExpr(
        "text_a",
        "text_b",
        "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity",
    )
    exact_matches = gram_sets.filter("shared").selectExpr("text", "text", "1D")
    matches = candidates.filter(f"similarity >= {threshold}D").union(exact_matches)
    pairs = join_skewed(matches, docs.toDF("a", "text_a"), "text_a")
    dedup_condition = "text_a != text_b OR a < b"
    pairs = join_skewed(
        pairs, docs.toDF("b", "text_b"), "text_b", where=dedup_condition
    )
    return pairs.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )


def _band_buckets(hashes: Column, signature_shape: tuple[int, int]) -> Column:
    """Compute one LSH bucket ID per MinHash band for a non-empty set of 64-bit hashes."""
    num_bands, _ = signature_shape
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=signature_shape, dtype=np.uint64)
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(hash_sets: pa.Array) -> pa.Array:
        values = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        buckets = np.zeros((len(hash_sets), num_bands), dtype=np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                buckets[:, band] += np.minimum.reduceat(values * multiplier, starts)
        output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(output_offsets, buckets.view(np.int64).ravel())

    return compute_buckets(hashes)


def _find_candidate_pairs(gram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``key_a < key_b`` that share an LSH bucket and could reach ``threshold``."""
    entries = gram_sets.selectExpr(
        "key", "size(grams) AS size", "explode(buckets) AS bucket"
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    entries = materialise(join_skewed(entries, shared_buckets, "bucket"))
    small_buckets = entries.filter(f"count <= {CROWD_SIZE}")
    join_input = small_buckets.selectExpr("bucket", "key", "size", "size AS rest")
    large_buckets = entries.filter(f"count > {CROWD_SIZE}")
    if not large_buckets.isEmpty():
        prefixes = _select_rare_grams(
            gram_sets.join(large_buckets, "key", "left_semi"), threshold
        )
        prefix_entries = join_skewed(large_buckets, prefixes, "key")
        sub_buckets = prefix_entries.selectExpr(
            "xxhash64(bucket, gram) AS bucket", "key", "size", "rest"
        )
        join_input = join_input.unionByName(sub_buckets)
    left_df, right_df = (
        join_input.toDF("bucket", f"key_{x}", f"size_{x}", f"rest_{x}") for x in "ab"
    )
    max_overlap = "least(rest_a, rest_b)"
    max_similarity = f"{max_overlap} / (size_a + size_b - {max_overlap})"
    condition = f"key_a < key_b AND {max_similarity} >= {threshold}D"
    return (
        join_skewed(left_df, right_df, "bucket", where=condition)
        .select("key_a", "key_b")
        .distinct()
    )


def _select_rare_grams(gram_sets: DataFrame, threshold: float) -> DataFrame:
    """Select each set's rarest trigrams for prefix filtering.

    Any two sets that reach ``threshold`` share at least one selected trigram. ``rest`` counts a
    trigram and the more frequent ones in its set: the maximum overlap if no rarer trigram matches.
    """
    grams = gram_sets.selectExpr("key", "size(grams) AS size", "explode(grams) AS gram")
    ranked = join_skewed(grams, grams.groupBy("gram").count(), "gram").selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY count DESC, gram) AS rest"
    )
    return ranked.filter(f"rest / size >= {threshold}D").select("key", "gram", "rest")
