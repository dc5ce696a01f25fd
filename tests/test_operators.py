"""Validate the generic DataFrame operators against plain Python implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby
from math import ceil
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import create_df
from tests.support import assert_same_rows, collect_sorted_rows
from tierflow.errors import KeyConflict
from tierflow.operators.joins import repartition_with_salt, join_skewed
from tierflow.operators.multisets import diff_snapshots, repeat_rows
from tierflow.operators.ordered import exact_median, with_previous, with_running_total
from tierflow.operators.sampling import stratified_sample
from tierflow.operators.upsert import upsert

PAIRS_SCHEMA = "k int, v int"
nullable_small_ints = st.none() | st.integers(0, 3)
few_examples = settings(max_examples=8, deadline=None, derandomize=True)


def skewed_pairs() -> list[tuple[int, int]]:
    rng = random.Random(1)
    return sorted(
        (rng.choice([5, rng.randrange(40)]), rng.randrange(60)) for _ in range(400)
    )


def group_by_key(pairs):
    return {
        key: [v for _, v in group]
        for key, group in groupby(pairs, lambda pair: pair[0])
    }


@few_examples
@given(
    st.dictionaries(nullable_small_ints, nullable_small_ints),
    st.dictionaries(nullable_small_ints, nullable_small_ints),
)
def test_upsert_matches_dict_merge_and_is_idempotent(spark, existing, updates):
    updates_df = create_df(spark, PAIRS_SCHEMA, *updates.items(), *updates.items())
    merged_df = upsert(
        create_df(spark, PAIRS_SCHEMA, *existing.items()), updates_df, ["k"]
    )
    assert_same_rows(collect_sorted_rows(merged_df), (existing | updates).items())
    assert collect_sorted_rows(
        upsert(merged_df, updates_df, ["k"])
    ) == collect_sorted_rows(merged_df)


def test_upsert_requires_ordering_to_resolve_key_conflicts(spark):
    existing_df = create_df(spark, PAIRS_SCHEMA, (1, 0), (2, 9))
    updates_df = create_df(spark, PAIRS_SCHEMA, (1, 1), (1, 2), (1, None), (2, 3))
    with pytest.raises(KeyConflict):
        upsert(existing_df, updates_df, ["k"])
    assert collect_sorted_rows(upsert(existing_df, updates_df, ["k"], ["v"])) == [
        (1, 2),
        (2, 9),
    ]


@few_examples
@given(
    st.lists(st.tuples(nullable_small_ints, nullable_small_ints)),
    st.lists(st.tuples(nullable_small_ints, nullable_small_ints)),
)
def test_diff_snapshots_matches_multiset_difference(spark, old, new):
    expected = [(*row, "insert") for row in (Counter(new) - Counter(old)).elements()]
    expected += [(*row, "delete") for row in (Counter(old) - Counter(new)).elements()]
    changes_df = diff_snapshots(
        create_df(spark, PAIRS_SCHEMA, *old), create_df(spark, PAIRS_SCHEMA, *new)
    )
    assert_same_rows(collect_sorted_rows(changes_df), expected)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = create_df(spark, PAIRS_SCHEMA, (1, 0), (2, 10_000), (3, 100_001))
    repeated_df = repeat_rows(counts_df, "v").selectExpr(
        "k", "spark_partition_id() AS task"
    )
    assert collect_sorted_rows(repeated_df.groupBy("k").count()) == [
        (2, 10_000),
        (3, 100_001),
    ]
    assert repeated_df.filter("k = 3").distinct().count() > 1


def test_repeat_rows_preserves_partitioning_for_small_counts(spark):
    counts_df = spark.range(90, numPartitions=3).selectExpr(
        "int(id div 30) AS home", "id % 3 AS v"
    )
    repeated_df = repeat_rows(counts_df, "v").selectExpr("home", "spark_partition_id()")
    assert Counter(collect_sorted_rows(repeated_df)) == {
        (partition_id, partition_id): 30 for partition_id in range(3)
    }


def test_diff_snapshots_is_independent_of_partitioning(spark):
    old_df = create_df(spark, PAIRS_SCHEMA, (1, 1), (1, 1), (1, 2), (None, 3))
    new_df = create_df(spark, PAIRS_SCHEMA, (1, 1), (1, 2), (None, 3), (None, None))
    changes_df = diff_snapshots(old_df, new_df, col("k"), partitions=3)
    assert_same_rows(
        collect_sorted_rows(changes_df), [(1, 1, "delete"), (None, None, "insert")]
    )


def test_salting_preserves_deduplication_and_join_results(spark):
    df = create_df(
        spark,
        PAIRS_SCHEMA,
        *((1, v // 2) for v in range(40)),
        (2, 2),
        (None, 3),
        (None, 3),
    )
    lookup_df = create_df(spark, "k bigint, w int", (1, 7), (1, 8), (None, 9), (4, 0))
    joined_df = join_skewed(
        repartition_with_salt(df, "k").distinct(), lookup_df, "k", "left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.distinct().join(lookup_df, "k", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_standard_join(spark, how):
    df = create_df(spark, PAIRS_SCHEMA, (1, 1), (1, 1), (2, 2), (None, 3))
    lookup_df = create_df(spark, "k bigint, w int", (1, 7), (1, 8), (None, 9), (4, 0))
    assert collect_sorted_rows(
        join_skewed(df, lookup_df, "k", how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_previous_row_is_found_across_partitions(spark, many_partitions):
    pairs = skewed_pairs()
    result_df = with_previous(
        create_df(spark, PAIRS_SCHEMA, *pairs), ["k"], ["v"]
    ).select("k", "v", "previous.v")
    expected = [
        (k, *pair)
        for k, values in group_by_key(pairs).items()
        for pair in zip(values, [None, *values])
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_running_total_accumulates_across_partitions(spark, many_partitions):
    pairs = skewed_pairs()
    result_df = with_running_total(
        create_df(spark, PAIRS_SCHEMA, *pairs), ["k"], ["v"], "v"
    )
    expected = [
        (k, *pair)
        for k, values in group_by_key(pairs).items()
        for pair in zip(values, accumulate(values))
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_median_is_exact(spark, many_partitions):
    pairs = skewed_pairs()
    expected = [
        (key, float(median(values))) for key, values in group_by_key(pairs).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_median(create_df(spark, PAIRS_SCHEMA, *pairs), ["k"], "v")
        ),
        expected,
    )


def test_sample_has_exact_sizes_and_depends_only_on_seed_and_population(spark):
    stratum_sizes = {0: 30_001, 1: 100, 2: 101, 3: 1}
    population_df = create_df(
        spark,
        PAIRS_SCHEMA,
        *((k, v) for k, size in stratum_sizes.items() for v in range(size)),
    )
    sample = collect_sorted_rows(
        stratified_sample(population_df, ["k"], one_in=100, seed=1)
    )
    assert Counter(k for k, *_ in sample) == {
        k: ceil(size / 100) for k, size in stratum_sizes.items()
    }
    assert all(size == stratum_sizes[k] for k, _, size, _ in sample)
    assert sum(weight for *_, weight in sample) == pytest.approx(
        sum(stratum_sizes.values())
    )
    assert 120 < sum(v < 15_000 for k, v, *_ in sample if k == 0) < 180
    assert (
        collect_sorted_rows(
            stratified_sample(population_df.repartition(5), ["k"], 100, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(population_df, ["k"], 100, seed=2))
        != sample
    )
