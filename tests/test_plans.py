"""Check that physical plans include the optimizations required for large inputs."""

import pytest

from tierflow.operators.joins import join_skewed, filter_by_key_range
from tierflow.plans.tiers import Tiers
from tierflow.registry import all_queries

QUERIES = all_queries()
LAZY_QUERIES = """wide_payments upsert_key_conflicts cleaning_funnel bronze_column_profile feed_lateness
    gold_orphans gold_fanout_audit tier_reconciliation fraud_report_audit point_in_time_customers
    corridor_fraud_rates daily_fraud_cube top_customers_by_country velocity_features
    pass_through_payments approx_amount_quantiles review_sample payment_anomaly_scores""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_filters_are_pushed_down(spark, recording, plan_of):
    plan = plan_of(QUERIES["balance_mismatches"](spark, recording))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        "IsNotNull(amount)" in pushed_filters
        and "Not(StringStartsWith(memo,#))" in pushed_filters
    )
    assert "ingestion_date" not in plan


def test_key_range_filter_is_pushed_down_and_preserves_matches(
    spark, tmp_path, plan_of
):
    spark.range(20).selectExpr("nullif(id, 0) AS id").write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    filtered_df = filter_by_key_range(df, spark.range(9, 12), "id")
    assert "GreaterThanOrEqual(id,9),LessThanOrEqual(id,11)" in plan_of(filtered_df)
    assert {row.id for row in filtered_df.collect()} == {None, 9, 10, 11}
    assert filter_by_key_range(df, spark.range(0), "id").collect() == [(None,)]
    assert (
        filter_by_key_range(df, spark.range(9, 12).selectExpr("string(id) AS id"), "id")
        is df
    )


def test_gold_joins_respect_broadcast_threshold(spark, recording, plan_of, configure):
    assert "SortMergeJoin" not in plan_of(QUERIES["wide_payments"](spark, recording))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of(QUERIES["wide_payments"](spark, recording))


def test_payment_deduplication_and_labelling_share_one_shuffle(
    spark, awkward_recording, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = plan_of(
        Tiers.recorded(spark, awkward_recording).labelled_payments
    ).split("\n\n")
    assert sum(") Exchange\n" in node and "memo" in node for node in plan_nodes) == 1


def test_skewed_join_splits_hot_key_when_standard_join_does_not(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=4)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v")
    key_counts_df = skewed_df.groupBy("k").count()

    def get_executed_plan(joined_df):
        aggregated_df = (
            joined_df.groupBy("k").max("v", "count").filter("`max(count)` > 1")
        )
        aggregated_df.collect()
        return plan_of(aggregated_df)

    assert "skew=true" not in get_executed_plan(skewed_df.join(key_counts_df, "k"))
    assert "skew=true" in get_executed_plan(join_skewed(skewed_df, key_counts_df, "k"))
