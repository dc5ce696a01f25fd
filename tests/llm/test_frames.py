from tests.support import collect_sorted_rows
from tierflow.llm.frames import bloom_semi_join


def test_bloom_filter_runs_before_shuffle_with_no_false_negatives(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS key")
    keys_df = spark.range(0, 60_000, 7).selectExpr("xxhash64(id) AS key")
    matched_df = bloom_semi_join(input_df, keys_df.union(keys_df), "key")
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert sorted(collect_sorted_rows(matched_df.select("id"))) == list(
        zip(range(0, 50_000, 7))
    )
