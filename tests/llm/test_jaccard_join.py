from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
    stored_rows,
)
from tests.support import collect_sorted_rows
from tierflow.llm import jaccard_join, queries
from tierflow.llm.jaccard_join import drop_near_duplicates, find_similarity_groups


def brute_force(rows, threshold_pct=75, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and groups[i] is not groups[j]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = groups[i] | groups[j]
                for index in merged:
                    groups[index] = merged
    return Counter(
        (
            doc_id,
            len(shingles),
            min({rows[index][0] for index in group} - {None}, default=None),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def run_similarity_groups(spark, rows, threshold_pct=75, shingle_size=5):
    groups_df = find_similarity_groups(
        documents(spark, rows), threshold_pct / 100, shingle_size
    )
    return Counter(collect_sorted_rows(groups_df.drop("kept")))


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (90, 2), (50, 3)])
def test_near_duplicate_clusters_and_chains_match_brute_force(
    spark, many_partitions, percent, width
):
    texts = []
    for cluster in range(25):
        original = random_text(cluster, 30 + 4 * cluster)
        texts += [
            apply_random_edits(original, 100 * cluster + n, 1 + n % 7)
            for n in range(cluster + 2)
        ]
    for chain in range(8):
        texts.append(random_text(100 + chain, 90))
        for step in range(40):
            texts.append(
                apply_random_edits(
                    texts[-1], 100 * chain + step, 1 + step % (chain + 1)
                )
            )
    rows = [(i * 7919 % 10_007, text) for i, text in enumerate(texts)]
    assert run_similarity_groups(spark, rows, percent, width) == brute_force(
        rows, percent, width
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = random_text(0, 104).split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (30, EDGE_CASE_DOCUMENTS[-1][1] + " and more"),
        (31, "ONE  short\tTEXT."),
        (32, "one"),
    ]
    rows += [(33, "É b"), (34, "é b"), (35, "a b"), (36, "a b"), (37, "a\x00 b")]
    rows += [
        (40, " ".join(words)),
        (41, " ".join(words[:79])),
        (42, " ".join(words[26:])),
    ]
    result = run_similarity_groups(spark, rows)
    assert result == brute_force(rows)
    assert {(41, 75, 40), (42, 74, 42), (31, 1, 4), (2, 0, 2)} <= set(result)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links_between = jaccard_join._links_between

    def spy_links_between(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_links_between(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links_between", spy_links_between)
    original = random_text(0, 200)
    rows = [
        (0, original),
        *((n, apply_random_edits(original, n, 2)) for n in range(1, 2000)),
    ]
    assert {component for _, _, component in run_similarity_groups(spark, rows)} == {0}
    assert candidate_counts[0] < len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (5, text + " more"),
        (6, text),
        (None, text),
        (7, "b"),
        (8, None),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "size")) == [
        (5, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert not run_similarity_groups(spark, [])


def test_query_matches_brute_force(spark, recording):
    rows = stored_rows(recording, "documents", "doc_id", "text")
    groups_df = queries.near_copy_groups(spark, recording)
    assert Counter(collect_sorted_rows(groups_df.drop("kept"))) == brute_force(rows)
