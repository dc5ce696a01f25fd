from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_matches_sql, collect_sorted_rows
from tierflow.llm import exact_dedup, queries
from tierflow.llm.exact_dedup import find_exact_duplicates
from tierflow.llm.golomb import decode_sorted, encode_sorted
from tierflow.statements import render_statement


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            expected[doc_id, ids[0], len(ids), rank == 0, sha256(text).hexdigest()] += 1
    return expected


@given(st.lists(st.integers(0, 2**50), min_size=1))
def test_golomb_codes_round_trip(values):
    assert decode_sorted(encode_sorted(np.sort(values))).tolist() == sorted(values)


def test_golomb_bits_per_value_are_close_to_log2_of_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert len(encode_sorted(values)) * 8 / len(values) < 12


@pytest.mark.parametrize("false_suspects", [0.001, 100])
def test_result_is_exact_despite_fingerprint_collisions(spark, false_suspects):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "ONE SHORT text."),
        (21, "É"),
        (22, "é"),
        (23, EDGE_CASE_DOCUMENTS[-1][1] + "!"),
    ]
    rows += [(100 + i, "a hot text") for i in range(300)]
    result_df = find_exact_duplicates(
        documents(spark, rows), false_suspects=false_suspects
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows)


def test_supports_case_sensitive_matching(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "A"), (3, "a")]), fold_case=False
    )
    assert collect_sorted_rows(result_df.select("doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_verifies_only_duplicate_candidates(spark, monkeypatch):
    verified_dfs = []
    original_verify = exact_dedup._verify
    monkeypatch.setattr(
        exact_dedup,
        "_verify",
        lambda df: verified_dfs.append(df) or original_verify(df),
    )
    find_exact_duplicates(
        documents(spark, [(i, random_text(i % 990, 8)) for i in range(1000)])
    )
    assert 20 <= verified_dfs[0].count() <= 30


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, recording):
    assert_matches_sql(
        queries.exact_copies(spark, recording),
        render_statement("exact_copies"),
        recording,
    )
