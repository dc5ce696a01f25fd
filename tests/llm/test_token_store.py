from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text, stored_rows
from tests.support import collect_sorted_rows
from tierflow.llm import queries
from tierflow.llm.perfect_hash import find_displacements, compute_buckets, compute_slots
from tierflow.llm.token_store import TokenStore, fetch_documents, write_token_store


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 100, 20_000])
def test_hash_function_is_perfect_and_minimal(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    slots = compute_slots(
        keys, find_displacements(keys)[compute_buckets(keys, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_duplicate_keys_are_rejected():
    with pytest.raises(ValueError, match="distinct"):
        find_displacements(np.ones((2, 2), np.uint64))


def test_edge_case_rows_are_stored_in_order_and_retrieved_by_key(
    spark, tmp_path, many_partitions, tokenizer, library_ids
):
    rows = [*EDGE_CASE_DOCUMENTS, *((1000 - i, random_text(i, 9)) for i in range(60))]
    store_dir = tmp_path / "a store"
    keys_df = write_token_store(
        documents(spark, rows), str(store_dir), tokenizer, 2, keys_per_index=2
    )
    store = TokenStore.open(str(store_dir))
    unknown_keys_df = spark.createDataFrame([(5, 0), (4, 3), (None, 2)], keys_df.schema)
    fetched = sorted(
        fetch_documents(store, keys_df.union(unknown_keys_df)).collect(),
        key=lambda r: r.start,
    )

    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(fetched, ids)
    ) == Counter((doc_id, *library_ids(text), 2) for doc_id, text in rows)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in fetched] == [None, None, *non_null_doc_ids]
    assert [row.start for row in fetched] == [0, *np.cumsum(list(map(len, ids)))[:-1]]
    shards = sorted(store_dir.glob("shard-*.ids"))
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1 and np.array_equal(stored_ids, np.concatenate(ids))
    assert [store.get(row.doc_id, row["copy"]).tolist() for row in fetched] == ids
    assert all(store.get(doc_id) is None for doc_id in range(5, 500))
    subset = fetch_documents(
        store, keys_df.filter("doc_id IN (950, 951, 953, 999)")
    ).collect()
    assert sorted(subset) == [
        row for row in fetched if row.doc_id in (950, 951, 953, 999)
    ]


def test_store_supports_32_bit_ids_and_rejects_overwrite(spark, tmp_path, tokenizer):
    write_token_store(
        documents(spark, [(1, "")]), str(tmp_path), tokenizer, end_id=70_000
    )
    assert TokenStore.open(str(tmp_path)).get(1).tolist() == [70_000]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), tokenizer, 2)


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer):
    keys_df = write_token_store(documents(spark, []), str(tmp_path), tokenizer, 2)
    store = TokenStore.open(str(tmp_path))
    assert fetch_documents(store, keys_df).isEmpty() and store.get(1) is None


def test_query_round_trips_all_documents(spark, recording, library_ids):
    expected, offset = set(), 0
    for doc_id, text in sorted(stored_rows(recording, "documents", "doc_id", "text")):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.add((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert set(collect_sorted_rows(queries.stored_tokens(spark, recording))) == expected
