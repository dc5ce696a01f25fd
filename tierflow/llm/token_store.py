"""Store token ids in raw binary shards, indexed by document with a minimal perfect hash.

A store is a directory of little-endian files:

* ``shard-N.ids`` contains only token ids. Read in filename order, the shards contain all documents
  sorted by ascending ``doc_id``.
* ``index-N.mph`` indexes the keys whose hash modulo the number of index files is N. It contains the
  key count, the perfect hash displacements, and one slot per key with its fingerprint and location.
* ``manifest.json`` is written last and marks the store as complete.

Reading one document takes four small reads, regardless of store size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tierflow.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    run_start_mask,
)
from tierflow.llm.frames import select_id_and_text, with_index_per_key, cache_per_worker
from tierflow.llm.perfect_hash import (
    DISPLACEMENT_DTYPE,
    find_displacements,
    num_buckets,
    compute_buckets,
    compute_slots,
)
from tierflow.llm.shared_files import create_file, open_file
from tierflow.llm.tokenizing import Encoder, JsonTokenizer, append_end_id
from tierflow.storage.filesystem import Location
from tierflow.storage.scratch import materialise, stored_briefly

_COUNT_DTYPE = np.dtype("<u8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "shard int, offset long, n_tokens int"

# Keys are hashed as the string "<hash column>:<copy>:<doc_id>", using XXH64 with Spark's seed.
_HASH_COLUMNS = ("address", "fingerprint")
_SPARK_SEED = 42


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: JsonTokenizer,
    end_id: int,
    keys_per_index: int = 100_000,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids to a new or empty folder.

    Returns the keys: ``doc_id`` and ``copy``. Every row is stored; rows with the same id get copy
    numbers 0, 1 and so on, ordered by text hash. A null id is a valid key and sorts first. Null and
    empty texts produce only the end id, other columns are ignored, and empty input produces an
    empty store. One shard is written per sorted partition.
    """
    target = Location(documents.sparkSession, folder).absolute()
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    id_type = "<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4"

    # The last two sort keys let a heavily duplicated id or row span multiple shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        select_id_and_text(documents)
        .selectExpr(
            "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoder = cache_per_worker(documents.sparkSession, tokenizer.encoder)
    write_shard = partial(_write_shard, target.uri, encoder, end_id, id_type)
    with stored_briefly(
        sorted_df.mapInArrow(write_shard, f"doc_id long, {_LOCATION_SCHEMA}")
    ) as written_df:
        shard_sizes = dict(written_df.groupBy("shard").sum("n_tokens").collect())
        locations = materialise(
            with_index_per_key(written_df, ["doc_id"], ["shard", "offset"], "copy")
        )

    num_indexes = ceil(locations.count() / keys_per_index)
    manifest = {
        "id_type": id_type,
        "shard_sizes": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
        "index_sizes": _write_indexes(locations, target.uri, max(num_indexes, 1)),
    }
    (target / "manifest.json").write_text(json.dumps(manifest))
    return locations.select("doc_id", "copy")


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Missing keys are detected by a 64-bit fingerprint mismatch."""

    folder: str
    id_type: str
    shard_sizes: list[int]
    index_sizes: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Usable in data loaders without a Spark session."""
        key = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        hashes = [
            xxh64_intdigest(f"{column}:{key}".encode(), _SPARK_SEED)
            for column in _HASH_COLUMNS
        ]
        key_hashes = np.array([hashes], np.uint64).view(np.int64)
        found, slots = self._find(key_hashes[0, 0] % len(self.index_sizes), key_hashes)
        return self._read(*slots[0].item()[1:]) if found[0] else None

    def locate(self, keys: pa.Table) -> pa.Table:
        """Return the locations of the hashed keys that exist. All keys must map to one index file."""
        found, slots = self._find(keys["index"][0].as_py(), _to_hash_matrix(keys))
        locations = keys.select(["doc_id", "copy"]).filter(found)
        for name in _SLOT_DTYPE.names[1:]:
            locations = locations.append_column(name, pa.array(slots[name]))
        return locations

    def _find(
        self, index: int, key_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in an index file, and their slots."""
        if not self.index_sizes[index]:
            return np.zeros(len(key_hashes), bool), np.zeros(0, _SLOT_DTYPE)
        unsigned_hashes = key_hashes.view(np.uint64)
        with open_file(_index_file(self.folder, index)) as file:
            num_keys = int(_records(file, 0, _COUNT_DTYPE, np.array([0]))[0])
            displacements = _records(
                file,
                _COUNT_DTYPE.itemsize,
                DISPLACEMENT_DTYPE,
                compute_buckets(unsigned_hashes, num_keys),
            )
            slots_offset = (
                _COUNT_DTYPE.itemsize
                + num_buckets(num_keys) * DISPLACEMENT_DTYPE.itemsize
            )
            slots = _records(
                file,
                slots_offset,
                _SLOT_DTYPE,
                compute_slots(unsigned_hashes, displacements, num_keys),
            )
        found = slots["fingerprint"] == key_hashes[:, 1]
        return found, slots[found]

    def load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load documents from sorted locations, coalescing adjacent documents into one read."""
        shard_starts = lengths_to_offsets(self.shard_sizes)
        for batch in batches:
            shard, offset, n_tokens = (
                batch[name].to_numpy() for name in _SLOT_DTYPE.names[1:]
            )
            batch_offsets = lengths_to_offsets(n_tokens)
            is_run_start = run_start_mask(shard) | run_start_mask(
                offset - batch_offsets[:-1]
            )
            read_starts = np.flatnonzero(
                is_run_start | run_start_mask(batch_offsets[:-1] // SLICE_BYTES)
            ).tolist()
            for start, end in zip(read_starts, [*read_starts[1:], len(batch)]):
                ids = self._read(
                    shard[start],
                    offset[start],
                    batch_offsets[end] - batch_offsets[start],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:end],
                        "copy": batch["copy"][start:end],
                        "start": shard_starts[shard[start]] + offset[start:end],
                        "n_tokens": n_tokens[start:end].astype(np.int64),
                        "ids": to_binary_array(
                            ids.astype("<u4"), lengths_to_offsets(n_tokens[start:end])
                        ),
                    }
                )

    def _read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        bytes_per_token = np.dtype(self.id_type).itemsize
        with open_file(_shard_file(self.folder, shard)) as file:
            return np.frombuffer(
                file.read_at(n_tokens * bytes_per_token, offset * bytes_per_token),
                self.id_type,
            )


def fetch_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Fetch one document per distinct ``doc_id`` and ``copy``. Unknown keys are dropped.

    Adds ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` packed as
    little-endian uint32 values.
    """
    distinct_keys = keys.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(copy) AS copy"
    ).distinct()
    by_index = _with_hashes(distinct_keys, len(store.index_sizes)).groupBy("index")
    schema = f"doc_id long, copy long, {_LOCATION_SCHEMA}"
    locations = materialise(
        by_index.applyInArrow(lambda hashed_keys: store.locate(hashed_keys), schema)
    )
    partitioned_df = locations.repartitionByRange(
        max(len(store.shard_sizes), 1), "shard", "offset"
    )
    return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
        store.load, "doc_id long, copy long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as one shard. Idempotent: a task retry writes the same bytes."""
    shard = TaskContext.get().partitionId()
    encode = encoder()
    tokens_written = 0
    with create_file(_shard_file(folder, shard)) as file:
        for batch in split_batches(batches):
            ids, offsets = append_end_id(*encode(batch["text"]), end_id)
            file.write(ids.astype(id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets).astype(np.int32),
                }
            )
            tokens_written += len(ids)


def _write_indexes(locations: DataFrame, folder: str, num_indexes: int) -> list[int]:
    """Write the index files and return the number of keys in each."""

    def write_index(entries: pa.Table) -> pa.Table:
        key_hashes = _to_hash_matrix(entries).view(np.uint64)
        index = entries["index"][0].as_py()
        displacements = find_displacements(key_hashes)
        num_keys = len(key_hashes)
        slots = np.zeros(num_keys, _SLOT_DTYPE)
        slot_indices = compute_slots(
            key_hashes, displacements[compute_buckets(key_hashes, num_keys)], num_keys
        )
        for name in _SLOT_DTYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with create_file(_index_file(folder, index)) as file:
            for section in (np.array(num_keys, _COUNT_DTYPE), displacements, slots):
                file.write(section.tobytes())
        return pa.table({"index": [index], "size": [num_keys]})

    by_index = _with_hashes(locations, num_indexes).groupBy("index")
    index_sizes = dict(
        by_index.applyInArrow(write_index, "index long, size long").collect()
    )
    return [index_sizes.get(index, 0) for index in range(num_indexes)]


def _with_hashes(keys: DataFrame, num_indexes: int) -> DataFrame:
    hash_exprs = [
        f"xxhash64(concat_ws(':', '{column}', copy, doc_id)) AS {column}"
        for column in _HASH_COLUMNS
    ]
    return keys.selectExpr("*", *hash_exprs).selectExpr(
        "*", f"pmod(address, {num_indexes}) AS index"
    )


def _to_hash_matrix(keys: pa.Table) -> np.ndarray:
    return np.column_stack([keys[column].to_numpy() for column in _HASH_COLUMNS])


def _records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read records from an on-disk array with a single read spanning all requested indices."""
    start = int(indices.min())
    end = int(indices.max()) + 1
    buffer = file.read_at(
        (end - start) * dtype.itemsize, base_offset + start * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - start]


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.ids"


def _index_file(folder: str, index: int) -> str:
    return f"{folder}/index-{index:07d}.mph"
