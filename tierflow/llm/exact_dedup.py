"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller (2013). A text screened as unique costs only a few bytes of
network traffic and is never shuffled:

1. Each partition sorts short fingerprints of its texts and sends each range to its owner.
2. Each owner responds to every request with a bitmap of the fingerprints it saw more than once.
3. Each partition reads its responses and emits the flagged texts as duplicate candidates.
4. Candidates are shuffled and compared byte for byte, so hash collisions can't cause false matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tierflow.functions.sql import exprs
from tierflow.llm.batches import lengths_to_offsets, split_batches, run_start_mask
from tierflow.llm.golomb import decode_sorted, encode_sorted
from tierflow.llm.shared_files import read_parquet_rows
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import materialise, scratch_folder

_REQUEST_SCHEMA = "sender int, owner int, code binary"
_RESPONSE_SCHEMA = "sender int, owner int, bitmap binary"
_SCREENED_SCHEMA = "doc_id long, text_sha256 string, suspect binary"


def find_exact_duplicates(
    documents_df: DataFrame,
    fold_case: bool = True,
    false_suspects: float = 0.001,
    fingerprints_per_owner: int = 1_000_000,
) -> DataFrame:
    """Group documents with identical text and mark the row to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    normalised text. ``fold_case`` lowercases A to Z before comparing. ``false_suspects`` is the
    false positive rate, the fraction of unique texts shuffled unnecessarily; like
    ``fingerprints_per_owner``, it affects only performance.

    The row with the largest ``doc_id`` in each group is kept, and a null id sorts lowest. Null text
    equals empty text. Duplicate rows are all returned and counted, and exactly one row per group
    is ``kept``. Texts are compared in full, other columns are ignored, and empty input produces
    empty output.
    """
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    num_rows = max(texts_df.count(), 1)
    num_owners = max(
        ceil(num_rows / fingerprints_per_owner),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    with scratch_folder(texts_df.sparkSession, "exchange") as folder:
        exchange = _FingerprintExchange(
            folder.uri,
            num_owners,
            ceil(num_rows / num_owners / false_suspects),
            fold_case,
        )
        screened_df = _screen_for_duplicates(texts_df, exchange)
    unique_df = screened_df.filter("suspect IS NULL").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return unique_df.unionByName(_verify(screened_df.filter("suspect IS NOT NULL")))


@dataclass(frozen=True)
class _FingerprintExchange:
    """Executor-side exchange steps. Owner ``i`` handles the range ``[i * span, (i + 1) * span)``."""

    folder: str
    owners: int
    span: int
    fold_case: bool

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one request per owner, sending each fingerprint at most twice."""
        batch_fingerprints = [
            self._prints(self._compared(batch)) for batch in split_batches(batches)
        ]
        if not batch_fingerprints:
            return
        distinct, counts = np.unique(
            np.concatenate(batch_fingerprints), return_counts=True
        )
        owner_ids, fingerprints = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        owner_starts = np.flatnonzero(run_start_mask(owner_ids))
        yield pa.record_batch(
            {
                "sender": np.full(
                    len(owner_starts), TaskContext.get().partitionId(), np.int32
                ),
                "owner": owner_ids[owner_starts].astype(np.int32),
                "code": [
                    encode_sorted(chunk)
                    for chunk in np.split(fingerprints, owner_starts[1:])
                ],
            }
        )

    @staticmethod
    def answer(requests: pa.Table) -> pa.Table:
        """Return a bitmap per request, flagging fingerprints the owner received more than once."""
        fingerprints = [
            decode_sorted(encoded) for encoded in requests["code"].to_pylist()
        ]
        distinct = np.unique_all(np.concatenate(fingerprints))
        is_duplicate = distinct.counts[distinct.inverse_indices] > 1
        masks = np.split(
            is_duplicate, lengths_to_offsets(list(map(len, fingerprints)))[1:-1]
        )
        bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks])
        return requests.select(["sender", "owner"]).append_column("bitmap", bitmaps)

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit every row, including its text unless a response confirmed it as unique.

        A row that has moved from the partition that sent its fingerprint finds no response and is
        verified. The result is therefore correct even if the input partitioning changes between
        passes.
        """
        unique_fingerprints = self._cleared(TaskContext.get().partitionId())
        for batch in split_batches(batches):
            texts = self._compared(batch)
            fingerprints = self._prints(texts)
            is_unique = (
                unique_fingerprints[np.searchsorted(unique_fingerprints, fingerprints)]
                == fingerprints
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_sha256": [sha256(text).hexdigest() for text in texts],
                    "suspect": pa.array(texts, pa.binary(), mask=is_unique),
                }
            )

    def _cleared(self, sender: int) -> np.ndarray:
        """Return a sender's globally unique fingerprints, sorted, plus an upper-bound sentinel."""
        responses = read_parquet_rows(f"{self.folder}/answers/sender={sender}")
        bitmaps = {
            row["owner"]: np.frombuffer(row["bitmap"], np.uint8) for row in responses
        }
        unique_fingerprints = [[self.owners * self.span]]
        for request in read_parquet_rows(f"{self.folder}/messages/sender={sender}"):
            fingerprints = decode_sorted(request["code"]) + request["owner"] * self.span
            unique_fingerprints.append(
                fingerprints[
                    np.unpackbits(bitmaps[request["owner"]], count=len(fingerprints))
                    == 0
                ]
            )
        return np.sort(np.concatenate(unique_fingerprints))

    def _compared(self, batch: pa.RecordBatch) -> list[bytes]:
        texts = pc.ascii_lower(batch["text"]) if self.fold_case else batch["text"]
        return texts.cast(pa.binary()).to_pylist()

    def _prints(self, texts: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))
        return (hashes % (self.owners * self.span)).astype(np.int64)


def _screen_for_duplicates(
    texts_df: DataFrame, exchange: _FingerprintExchange
) -> DataFrame:
    """Run the exchange, persisting requests and responses by sender so retried tasks find them."""
    requests_path = f"{exchange.folder}/messages"
    responses_path = f"{exchange.folder}/answers"
    texts_df.select("text").mapInArrow(exchange.send, _REQUEST_SCHEMA).write.parquet(
        requests_path, partitionBy="sender"
    )
    requests_df = texts_df.sparkSession.read.schema(_REQUEST_SCHEMA).parquet(
        requests_path
    )
    responses_df = requests_df.groupBy("owner").applyInArrow(
        exchange.answer, _RESPONSE_SCHEMA
    )
    responses_df.repartition("sender").write.parquet(
        responses_path, partitionBy="sender"
    )
    screened_df = texts_df.mapInArrow(exchange.receive, _SCREENED_SCHEMA)
    return materialise(
        screened_df.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )


def _verify(suspects: DataFrame) -> DataFrame:
    """Verify duplicate candidates by grouping on their exact bytes.

    Duplicates are partially aggregated before the shuffle, and skewed groups are split after it.
    """
    group_keys = ["text_sha256", "suspect"]
    groups_df = suspects.groupBy(*group_keys).agg(
        *exprs("max(struct(doc_id, row_id)) AS keeper", "count(*) AS group_size")
    )
    return join_skewed(suspects, groups_df, group_keys).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_id = keeper.row_id AS kept",
        "text_sha256",
    )
