"""Removal of word passages that occurred before, found by rolling hashes of fixed-length windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import WordHashes, buckets, compressed, mixed, pack, unpack
from strata.llm.spans import batch_of, cut_out, groups, keyed, merged_spans, packed_spans, read_spans
from strata.sources.tables import read_table

#: Words hashed together in a task; bounds its memory.
BLOCK_WORDS = 1_500_000

#: Bases of the two rolling hashes (odd, so each has an inverse modulo 2**64).
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: What a window is sent as.  Seven bytes of a window's hash do, since the second
#: hash has chosen its bucket.
_WINDOW = ("<u4", "<u2", "u1", "<i8", "<i4", "<u4")


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every ``window`` consecutive tokens.

    Differences of the running sum of ``token[i] * base**i`` hold each window at its own power
    of the base, which the inverse power takes off again."""
    n = len(tokens)
    up, down = (np.full(n, b % 2**64, np.uint64) for b in (base, pow(base, -1, 2**64)))
    up[0] = down[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * np.cumprod(up))])
    return mixed((total[window:] - total[:-window]) * np.cumprod(down)[:n - window + 1])


class _Block:
    """Documents of one task, gathered until they are enough to be hashed together."""

    def __init__(self) -> None:
        self.ids, self.checks, self.tokens, self.words = [], [], [], 0

    def add(self, doc_id: int, check: int, tokens: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.checks.append(check)
        self.tokens.append(tokens)
        self.words += len(tokens)

    def rows(self, window: int, n_buckets: int) -> Iterator[tuple]:
        """(bucket, target, data): for each bucket the windows that may be the first of their
        kind; and, with a target, the starts of windows that this block already shows to be
        repeats.  So a passage shared by many documents leaves a block once."""
        order = np.argsort(np.array(self.ids), kind="stable")
        lengths = np.array([len(self.tokens[i]) for i in order])
        tokens = np.concatenate([self.tokens[i] for i in order])
        row = np.repeat(np.arange(len(order)), lengths)
        start = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        inside = np.nonzero(start <= lengths[row] - window)[0]
        h = rolling_hashes(tokens, window, BASES[0])[inside]
        bucket = (rolling_hashes(tokens, window, BASES[1])[inside] % np.uint64(n_buckets)).astype(np.int64)
        ids, checks = np.array(self.ids)[order], np.array(self.checks)[order]
        row, start = row[inside], start[inside]

        by_hash = np.argsort(h, kind="stable")
        same = np.concatenate([[False], h[by_hash][1:] == h[by_hash][:-1]])
        first = by_hash[np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))]
        before = np.concatenate([[0], by_hash[:-1]])
        seen = np.zeros(len(h), bool)
        seen[by_hash] = same & ((ids[row[first]] < ids[row[by_hash]]) | (row[before] == row[by_hash]))

        for target, data in packed_spans(ids[row[seen]], checks[row[seen]], start[seen], window, n_buckets):
            yield target, target, data
        for at, part in groups(bucket, np.nonzero(~seen)[0]):
            r, part_h = row[part], h[part]
            yield at, None, pack(*(x.astype(t) for x, t in zip(
                (part_h, part_h >> np.uint64(32), part_h >> np.uint64(48), ids[r], checks[r], start[part]), _WINDOW)))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, check, spans): the merged word intervals of each document whose windows also start
    earlier.  ``docs`` has id, check and text (binary)."""
    n_buckets = buckets(docs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(), _Block()
        for batch in batches:
            for doc_id, check, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    block.add(doc_id, check, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                if block.words >= BLOCK_WORDS:
                    yield batch_of(block.rows(window, n_buckets), _HASHED)
                    block = _Block()
        if block.words:
            yield batch_of(block.rows(window, n_buckets), _HASHED)

    def compared(table: pa.Table) -> pa.Table:
        rows = list(zip(table.column("target").to_pylist(), table.column("data").to_pylist()))
        known = [r for r in rows if r[0] is not None]
        parts = [unpack(data, *_WINDOW) for target, data in rows if target is None]
        if parts:
            low, middle, high, ids, checks, start = (np.concatenate(x) for x in zip(*parts))
            h = low + (middle.astype(np.uint64) << np.uint64(32)) + (high.astype(np.uint64) << np.uint64(48))
            order = np.lexsort((ids, h))
            h = h[order]
            head = np.concatenate([[True], h[1:] != h[:-1]])
            least = ids[order[np.maximum.accumulate(np.where(head, np.arange(len(h)), 0))]]
            again = order[ids[order] > least]
            known += packed_spans(ids[again], checks[again], start[again], window, n_buckets)
        return pa.Table.from_batches([batch_of(known, _FOUND)])

    return merged_spans(docs.select("id", "check", "text").mapInArrow(hashed, "bucket long, target long, data binary")
                        .groupBy("bucket").applyInArrow(compared, "target long, data binary"))


_HASHED = pa.schema([("bucket", pa.int64()), ("target", pa.int64()), ("data", pa.binary())])
_FOUND = pa.schema([("target", pa.int64()), ("data", pa.binary())])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed, removed (maximal word intervals) and kept_text of every document.

    A word goes when a window of ``window`` words around it also starts earlier: in a document
    with a smaller doc_id, or before in the same one.  Windows are judged on the input, and
    overlapping ones merge into one interval.  Kept words are joined by single spaces.

    Two independent 64-bit hashes stand for a window's words (the second chooses the bucket).
    A null text has no words; rows that share a doc_id are not earlier than each other; a null
    doc_id counts as the greatest; an empty table gives no rows."""
    rows = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for doc_id, text, packed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = zstandard.decompress(text.as_py()).split()
                spans = read_spans(packed)
                kept = [word for part in cut_out(words, spans) for word in part]
                results.append((doc_id, len(words), len(words) - len(kept),
                                [{"start": a, "end": b} for a, b in spans], b" ".join(kept).decode()))
            yield batch_of(results, _CUT)

    return (compressed(rows, "text").join(repeated_windows(rows, window), ["id", "check"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"))


_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.string())])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What passage removal leaves of every document, as counts and a digest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                      F.size("removed").alias("n_spans"))
