"""Token ids packed into sequences of one length, with little padding and no lost token."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens packed together in a task; bounds its memory.
PACKED_AT_ONCE = 4_000_000


def load_encoding(ranks: bytes):
    """The byte-pair encoding of a rank file's content."""
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Groups segments into bins of ``capacity``: each, the longest first, goes to the bin with
    the least room that still holds it.

    A segment tree over the amounts of room tells which of them any open bin has, so the search
    takes as many steps as the capacity has binary digits."""
    size = 1 << capacity.bit_length()
    tree, open_bins, bins = [0] * (2 * size), [[] for _ in range(capacity + 1)], []

    def change(room: int, by: int) -> None:
        at = room + size
        while at:
            tree[at] += by
            at >>= 1

    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        at = length + size
        if not tree[at]:  # up, until the subtree to the right has room
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            at += at > 1
        if at == 1:
            room = capacity
            bins.append([])
            chosen = len(bins) - 1
        else:
            while at < size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
            room = at - size
            chosen = open_bins[room].pop()
            change(room, -1)
        bins[chosen].append(segment)
        open_bins[room - length].append(chosen)
        change(room - length, 1)
    return bins


def _matrix(segments: list[tuple], capacity: int, padding: int) -> pa.RecordBatch:
    """Packed rows of the segments (doc_id, offset, ids)."""
    bins = best_fit(np.array([len(s[2]) for s in segments]), capacity)
    rows = []
    for members in bins:
        chosen = [segments[i] for i in members]
        lengths = [len(s[2]) for s in chosen]
        used = sum(lengths)
        ids = np.full(capacity, padding, "<u4")
        ids[:used] = np.concatenate([s[2] for s in chosen])
        positions = np.zeros(capacity, "<u4")
        positions[:used] = np.concatenate([np.arange(n) for n in lengths])
        rows.append((ids.tobytes(), positions.tobytes(), [0, *np.cumsum(lengths).tolist()],
                     [s[0] for s in chosen], [s[1] for s in chosen]))
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _PACKED)], schema=_PACKED)


_PACKED = pa.schema([("ids", pa.binary()), ("positions", pa.binary()), ("segment_ends", pa.list_(pa.int32())),
                     ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])


def pack_tokens(docs: DataFrame, ranks_path: str, length: int = 2048, end_token: int = 50256) -> DataFrame:
    """Every document's tokens in rows of ``length`` token ids.

    Columns: ids and positions (little-endian unsigned 32-bit integers, so the rows' bytes are
    those of a matrix; positions start again at 0 with each segment), segment_ends (cumulative
    lengths, from 0), doc_ids and offsets (each segment's document and its first token's place in
    it).  A document ends with ``end_token``, which also fills up a row; one longer than a row is
    split into whole rows and a rest.  Nothing is cut off: segments by offset give back the text.

    Documents are packed within their task, so no token is shuffled.  A null or empty text gives
    no segment, repeated rows are packed each time, an empty table gives no rows."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one fixed vocabulary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, segments, waiting = load_encoding(ranks.value), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not (text := text.as_py()):
                    continue
                ids = np.array([*encoding.encode_ordinary(text), end_token], "<u4")
                segments += [(doc_id, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                waiting += len(ids)
                if waiting >= PACKED_AT_ONCE:
                    yield _matrix(segments, length, end_token)
                    segments, waiting = [], 0
        if segments:
            yield _matrix(segments, length, end_token)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, offsets array<long>")


def ranks_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token rows."""
    return pack_tokens(read_table(spark, root, "documents"), ranks_file())
