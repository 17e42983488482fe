"""Helpers shared by the text operators: stored intermediate tables, words, packed arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space; ``bytes.split()`` finds the same.
WORD = r"[^\x20\x09-\x0D]+"

#: Words kept in a worker's memory of hashes before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Order value of a missing document id: after every real one.
NO_ID = 2**63 - 1


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it, in any case of its letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def buckets(df: DataFrame) -> int:
    """Number of hash buckets for a packed shuffle: a few to each shuffle partition, so that
    buckets even out and one bucket's rows fit in a task."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compressed(df: DataFrame, column: str) -> DataFrame:
    """The rows with a binary column in compressed form (null: of an empty value), which halves
    what a shuffle of whole texts writes."""
    at = df.columns.index(column)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            yield batch.set_column(at, column, pa.array([small.compress(x.as_py() or b"") for x in batch.column(at)], pa.binary()))
    return df.mapInArrow(shrink, df.schema)


class WordHashes(dict):
    """64-bit hashes of words, computed when first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as one compressed value; bytes of like weight lie together."""
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    return zstandard.compress(b"".join(planes), 1)


def unpack(data: bytes, *dtypes: str) -> list[np.ndarray]:
    """The arrays that :func:`pack` put together."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    sizes = [np.dtype(t).itemsize for t in dtypes]
    n, at, out = len(raw) // sum(sizes), 0, []
    for dtype, size in zip(dtypes, sizes):
        out.append(np.ascontiguousarray(raw[at:at + n * size].reshape(size, n).T).view(dtype).ravel())
        at += n * size
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))
