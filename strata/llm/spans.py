"""Removal spans found piece by piece, put together for each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import NO_ID, mixed, pack, unpack

#: Document id, hash of its text (tells rows that share an id apart), start and length.
SPAN = ("<i8", "<i4", "<u4", "<u4")

_MERGED = pa.schema([("id", pa.int64()), ("check", pa.int32()), ("spans", pa.binary())])


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, id (never null), check and text as bytes."""
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash("text").alias("check"), F.col("text").cast("binary").alias("text"))


def groups(key: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The chosen positions by their key, in order within each."""
    chosen = chosen[np.argsort(key[chosen], kind="stable")]
    for part in np.split(chosen, np.nonzero(np.diff(key[chosen]))[0] + 1) if len(chosen) else []:
        yield int(key[part[0]]), part


def packed_spans(ids: np.ndarray, checks: np.ndarray, starts: np.ndarray, lengths, n_buckets: int) -> Iterator[tuple[int, bytes]]:
    """Spans packed by the bucket in which those of their document meet."""
    lengths = np.broadcast_to(lengths, starts.shape)
    target = (mixed(ids.astype(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)
    for at, part in groups(target, np.arange(len(ids))):
        yield at, pack(*(x[part].astype(t) for x, t in zip((ids, checks, starts, lengths), SPAN)))


def batch_of(rows, schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def merged_spans(found: DataFrame) -> DataFrame:
    """(id, check, spans) with each document's spans merged where they overlap or touch, as packed
    starts and ends, from rows of (target, data) as :func:`packed_spans` makes them."""
    def merge(table: pa.Table) -> pa.Table:
        ids, checks, start, length = (np.concatenate(x).astype(np.int64) for x in zip(
            *(unpack(d, *SPAN) for d in table.column("data").to_pylist())))
        order = np.lexsort((start, checks, ids))
        ids, checks, start, end = ids[order], checks[order], start[order], (start + length)[order]
        document = np.concatenate([[0], np.cumsum((np.diff(ids) != 0) | (np.diff(checks) != 0))])
        shift = document * (int(end.max()) + 1)  # one number line for all documents
        reach = np.maximum.accumulate(end + shift)
        opens = np.concatenate([[True], (start + shift)[1:] > reach[:-1]]) | np.concatenate([[True], np.diff(document) != 0])
        closes = np.concatenate([opens[1:], [True]])
        first, last, document = start[opens], (reach - shift)[closes], document[opens]
        cuts = np.nonzero(np.diff(document))[0] + 1
        ids, checks = ids[opens], checks[opens]
        return pa.Table.from_batches([batch_of(
            [(int(ids[p[0]]), int(checks[p[0]]), pack(first[p].astype("<u4"), last[p].astype("<u4")))
             for p in np.split(np.arange(len(ids)), cuts)], _MERGED)])
    return found.groupBy("target").applyInArrow(merge, "id long, check int, spans binary")


def read_spans(packed: bytes | None) -> list[tuple[int, int]]:
    """Starts and ends of a document's merged spans."""
    return list(zip(*(x.tolist() for x in unpack(packed, "<u4", "<u4")))) if packed else []


def cut_out(whole, spans: list[tuple[int, int]]) -> list:
    """The parts of a sequence outside the spans."""
    edges = [0, *(x for span in spans for x in span), len(whole)]
    return [whole[a:b] for a, b in zip(edges[::2], edges[1::2])]
