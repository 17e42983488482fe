"""Removal of byte strings that occur more than once, found on a Burrows-Wheeler transform."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import buckets, compressed, pack, unpack
from strata.llm.spans import batch_of, cut_out, groups, keyed, merged_spans, packed_spans, read_spans
from strata.llm.substring_dedup import rolling_hashes
from strata.sources.tables import read_table

#: Bytes whose anchors are sought together in a task; longer texts are taken in overlapping parts.
BLOCK_BYTES = 2_000_000

#: Bytes of an anchor.
ANCHOR = 64

#: Bytes up to which segments of several anchors share one transform.
TRANSFORM_BYTES = 400_000

#: Ends a segment in a transform; UTF-8 text never holds this byte.
END = 255

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_ANCHOR = ("<u8", "<i8", "<i4", "<u4", "<u4")


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones, in a fixed number of passes."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onwards = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:n], upto[width - 1:width - 1 + n])


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, last start) of runs of ``length``-byte strings.

    A string's anchor is its 64-byte part with the least hash, the first if there are several,
    so equal strings have equal anchors at one place within them, wherever they stand.  ``ends``
    has for every byte where its text ends; no string crosses that."""
    size = min(ANCHOR, length)
    h = rolling_hashes(_BYTE_VALUES[text], size, _BASE)
    place = np.arange(len(h), dtype=np.uint64)
    at = (window_minima((h & ~np.uint64(0xFFFFFF)) | place, length - size + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.nonzero(np.arange(len(at)) + length <= ends[:len(at)])[0]
    if not len(starts):
        return (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    opens = np.concatenate([[True], (np.diff(at[starts]) != 0) | (np.diff(starts) != 1)])
    first, last = starts[opens], starts[np.concatenate([opens[1:], [True]])]
    return h[at[first]], first, last


def _parts(rows: Iterator[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple]:
    """(text, ends, id, check, offset) of many texts laid end to end, each array by byte or text.
    ``rows`` are (id, check, offset in the document, bytes)."""
    held, size = [], 0
    for doc_id, check, offset, data in rows:
        for a in range(0, max(1, len(data) - length + 1), BLOCK_BYTES):
            piece = data[a:a + BLOCK_BYTES + length - 1]
            if len(piece) >= length:
                held.append((doc_id, check, offset + a, piece))
                size += len(piece)
            if size >= BLOCK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _runs(held: list[tuple[int, int, int, bytes]], length: int) -> tuple:
    """Text and anchored runs of texts laid end to end, with each run's id, check and offset."""
    text = np.frombuffer(b"".join(x[3] for x in held), np.uint8)
    sizes = np.array([len(x[3]) for x in held])
    begins = np.cumsum(sizes) - sizes
    h, first, last = anchored_runs(text, np.repeat(begins + sizes, sizes), length)
    of = np.searchsorted(begins, first, side="right") - 1
    ids, checks, offsets = (np.array([x[i] for x in held], np.int64)[of] for i in range(3))
    return text, h, first, last, ids, checks, offsets + first - begins[of]


def candidate_regions(rows: DataFrame, length: int) -> DataFrame:
    """(id, check, spans): the parts of each text whose anchors occur more than once anywhere.
    Only these can hold repeated strings, so only these are compared in full."""
    n_buckets = buckets(rows)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((i, c, 0, t.as_py() or b"") for b in batches for i, c, t in zip(
            b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)))
        for held in _parts(texts, length):
            _, h, first, last, ids, checks, starts = _runs(held, length)
            order = np.argsort(h, kind="stable")
            same = h[order][1:] == h[order][:-1]
            head = np.concatenate([[True], ~same])
            known = order[~head | np.concatenate([same, [False]])]
            out = [(t, t, data) for t, data in packed_spans(
                ids[known], checks[known], starts[known], (last - first)[known] + length, n_buckets)]
            for at, part in groups((h % np.uint64(n_buckets)).astype(np.int64), order[head]):
                out.append((at, None, pack(*(x[part].astype(t) for x, t in zip(
                    (h, ids, checks, starts, last - first + length), _ANCHOR)))))
            yield batch_of(out, _SENT)

    def repeated(table: pa.Table) -> pa.Table:
        sent = list(zip(table.column("target").to_pylist(), table.column("data").to_pylist()))
        known = [x for x in sent if x[0] is not None]
        parts = [unpack(data, *_ANCHOR) for target, data in sent if target is None]
        if parts:
            h, ids, checks, starts, lengths = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(h, kind="stable")
            same = h[order][1:] == h[order][:-1]
            again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            known += packed_spans(ids[again], checks[again], starts[again], lengths[again], n_buckets)
        return pa.Table.from_batches([batch_of(known, _FOUND)])

    return merged_spans(rows.select("id", "check", "text").mapInArrow(anchors, "bucket long, target long, data binary")
                        .groupBy("bucket").applyInArrow(repeated, "target long, data binary"))


_SENT = pa.schema([("bucket", pa.int64()), ("target", pa.int64()), ("data", pa.binary())])
_FOUND = pa.schema([("target", pa.int64()), ("data", pa.binary())])
_SEGMENTS = pa.schema([*_SENT, ("texts", pa.binary())])


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of at least their first ``depth`` bytes, by doubling prefixes."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    covered = 8
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])]).astype(np.uint64) + np.uint64(1)
        if covered >= depth or int(rank[order[-1]]) == n:
            return order
        further = np.zeros(n, np.uint64)
        further[:max(0, n - covered)] = rank[covered:]
        key = (rank << np.uint64(32)) | further
        covered *= 2


def repeated_starts(text: np.ndarray, counted: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length``-byte string at each counted start also stands at another one.

    On the Burrows-Wheeler transform, breadth first: places between neighbouring suffixes that
    share 0 bytes come first; from those that share l bytes, extending backwards by a byte value
    leads to those that share l + 1.  After ``length`` steps, neighbours without a value share at
    least ``length`` bytes, and longer common prefixes are never worked out.

    Place j lies between the suffixes that extend two successive occurrences of a value in the
    transform, and is reached from any place between these.  Where they adjoin, as nearly always
    in repeated text, that is a single one; only the others are searched for fresh places."""
    n = len(text)
    order = sorted_suffixes(text, length + 1)
    transform = text[order - 1]
    source = np.argsort(transform, kind="stable")
    extended = np.empty(n, np.int64)
    extended[source] = np.arange(n)
    begins = np.concatenate([[True], np.diff(transform[source]) != 0])
    apart = np.nonzero(~begins & (np.diff(source, prepend=-1) != 1))[0]
    parted = begins.copy()
    fresh = np.nonzero(begins)[0]
    for _ in range(length - 1):
        apart = apart[~parted[apart]]
        until = np.zeros(n, np.int32)
        until[fresh] = 1
        np.cumsum(until, out=until)
        reached = np.concatenate([extended[fresh], apart[until[source[apart]] > until[source[apart - 1]]]])
        fresh = np.unique(reached[~parted[reached]])
        if not len(fresh):
            break
        parted[fresh] = True
    alike = np.cumsum(parted)
    members = np.bincount(alike, weights=counted[order])
    found = np.zeros(n, bool)
    found[order] = members[alike] > 1
    return found & counted


def compare_segments(segments: list[tuple[int, bytes]], length: int) -> list[np.ndarray]:
    """For distinct segments (anchor, bytes): which of their string starts recur in another.
    Segments of one anchor always meet in one transform."""
    by_anchor, results = defaultdict(list), [np.zeros(len(s) - length + 1, bool) for _, s in segments]
    for i, (anchor, _) in enumerate(segments):
        by_anchor[anchor].append(i)
    waiting, size = [], 0
    alike = [x for x in by_anchor.values() if len(x) > 1]
    for k, members in enumerate(alike):
        waiting += members
        size += sum(len(segments[i][1]) + 1 for i in members)
        if size >= TRANSFORM_BYTES or k == len(alike) - 1:
            text = np.frombuffer(b"".join(segments[i][1] + bytes([END]) for i in waiting), np.uint8)
            counted, at, places = np.zeros(len(text), bool), 0, []
            for i in waiting:
                places.append(slice(at, at + len(results[i])))
                counted[places[-1]] = True
                at += len(segments[i][1]) + 1
            found = repeated_starts(text, counted, length)
            for i, place in zip(waiting, places):
                results[i] = found[place]
            waiting, size = [], 0
    return results


def repeated_strings(regions: DataFrame, length: int) -> DataFrame:
    """(id, check, spans): the bytes covered by repeated strings, from rows of id, check, text
    (compressed) and spans (the regions to compare).

    A region is cut into segments, one for each run of strings with a common anchor; segments of
    one anchor meet.  Equal segments are told by their hash, sent once from each block and
    repeated as a whole; only different ones with a common anchor are transformed."""
    n_buckets = buckets(regions)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for b in batches:
                for i, c, t, spans in zip(*(b.column(k).to_pylist() for k in range(4))):
                    text = zstandard.decompress(t)
                    yield from ((i, c, start, text[start:end]) for start, end in read_spans(spans))
        for held in _parts(parts(), length):
            text, h, first, last, ids, checks, starts = _runs(held, length)
            raw, ends = text.tobytes(), last + length
            content = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64)
            order = np.argsort(content, kind="stable")
            same = content[order][1:] == content[order][:-1]
            head = np.concatenate([[True], ~same])
            known = order[~head | np.concatenate([same, [False]])]
            out = [(t, t, data, None) for t, data in packed_spans(
                ids[known], checks[known], starts[known], (ends - first)[known], n_buckets)]
            for at, part in groups((h % np.uint64(n_buckets)).astype(np.int64), order[head]):
                out.append((at, None, pack(*(x[part].astype(t) for x, t in zip(
                    (h, ids, checks, starts, ends - first), _ANCHOR))),
                    zstandard.compress(b"".join(raw[first[i]:ends[i]] for i in part), 1)))
            yield batch_of(out, _SEGMENTS)

    def compared(table: pa.Table) -> pa.Table:
        sent = list(zip(*(table.column(c).to_pylist() for c in ("target", "data", "texts"))))
        known = [x[:2] for x in sent if x[0] is not None]
        copies: dict[tuple[int, bytes], list[tuple[int, int, int]]] = defaultdict(list)
        for target, data, texts in sent:
            if target is None:
                raw, at = zstandard.decompress(texts), 0
                for h, doc_id, check, start, size in zip(*(x.tolist() for x in unpack(data, *_ANCHOR))):
                    copies[h, raw[at:at + size]].append((doc_id, check, start))
                    at += size
        found = []
        for ((_, text), places), again in zip(copies.items(), compare_segments(list(copies), length)):
            if len(places) > 1:
                found += [(*p, len(text)) for p in places]
            elif again.any():
                edges = np.nonzero(np.diff(np.concatenate([[0], again.view(np.int8), [0]])))[0].tolist()
                doc_id, check, start = places[0]
                found += [(doc_id, check, start + a, b - a + length - 1) for a, b in zip(edges[::2], edges[1::2])]
        if found:
            known += packed_spans(*np.array(found, np.int64).T, n_buckets)
        return pa.Table.from_batches([batch_of(known, _FOUND)])

    return merged_spans(regions.select("id", "check", "text", "spans")
                        .mapInArrow(segments, "bucket long, target long, data binary, texts binary")
                        .groupBy("bucket").applyInArrow(compared, "target long, data binary"))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, removed (maximal byte spans) and kept (bytes) of every document.

    A byte goes when a string of ``length`` bytes around it also starts anywhere else, in the
    same text or another; all copies go, the first too.  Texts are taken as UTF-8 bytes, so kept
    bytes may begin within a character.

    A null text is empty; texts shorter than ``length`` stay whole; rows with equal doc_id and text
    are copies of each other; an empty table gives no rows."""
    rows = keyed(docs)
    small = compressed(rows, "text")
    regions = small.join(candidate_regions(rows, length), ["id", "check"])
    spans = repeated_strings(regions, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for doc_id, packed_text, packed in zip(*(batch.column(k).to_pylist() for k in range(3))):
                text, removed = zstandard.decompress(packed_text), read_spans(packed)
                results.append((doc_id, len(text), sum(b - a for a, b in removed),
                                [{"start": a, "end": b} for a, b in removed], b"".join(cut_out(text, removed))))
            yield batch_of(results, _CUT)
    return small.join(spans, ["id", "check"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept binary")


_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                  ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What string removal leaves of every document, as counts and a digest."""
    cut = remove_repeated_strings(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
