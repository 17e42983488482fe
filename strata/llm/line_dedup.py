"""Near-duplicate lines across documents, by a join on equal segments and an edit-distance check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import buckets, mixed, pack, unpack
from strata.llm.components import connected_components
from strata.llm.spans import batch_of, groups
from strata.session import stored
from strata.sources.tables import read_table

#: Different lines hashed together in a task; bounds its memory.
BLOCK_LINES = 50_000

#: Lines whose parities are computed together.
PARITY_LINES = 256

#: Pairs of entries compared at once.
COMPARED_AT_ONCE = 4_000_000

#: Key, line and the parities of its characters and of its character pairs.
_ENTRY = ("<u8", "<u8", "<u8", "<u8")

_SENT = pa.schema([("bucket", pa.int64()), ("data", pa.binary())])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def line_hash(line: str) -> int:
    """A line's identity, as a signed 64-bit hash."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(line)).view(np.int64))


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """(start, size) of ``parts`` pieces of a line, the later ones longer by one at most."""
    size, longer = divmod(length, parts)
    sizes = [size] * (parts - longer) + [size + 1] * longer
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def probes(length: int, max_edits: int) -> list[tuple[int, int, int, int]]:
    """(indexed length, segment, start, size) of all parts of a line to look up.

    Lines within ``max_edits`` edits share a segment of the shorter one unchanged, since there is
    one segment more than edits.  If it is the first unchanged one, edits before it can have moved
    it by as many places as there are earlier segments, and those after it bound the shift from
    the other end.  A line looks up lines up to ``max_edits`` shorter, itself included."""
    found = []
    for shorter in range(max_edits + 1):
        for i, (start, size) in enumerate(segments(length - shorter, max_edits + 1)):
            after = max_edits - i
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                if 0 <= start + shift <= length - size:
                    found.append((length - shorter, i, start + shift, size))
    return found


def allowed_edits(length: int, max_edits: int, chars_per_edit: int) -> int:
    """Edits by which a line may differ from one of ``length`` characters, the longer of the two."""
    return min(max_edits, length // chars_per_edit)


def places_of(length: int, max_edits: int, chars_per_edit: int) -> list[tuple[int, int, int]]:
    """(seed, start, end) of all parts of a line to hash: those that it looks up, and its own segments
    for each number of edits that a longer line may allow.  The seed tells length, edits and segment."""
    own = allowed_edits(length, max_edits, chars_per_edit)
    found = {(own, *probe) for probe in probes(length, own)} if own else set()
    for longer in range(max_edits + 1):
        edits = allowed_edits(length + longer, max_edits, chars_per_edit)
        if edits >= max(longer, 1):
            found |= {(edits, length, i, start, size) for i, (start, size) in enumerate(segments(length, edits + 1))}
    return [(indexed << 16 | edits << 8 | i, start, start + size) for edits, indexed, i, start, size in sorted(found)]


def parities(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each line (none empty), the parity of how often each class of characters, and of
    neighbouring pairs, occurs.  An edit changes at most two of the first kind and four of the second."""
    points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(x) for x in lines])
    starts = np.concatenate([[0], ends[:-1]])
    one = np.uint64(1) << (mixed(points) & np.uint64(63))
    two = np.uint64(1) << (mixed(points * np.uint64(1 << 21) + np.append(points[1:], np.uint64(0))) & np.uint64(63))
    two[ends - 1] = 0
    return np.bitwise_xor.reduceat(one, starts), np.bitwise_xor.reduceat(two, starts)


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether ``limit`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit i of ``reach[k]`` tells that the first i characters of ``a`` and those of ``b`` read so far
    are within k edits; all are updated together, in a band of ``limit`` places to either side."""
    if abs(len(a) - len(b)) > limit:
        return False
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    reach = [(2 << k) - 1 for k in range(limit + 1)]
    for j, character in enumerate(b, 1):
        band = ((2 << 2 * limit) - 1) << j >> limit
        equal, before, new = places.get(character, 0), 0, 0
        for k, old in enumerate(reach):
            new = ((old & equal) << 1 | before | before << 1 | new << 1) & band
            before, reach[k] = old, new
        if not new:
            return False
    return bool(reach[limit] >> len(a) & 1)


def candidate_pairs(docs: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """(a, b): hashes of different lines that share a segment and differ in few parities."""
    n_buckets = buckets(docs)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, places = set(), {}

        def block() -> pa.RecordBatch:
            texts, key, sizes = list(lines), [], []
            for text in texts:
                if len(text) not in places:
                    places[len(text)] = places_of(len(text), max_edits, chars_per_edit)
                own = {xxhash.xxh3_64_intdigest(text[start:end], seed) for seed, start, end in places[len(text)]}
                key += own
                sizes.append(len(own))
            line = np.array([xxhash.xxh3_64_intdigest(x) for x in texts], np.uint64)
            one, two = (np.concatenate(x) for x in zip(*(parities(texts[i:i + PARITY_LINES]) for i in range(0, len(texts), PARITY_LINES))))
            columns = [np.array(key, np.uint64), *(np.repeat(x, sizes) for x in (line, one, two))]
            bucket = (columns[0] % np.uint64(n_buckets)).astype(np.int64)
            return batch_of([(at, pack(*(x[part] for x in columns))) for at, part in groups(bucket, np.arange(len(bucket)))], _SENT)

        for batch in batches:
            for text in batch.column(0):
                lines.update(x for x in (text.as_py() or "").split("\n") if x.strip())
                if len(lines) >= BLOCK_LINES:
                    yield block()
                    lines, places = set(), {}
        if lines:
            yield block()

    def compare(table: pa.Table) -> pa.Table:
        key, line, one, two = (np.concatenate(x) for x in zip(*(unpack(d, *_ENTRY) for d in table.column("data").to_pylist())))
        order = np.lexsort((line, key))
        order = order[np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(line[order]) != 0)])]
        key, line, one, two = (x[order] for x in (key, line, one, two))
        _, begins, sizes = np.unique(key, return_index=True, return_counts=True)
        found = set()
        last = np.repeat(begins + sizes, sizes)
        left, step = np.nonzero(last > np.arange(len(key)) + 1)[0], 1
        while len(left):  # each entry with the next one of its key, then the one after it, ...
            for a in np.split(left, range(COMPARED_AT_ONCE, len(left), COMPARED_AT_ONCE)):
                b = a + step
                near = (np.bitwise_count(one[a] ^ one[b]) <= 2 * max_edits) & (np.bitwise_count(two[a] ^ two[b]) <= 4 * max_edits)
                found.update(zip(line[a[near]].view(np.int64).tolist(), line[b[near]].view(np.int64).tolist()))
            step += 1
            left = left[last[left] > left + step]
        return pa.Table.from_batches([batch_of([(min(p), max(p)) for p in found], _PAIRS)])

    return (docs.select("text").mapInArrow(keys, "bucket long, data binary")
            .groupBy("bucket").applyInArrow(compare, "a long, b long").distinct())


def line_links(docs: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """(a, b): hashes of different lines within the allowed edits of each other."""
    pairs = stored(candidate_pairs(docs, max_edits, chars_per_edit), "line-pairs")
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {x for text in batch.column(0) for x in (text.as_py() or "").split("\n") if x.strip()}
            yield pa.RecordBatch.from_arrays([pa.array([line_hash(x) for x in found], pa.int64()),
                                              pa.array(list(found), pa.string())], ["line", "text"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            near = [within_edits(x, y, allowed_edits(max(len(x), len(y)), max_edits, chars_per_edit)) for x, y in zip(a, b)]
            yield batch.filter(pa.array(near, pa.bool_())).select(["a", "b"])

    texts = docs.select("text").mapInArrow(lines, "line long, text string").join(wanted, "line", "left_semi")
    texts = stored(texts.groupBy("line").agg(F.first("text").alias("text")), "line-texts")
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"), "line-links")


def near_duplicate_lines(docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 5) -> DataFrame:
    """doc_id, n_lines, n_removed, removed_lines (their numbers, from 0), n_links and classes for every
    document.  classes has the number and class_id of each line; a class has one id in all documents.

    Lines link when ``max_edits`` edits or fewer turn one into the other, and no more than one for every
    ``chars_per_edit`` characters of the longer line; so the shortest lines link only when equal.
    Linked lines and equal ones form a class.  A line is removed when
    one of its class stands earlier: in a document with a smaller doc_id, or before in the same one.
    n_links counts the links of the document's different lines.  Blank lines are left alone.

    A null text has no lines; rows that share a doc_id are not earlier than each other, and a null
    doc_id counts as the greatest; an empty table gives no rows."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").split("\n") for t in batch.column(2)]
            chosen = []
            for lines in texts:
                firsts = {x: i for i, x in reversed([*enumerate(lines)])}
                chosen.append([{"no": i, "line": line_hash(x), "first": firsts[x] == i} for i, x in enumerate(lines) if x.strip()])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(x) if x != [""] else 0 for x in texts], pa.int64()),
                pa.array(chosen, pa.list_(pa.struct([("no", pa.int32()), ("line", pa.int64()), ("first", pa.bool_())])))], ["row", "doc_id", "n_lines", "lines"])

    docs_lines = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        placed, "row long, doc_id long, n_lines long, lines array<struct<no:int,line:long,first:boolean>>"), "lines")
    links = line_links(docs, max_edits, chars_per_edit)
    counts = links.select(F.explode(F.array("a", "b")).alias("line")).groupBy("line").agg(F.count("*").alias("links"))
    classes = connected_components(links).withColumnRenamed("node", "line").join(counts, "line")
    held = docs_lines.select("row", "doc_id", F.explode("lines").alias("l")).select("row", "doc_id", "l.*")
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    firsts = held.groupBy("line").agg(F.min(order).alias("first")).join(classes, "line", "left").withColumn(
        "root", F.coalesce("root", "line"))
    by_class = firsts.groupBy("root").agg(F.min("first").alias("class_first"))
    firsts = firsts.join(by_class, "root").select("line", "root", "class_first", F.coalesce("links", F.lit(0)).alias("links"))
    judged = (held.join(firsts, "line").groupBy("row", "root")
              .agg(F.min("no").alias("first_no"), F.collect_list("no").alias("nos"),
                   F.sum(F.when(F.col("first"), F.col("links")).otherwise(0)).alias("links"), F.first(order > F.col("class_first")).alias("later"))
              .groupBy("row").agg(F.flatten(F.collect_list(F.when(F.col("later"), F.col("nos")).otherwise(
                  F.array_remove("nos", F.col("first_no"))))).alias("removed_lines"), F.sum("links").alias("n_links"),
                   F.flatten(F.collect_list(F.transform("nos", lambda no: F.struct(
                       no.alias("no"), F.col("root").alias("class_id"))))).alias("classes")))
    return docs_lines.drop("lines").join(judged, "row", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.array_sort("removed_lines"), F.array().cast("array<int>")).alias("removed_lines"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.array_sort("classes"), F.array().cast("array<struct<no:int,class_id:long>>")).alias("classes"))


def documents_without_near_lines(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate lines of every document."""
    return near_duplicate_lines(read_table(spark, root, "documents"))
