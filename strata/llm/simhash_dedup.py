"""SimHash near-duplicates, linked by covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import stored
from strata.sources.tables import read_table

BITS = 64

#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16

#: Bucket size up to which all pairs are compared; larger ones are searched by flipping bits.
COMPARED = 512


def fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set when it is set in more
    than half of the shingles' hashes.  0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:len(words) - width].tolist()], (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint (as a signed long) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(compute, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides all differing bits of any pair within ``radius``.

    Each bit position gets a nonzero vector of ``radius + 1`` binary digits; each nonzero vector
    of that length makes a mask of the positions not orthogonal to it.  For up to ``radius``
    positions some vector is orthogonal to all of theirs, and its mask leaves them out."""
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (v & vectors[bit % len(vectors)]).bit_count() % 2) for v in vectors]


def bucket_links(values: np.ndarray, free: np.ndarray, radius: int) -> np.ndarray:
    """The least member reachable from each of the distinct ``values`` within a bucket.

    ``free`` are the single bits in which members can differ.  A large bucket is searched by
    flipping up to ``radius`` of them in all values at once and looking the results up, so work
    grows with its size and not with its pairs."""
    values = np.sort(values)
    n, near = len(values), []
    if n <= COMPARED:
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= radius, 1))
        near.append((a, b))
    else:
        flips = {0}
        for _ in range(radius):
            flips |= {f ^ int(bit) for f in flips for bit in free}
        for flip in sorted(flips - {0}):
            other = values ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(values, other), n - 1)
            a = np.nonzero((values[at] == other) & (at > np.arange(n)))[0]
            near.append((a, at[a]))
    a, b = (np.concatenate(x) for x in zip(*near))
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return np.stack([values, values[label]])
        label = new


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other,
    at most one per fingerprint and mask instead of one per pair.

    A bucket holds fingerprints that agree on all bits of a mask (37 of 64 for radius 2), without
    repeats, so even many copies of one text add a single value."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(_signed(m)).alias("key"))
                       for i, m in enumerate(masks)])
    members = (distinct.select("fp", F.explode(tables).alias("t")).groupBy("t.mask", "t.key")
               .agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1).select("mask", "fps"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        for batch in batches:
            for mask, fps in zip(batch.column(0).to_pylist(), batch.column(1)):
                free = bits[(bits & np.uint64(masks[mask])) == 0]
                values = fps.values.to_numpy(zero_copy_only=False).view(np.uint64)
                a, b = bucket_links(values, free, radius).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
    return members.mapInArrow(link, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fp and component_id (the least doc_id reachable by links) for every document.

    Texts are lower-cased (A-Z), split at ASCII white space and hashed as word shingles;
    fingerprints link when at most ``radius`` bits differ.  Links are sought between distinct
    fingerprints only.  Texts without words (null, empty) have fingerprint 0 and form a group
    like any other; repeated rows are copies; rows without a doc_id belong to their group, which
    has a null component_id when no member has one.  An empty table gives no rows."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, radius))
    grouped = distinct.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the least doc_id stays.

    Texts without words say nothing about each other and all stay, as do rows without a doc_id.
    Of rows that repeat a doc_id all stay or none."""
    groups = near_duplicate_groups(docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")), shingle, radius)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
