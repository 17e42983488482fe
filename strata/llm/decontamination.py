"""Training documents that hold items of a benchmark, found through a BM25 index of the items."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name
from strata.sources.tables import read_table

#: Items indexed together.  Bounds what is sent to every task; further items make further passes.
INDEXED_ITEMS = 2048

#: Neighbouring items that share one upper bound.
BLOCK = 8

#: BM25 saturation and length weight.
K1, B = 1.2, 0.75

#: Words in a shingle; an item of fewer is one shingle.
SHINGLE = 5

_WORD = re.compile(r"\w+")
_LAST_SENTENCE = re.compile(r"[.?!]\s+(?=[^.?!]*\w[^.?!]*[.?!]*\s*$)")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(words: list[str], width: int = SHINGLE) -> set[tuple[str, ...]]:
    """Runs of ``width`` words; a shorter text is one run."""
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


class ItemIndex:
    """Inverted index of items.  A term's weight in an item is its BM25 score as a share of what
    the item scores against itself, so one threshold suits all items.  ``bounds`` has for every
    term the largest weight in each block of items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = [words_of(text) for _, text in items]
        self.item_ids = [item_id for item_id, _ in items]
        self.longest = max(map(len, words))
        self.widths = [min(SHINGLE, len(w)) for w in words]
        self.shingles = [shingles(w) for w in words]
        cut = [_LAST_SENTENCE.search(text) for _, text in items]
        asked = [len(words_of(text[:m.end()])) if m else len(w) * 3 // 4 for (_, text), w, m in zip(items, words, cut)]
        self.parts = [(set(w[:n]), set(w[n:])) for w, n in zip(words, asked)]
        held, mean = Counter(t for w in words for t in set(w)), sum(map(len, words)) / len(words)
        self.terms: dict[str, int] = {}
        self.postings: list[dict[int, list[tuple[int, float]]]] = []
        for item, w in enumerate(words):
            score = {t: math.log(1 + (len(words) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1)
                     / (n + K1 * (1 - B + B * len(w) / mean)) for t, n in Counter(w).items()}
            full = sum(score.values())
            for t, s in score.items():
                at = self.terms.setdefault(t, len(self.terms))
                if at == len(self.postings):
                    self.postings.append(defaultdict(list))
                self.postings[at][item // BLOCK].append((item, s / full))
        self.bounds = np.zeros((len(self.terms), -(-len(words) // BLOCK)), np.float32)
        for at, blocks in enumerate(self.postings):
            for block, entries in blocks.items():
                self.bounds[at, block] = max(s for _, s in entries)

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items that a passage with these distinct terms scores at least ``threshold`` on.
        Blocks whose bounds add up to less are skipped; in the others postings are added up."""
        found = []
        for block in np.nonzero(self.bounds[terms].sum(axis=0) >= threshold - 1e-4)[0].tolist():
            scores: dict[int, float] = defaultdict(float)
            for at in terms.tolist():
                for item, score in self.postings[at].get(block, ()):
                    scores[item] += score
            found += [(item, score) for item, score in scores.items() if score >= threshold]
        return found


def _overlap(part: set, of: set) -> float:
    return len(part & of) / len(part) if part else 1.0


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap, shingle_overlap), one row for
    each document and benchmark item that it holds.

    Every document is read in passages of twice the longest item, half overlapping, so an item
    lies whole in one.  Each passage queries the index; a hit counts when the passage holds at
    least ``overlap`` of the item's five-word shingles, of its question's words and of its
    answer's.  Shorter items count as one shingle.  The answer is an item's last sentence, or its last quarter if it has only one.

    Letters' case and punctuation don't matter.  Null and empty texts and items match nothing;
    rows that repeat a doc_id give one row; with no items or documents there are no rows."""
    usable = items.select(F.col("item_id").cast("long"), "text").filter(F.col("text").rlike(r"(?U)\w")).orderBy("item_id", "text")
    rows, results = ((r.item_id, r.text) for r in usable.toLocalIterator()), []
    while part := list(islice(rows, INDEXED_ITEMS)):
        results.append(_find(docs, part, threshold, overlap))
    if not results:
        return docs.sparkSession.createDataFrame([], _FOUND)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in (
        "score", "question_overlap", "answer_overlap", "shingle_overlap")])


_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, shingle_overlap double"


def _find(docs: DataFrame, items: list[tuple[int, str]], threshold: float, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # INDEXED_ITEMS at most

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        step = index.longest
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                terms = np.array([index.terms.get(w, -1) for w in words], np.int64)
                for at in range(0, max(1, len(words) - step), step):
                    query = np.unique(terms[at:at + 2 * step])
                    query = query[query >= 0]
                    hits = index.search(query, threshold) if len(query) else []
                    if not hits:
                        continue
                    passage = words[at:at + 2 * step]
                    held, runs = set(passage), {}
                    for item, score in hits:
                        parts = [_overlap(p, held) for p in index.parts[item]]
                        width = index.widths[item]
                        if width not in runs:
                            runs[width] = shingles(passage, width)
                        of_runs = _overlap(index.shingles[item], runs[width])
                        if min(*parts, of_runs) >= overlap:
                            rows.append((doc_id, index.item_ids[item], score, *parts, of_runs))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(columns)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "shingle_overlap"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns of ``docs``."""
    key, row_hash = free_name(docs, "row_hash"), F.xxhash64("doc_id", "text")
    held = find_benchmark_items(docs.select(row_hash.alias("doc_id"), "text"), items)
    return docs.withColumn(key, row_hash).join(held.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
