"""Spelling variants: words one letter apart, found in a trie of letter-group counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import mixed
from strata.session import stored

#: A word is a run of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"

#: Groups that letters are counted in.  Neighbouring letters fall into different ones.
GROUPS = 8

#: Words in a worker's memory before they are handed on, and words searched at once.
COUNTED_WORDS, SEARCHED_WORDS = 500_000, 200_000

#: Pairs of words compared at once.
COMPARED_PAIRS = 500_000

#: Letters up to which words are compared in bulk; longer ones are compared one by one.
LONGEST_COMPARED = 30

#: Words that share a half up to which they are searched as one trie.
SHARD_WORDS = 50_000

#: Most letter groups by which a larger shard is divided.
MOST_LEVELS = 6

_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less_often", pa.int64()), ("near", pa.string())])


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3, pattern: str = WORD) -> DataFrame:
    """(word, n) of the lower-cased (A-Z) words of all texts with enough letters and occurrences."""
    import re

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(pattern).findall, Counter()
        lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(w for w in find((text.as_py() or "").translate(lower)) if len(w) >= min_letters)
                if len(seen) >= COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()
    return (docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    counts = np.bincount(rows * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS)
    return counts.reshape(-1, GROUPS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


class Letters:
    """Words as rows of letters, to compare many pairs at once."""

    def __init__(self, words: list[str]):
        self.words, self.sizes = words, np.array([len(w) for w in words])
        self.rows = np.array([w[:LONGEST_COMPARED] for w in words], f"U{LONGEST_COMPARED + 1}").view("<u4").reshape(len(words), -1)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The pairs of places whose words are :func:`one_edit_apart`, as a mask."""
        a, b = np.where(self.sizes[a] <= self.sizes[b], a, b), np.where(self.sizes[a] <= self.sizes[b], b, a)
        longer = self.sizes[b] - self.sizes[a]
        width = min(int(self.sizes[b].max(initial=0)), LONGEST_COMPARED) + 1
        near = np.zeros(len(a), bool)
        same = np.nonzero(longer == 0)[0]
        near[same] = (self.rows[a[same], :width] != self.rows[b[same], :width]).sum(1) == 1
        other = np.nonzero(longer == 1)[0]
        short, long = self.rows[a[other], :width], self.rows[b[other], :width]
        from_left = np.argmax(short != long, axis=1)
        moved = (short[:, :-1] != long[:, 1:]) & (np.arange(width - 1) >= from_left[:, None])
        near[other] = ~moved.any(1)
        for i in np.nonzero(self.sizes[b] > LONGEST_COMPARED)[0]:
            near[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return near


class Trie:
    """Words arranged by shard, then by their letter counts, one group a level.

    The words are sorted, so that a node is a range of them; ``edges[level]`` holds (node, count)
    of each child in order, and the child's number is its place there."""

    def __init__(self, shards: np.ndarray, counts: np.ndarray):
        self.order = np.lexsort((*counts.T[::-1], shards))
        node, self.edges = np.zeros(len(shards), np.int64), []
        for values in (np.unique(shards[self.order], return_inverse=True)[1], *counts[self.order].T):
            edges, node = np.unique(node << 32 | values.astype(np.int64), return_inverse=True)
            self.edges.append(edges)
        self.shards = np.unique(shards)
        self.begins = np.searchsorted(node, np.arange(len(self.edges[-1]) + 1))

    def child(self, level: int, nodes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children reached by ``values``, and which of them exist."""
        edges, wanted = self.edges[level], nodes << 32 | values
        at = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
        return at, (edges[at] == wanted) & (values >= 0)

    def search(self, shards: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(asking row, word's place) of all words with at most one letter too many in some group
        and one too few in some group.

        Descends depth first.  At each level the asking rows still on a branch go on together: with
        their own count, and while the budget lasts with one more or one less."""
        place = np.minimum(np.searchsorted(self.shards, shards), len(self.shards) - 1)
        rows = np.nonzero(self.shards[place] == shards)[0]
        nodes, exists = self.child(0, np.zeros(len(rows), np.int64), place[rows])
        branches = [(1, rows[exists], nodes[exists], 1, 1)]
        while branches:
            level, rows, nodes, surplus, deficit = branches.pop()
            if level == len(self.edges):
                sizes = self.begins[nodes + 1] - self.begins[nodes]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield np.repeat(rows, sizes), self.order[np.repeat(self.begins[nodes], sizes) + within]
                continue
            for more in (0, *[1] * surplus, *[-1] * deficit):
                below, exists = self.child(level, nodes, counts[rows, level - 1] + more)
                if exists.any():
                    branches.append((level + 1, rows[exists], below[exists], surplus - (more > 0), deficit - (more < 0)))


def halves(word):
    """The parts of a word by which its near words are sought, as (shorter length, side, part).

    Of two words one edit apart, the first or the last half of the shorter one's length is equal.  A
    word is the shorter one or of equal length, or one letter longer."""
    size = F.length(word)
    return F.array(*[F.struct((size - longer).alias("shorter"), F.lit(last).alias("last"), part.alias("part"))
                     for longer in (0, 1) for half in [F.floor((size - longer) / 2).cast("int")]
                     for last, part in ((False, F.substring(word, F.lit(1), half)), (True, F.substring(word, size - half + 1, half)))])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, less_often, near) of words that have near ones: their number, and the most frequent
    of them (ties: the first in code-point order) with its count negated.

    Words meet in a shard when they share a half.  A shard of more than ``SHARD_WORDS`` is divided
    by its first letter groups, the top levels of its trie: a word is kept where its own counts lead
    and asks wherever the budget leads."""
    placed = words.select("word", "n", F.explode(halves(F.col("word"))).alias("half"))
    placed = placed.select("word", "n", "half.*", F.xxhash64("half").alias("shard"))
    sizes = placed.groupBy("shard").agg(F.count("*").alias("size")).filter("size > 1")
    levels = F.least(F.ceil(F.log2(F.col("size") / SHARD_WORDS)), F.lit(MOST_LEVELS))
    shared = placed.join(sizes.withColumn("levels", F.greatest(levels, F.lit(0)).cast("int")), "shard")

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, depth = (batch.column(i).to_numpy() for i in (4, 5))
            rows, cells, kept = [np.arange(len(shard))], [shard], [np.ones(len(shard), bool)]
            if depth.any():
                rows, cells, kept = [np.nonzero(depth == 0)[0]], [shard[depth == 0]], [np.ones((depth == 0).sum(), bool)]
                counts = letter_counts(batch.column(0).to_pylist())
                for levels in np.unique(depth[depth > 0]):
                    own = np.nonzero(depth == levels)[0]
                    top = np.minimum(counts[own, :levels], 250) + 1
                    for step in _steps(int(levels)):
                        code = (top + step) @ (1 << 8 * np.arange(levels))
                        rows.append(own)
                        cells.append(shard[own] ^ mixed(code.astype(np.uint64)).view(np.int64))
                        kept.append(np.full(len(own), not step.any()))
            rows, cells, kept = map(np.concatenate, (rows, cells, kept))
            moved = pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(rows)) for i in range(4)], ["word", "n", "shorter", "last"])
            yield moved.append_column("cell", pa.array(cells, pa.int64())).append_column("kept", pa.array(kept))

    cells = shared.select("word", "n", "shorter", "last", "shard", "levels").mapInArrow(
        routed, "word string, n long, shorter int, last boolean, cell long, kept boolean")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_searched, "word string, n_near long, less_often long, near string")
    best = F.min(F.struct("less_often", "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def _steps(levels: int) -> list[np.ndarray]:
    """All ways to spend a surplus and a deficit of one each over so many counts."""
    one = np.eye(levels, dtype=np.int64)
    none = np.zeros((1, levels), np.int64)
    ways = {tuple(a - b) for a in (*none, *one) for b in (*none, *one)}
    return [np.array(w) for w in sorted(ways)]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches sorted cells, many small ones at once."""
    held, size, enough = [], 0, SEARCHED_WORDS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            table = pa.Table.from_batches(held)
            cells = table.column("cell").to_numpy()
            whole = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
            if whole:
                yield _search_block(table[:whole])
            held, size = table[whole:].to_batches(), size - whole
            enough = max(SEARCHED_WORDS, 2 * size)
    if size:
        yield _search_block(pa.Table.from_batches(held))


def _search_block(table: pa.Table) -> pa.RecordBatch:
    words, n, shorter, last, cells, kept = (table.column(i).to_numpy() for i in range(6))
    letters, counts, indexed = Letters(words.tolist()), letter_counts(words.tolist()), np.nonzero(kept)[0]
    half = shorter // 2
    found: dict[str, list] = {}
    for asking, place in Trie(cells[indexed], counts[indexed]).search(cells, counts) if len(indexed) else ():
        for part in np.split(np.arange(len(asking)), range(COMPARED_PAIRS, len(asking), COMPARED_PAIRS)):
            a, b = asking[part], indexed[place[part]]
            this_shard = np.minimum(letters.sizes[a], letters.sizes[b]) == shorter[a]
            a, b = a[this_shard], b[this_shard]
            near = letters.one_edit_apart(a, b)
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                word, other = words[i], words[j]
                if last[i] and word[:half[i]] == other[:half[i]]:
                    continue  # the shard of their first half has this pair
                own, best = found.setdefault(word, [0, None]), (-int(n[j]), other)
                own[0] += 1
                own[1] = best if own[1] is None else min(own[1], best)
    return pa.RecordBatch.from_pylist([{"word": w, "n_near": k, "less_often": best[0], "near": best[1]} for w, (k, best) in found.items()], _FOUND)


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: float = 2) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of the texts with at least
    ``min_letters`` letters and ``min_count`` occurrences (n).

    Near words differ by exactly one inserted, deleted or replaced letter; n_near is their number.
    A word's form is its most frequent near word (ties: the first in code-point order), if that
    occurs at least ``times`` as often, else null.  The root is where the forms lead to in the end:
    the word itself if it has none.  Words of one root are spellings of one word.

    Null and empty texts have no words, repeated rows count as often as they stand, other columns
    than text are ignored, and an empty table gives no rows."""
    words = stored(word_counts(docs, min_letters, min_count), "words")
    near = words.join(near_words(words), "word", "left")
    usual = -F.col("less_often") >= F.col("n") * times
    judged = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
                                F.when(usual, -F.col("less_often")).alias("form_n")), "forms")
    return judged.join(form_roots(judged), "word", "left").withColumn("root", F.coalesce("root", "form", "word"))


def form_roots(words: DataFrame) -> DataFrame:
    """(word, root) of words whose form has a form itself.

    Each pass doubles the way that is known, and a form is at least as frequent again as its word, so
    a few passes reach every root."""
    steps = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                               F.col("further").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return steps
