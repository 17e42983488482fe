"""Quality rules: statistics of each text, and lines that recur across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name, let
from strata.session import stored
from strata.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; an empty array when it has none."""
    bare = F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))
    return F.when(bare != "", F.split(bare, SPACES)).otherwise(F.array().cast("array<string>"))


def words_in_repeats(words: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that a text holds twice or more.

    Most texts repeat no window, which a set of their hashes shows.  Otherwise the hashes are
    sorted with their positions, so equal ones are neighbours; the marked positions, in order
    again, each cover the words up to the next one, ``width`` at most."""
    def windows(ws: Column) -> Column:
        return F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - (width - 1), F.lit(0))),
                           lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, width)]))

    def covered(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        marked = let(F.sort_array(placed), lambda s: F.filter(
            F.transform(s, lambda e, k: F.when((F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), e["i"])),
            lambda i: i.isNotNull()))
        spans = let(F.sort_array(marked), lambda p: F.transform(
            p, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - i, F.lit(width)))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(windows(words), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long")))


def line_facts(docs: DataFrame) -> DataFrame:
    """One narrow row per document: statistics of its words and a hash, size and number for each line.
    The texts are read here only."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != "")
    even = F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", " ")
    even_lines = F.filter(F.transform(F.split(even, " ?\n ?"), lambda line, no: F.struct(line.alias("text"), no.alias("no"))),
                          lambda line: (line["text"] != "") & (line["text"] != " "))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").alias("host"),
        let(words_of(text), lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            words_in_repeats(ws).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.transform(even_lines, lambda line: F.struct(
            F.xxhash64(F.btrim(line["text"])).alias("line"), F.size(F.split(F.btrim(line["text"]), " ")).alias("words"),
            line["no"].alias("no"))).alias("lines"),
    ).select("row", "doc_id", "host", "w.*", "n_symbols", "n_dup_lines", "lines")


def judge_documents(docs: DataFrame, min_documents: int = 10, min_share: float = 0.01,
                    max_removed: float = 0.5) -> DataFrame:
    """Judges every document by its own statistics and by what is left without frequent lines.

    Lines are compared in lower case with single spaces.  A line is frequent on a host (the
    document's source) when at least ``min_documents`` of the host's documents and more than
    ``min_share`` of them hold it.  A document is depleted when its frequent lines hold more
    than ``max_removed`` of its words.  base_failed marks fewer than 50 words, or more than half
    of the words in repeated three-word windows; such a document is never kept.  frequent_lines are
    the numbers (from 0) of the lines to leave out of the text, as :func:`clean_documents` does.

    A null text counts as empty, a null source is a host of its own, repeated rows are separate
    documents, and an empty table gives no rows."""
    facts = stored(line_facts(docs), "line-facts")
    distinct = facts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
    counts = distinct.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents)
    hosts = facts.groupBy("host").agg(F.count("*").alias("documents"))
    frequent = counts.alias("c").join(hosts.alias("h"), F.expr("c.host <=> h.host")).filter(
        F.col("n") > min_share * F.col("documents")).select(F.col("c.host").alias("host"), "line")
    held = facts.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*")
    removed = held.alias("a").join(frequent.alias("f"), F.expr("a.line = f.line AND a.host <=> f.host")) \
        .groupBy("row").agg(F.array_sort(F.collect_list("no")).alias("frequent_lines"), F.sum("words").alias("n_removed_words"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return facts.drop("lines").join(removed, "row", "left").fillna(0, ["n_removed_words"]).withColumn(
        "frequent_lines", F.coalesce("frequent_lines", F.array().cast("array<int>"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("n_removed_words") <= max_removed * F.col("n_words"))).alias("kept"),
        F.size("frequent_lines").cast("long").alias("n_frequent_lines"), "n_removed_words", "frequent_lines")


def clean_documents(docs: DataFrame, min_documents: int = 10, min_share: float = 0.01,
                    max_removed: float = 0.5) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, without their host's frequent lines, with the
    columns of ``docs``."""
    key, gone, row_hash = free_name(docs, "row_hash"), free_name(docs, "gone"), F.xxhash64("doc_id", "text", "source")
    judged = judge_documents(docs.withColumn("doc_id", row_hash), min_documents, min_share, max_removed)
    kept = judged.filter("kept").groupBy(F.col("doc_id").alias(key)).agg(F.first("frequent_lines").alias(gone))
    left = F.filter(F.split("text", "\n"), lambda line, no: ~F.array_contains(gone, no))
    return docs.withColumn(key, row_hash).join(kept, key).withColumn(
        "text", F.when(F.size(gone) > 0, F.array_join(left, "\n")).otherwise(F.col("text"))).select(*docs.columns)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict and its reasons for every document."""
    return judge_documents(read_table(spark, root, "documents"))
