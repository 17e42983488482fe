"""Language identification that fuses text likelihoods with what a page and its host declare."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name
from strata.session import stored
from strata.sources.tables import read_table

#: Table size for hashed byte trigrams.
TRIGRAMS = 1 << 16

#: Share of a trigram's log likelihood that counts: neighbouring trigrams repeat each other.
INDEPENDENCE = 0.2

#: Bytes scored at once.
SCORED_AT_ONCE = 1 << 20

#: Trigrams from which on a text is long enough to be none of the languages, and how far below the
#: least likely labelled text (in its mean log likelihood per trigram) it then lies.
JUDGED_TRIGRAMS, MARGIN = 60, 0.5

_MARKUP = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def trigrams(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case, digits and white space evened out."""
    b = np.frombuffer(b" " + text.lower().translate(_EVEN) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> np.uint32(16)) % TRIGRAMS


_EVEN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


class TextModel:
    """Naive Bayes over byte trigrams: one column of log likelihoods per language, and the least mean of
    them at which a text still counts as one of these languages."""

    def __init__(self, languages: list[str], samples: dict[str, list[bytes]], held_out: list[bytes] = ()) -> None:
        self.languages = languages
        counts = np.stack([sum((np.bincount(trigrams(t), minlength=TRIGRAMS) for t in samples[x]), np.zeros(TRIGRAMS))
                           for x in languages], axis=1) + 0.1
        self.table = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        means = [total.max() / n for total, n in map(self._likelihoods, held_out) if n >= JUDGED_TRIGRAMS]
        self.least = min(means, default=-np.inf) - MARGIN

    def _likelihoods(self, text: bytes) -> tuple[np.ndarray, int]:
        """Log likelihood per language, and the number of trigrams."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), SCORED_AT_ONCE):
            total += self.table[trigrams(text[at:at + SCORED_AT_ONCE])].sum(axis=0, dtype=np.float64)
        return total, len(text)

    def scores(self, text: bytes) -> list[float] | None:
        """Log likelihood per language, the best at 0; all 0 for a text without letters, and None for a
        text in none of the languages."""
        if not text.translate(_EVEN).strip():
            return [0.0] * len(self.languages)
        total, n = self._likelihoods(text)
        if n >= JUDGED_TRIGRAMS and total.max() / n < self.least:
            return None
        return ((total - total.max()) * INDEPENDENCE).tolist()


def fit_text_model(labelled: DataFrame, sample_rows: int = 500, sample_chars: int = 4000) -> TextModel:
    """Fits the model on about ``sample_rows`` different rows of every language found, or all if it has
    fewer, by their first ``sample_chars`` characters.  The hash of a row's id decides.  A fifth of them is held out to
    find how unlikely a text of these languages can be.

    ``labelled`` has doc_id, text and lang; if no row has a language, all texts are of the undetermined one
    (``und``).  Only the sample's own texts reach the driver."""
    usable = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL").withColumn("h", F.xxhash64("doc_id"))
    shares = F.broadcast(usable.groupBy("lang").agg((sample_rows / F.count("*")).alias("share")))  # one row a language
    text = F.left(F.coalesce("text", F.lit("")), F.lit(sample_chars)).cast("binary")
    sample = usable.join(shares, "lang").filter(F.col("h") / 2.0**64 + 0.5 <= F.col("share")).groupBy("lang", "h").agg(F.max(text).alias("text")).orderBy("lang", "h").collect()
    texts: dict[str, list[bytes]] = {}
    for row in sample:
        texts.setdefault(row.lang, []).append(bytes(row.text))
    texts = texts or {"und": []}
    held_out = [t for own in texts.values() for t in own[4::5]]
    return TextModel(sorted(texts), {x: [t for i, t in enumerate(own) if i % 5 != 4] for x, own in texts.items()}, held_out)


def text_scores(rows: DataFrame, model: TextModel) -> DataFrame:
    """The rows with ``text`` (markup left out) replaced by its scores, one per language."""
    at = rows.columns.index("text")
    shared = rows.sparkSession.sparkContext.broadcast(model)  # TRIGRAMS floats a language

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(_MARKUP.sub(b" ", t.as_py() or b"")) for t in batch.column(at)]
            yield batch.set_column(at, "scores", pa.array(scores, pa.list_(pa.float64())))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" if f.name != "text" else "scores array<double>" for f in rows.schema]
    return rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(score, ", ".join(fields))


def _shares(scores: Column) -> Column:
    """Scores as probabilities that add up to 1."""
    exp = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(exp, lambda e: e / F.aggregate(exp, F.lit(0.0), lambda a, b: a + b))


def identify_languages(rows: DataFrame, model: TextModel, trust: float = 0.9, strength: float = 20.0) -> DataFrame:
    """Adds language, probability and text_probability to rows of text, declared, host and suffix
    (text is dropped; further columns stay).

    Evidence adds up as logarithms: the text's likelihood, the declared language (right with
    probability ``trust``; null, or unknown to the model, says nothing), and the host's prior.
    A prior is the mean of the text probabilities on the host, smoothed towards that of its
    address suffix as if by ``strength`` further rows, which is smoothed towards the mean of all.

    A text in none of the model's languages has a null language and probability 0, whatever is declared.
    A null or letterless text leaves the decision to the other evidence; null hosts and suffixes
    are groups of their own; repeated rows are judged each; an empty table gives no rows."""
    n = len(model.languages)
    scored = stored(text_scores(rows, model), "language-scores")
    soft = scored.select("host", "suffix", _shares(F.col("scores")).alias("p"))
    totals = [F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0)).alias(f"p{i}") for i in range(n)]
    hosts = soft.groupBy("suffix", "host").agg(F.count("p").alias("rows"), *totals)
    sums = [F.sum(f"p{i}").alias(f"p{i}") for i in range(n)]
    suffixes = hosts.groupBy("suffix").agg(F.sum("rows").alias("rows"), *sums)
    overall = suffixes.agg(F.sum("rows").alias("rows"), *sums).select(
        F.array(*[(F.col(f"p{i}") + 1) / (F.col("rows") + n) for i in range(n)]).alias("prior"))

    def smoothed(part: DataFrame, wider: DataFrame, on: str | None) -> DataFrame:
        prior = [((F.col(f"p{i}") + strength * F.col("wider")[i]) / (F.col("rows") + strength)) for i in range(n)]
        wider = wider.withColumnRenamed("prior", "wider")
        if on is None:  # the one row of overall shares
            return part.join(F.broadcast(wider), how="cross").select("suffix", F.array(*prior).alias("prior"))
        wider = wider.withColumnRenamed(on, "_on")
        return part.join(wider, F.col(on).eqNullSafe(F.col("_on"))).select("suffix", "host", F.array(*prior).alias("prior"))

    priors = smoothed(hosts, smoothed(suffixes, overall, None), "suffix").select(
        F.col("suffix").alias("_suffix"), F.col("host").alias("_host"), "prior")
    declared = F.lower(F.substring_index(F.substring_index("declared", "-", 1), "_", 1))
    known = declared.isin(model.languages)
    logs = F.array(*[
        F.col("scores")[i] + F.log(F.col("prior")[i]) + F.when(
            known, F.when(declared == x, F.log(F.lit(trust))).otherwise(F.log(F.lit((1 - trust) / max(1, n - 1))))).otherwise(0.0)
        for i, x in enumerate(model.languages)])
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix")))
    judged = joined.withColumn("_p", _shares(logs)).withColumn("probability", F.coalesce(F.array_max("_p"), F.lit(0.0)))
    names = F.array(*[F.lit(x) for x in model.languages])
    best = F.array_position("_p", F.col("probability")).cast("int")

    def chosen(values: Column) -> Column:
        return F.when(F.col("probability") > 0, F.element_at(values, best))
    return judged.select(*[c for c in scored.columns if c != "scores"], chosen(names).alias("language"),
                         "probability", F.coalesce(chosen(_shares(F.col("scores"))), F.lit(0.0)).alias("text_probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Pages as rows of text, declared (the markup's lang attribute), host and suffix."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1)
    return pages.select("page_id", F.col("html").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        F.nullif(host, F.lit("")).alias("host"),
                        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"))


def document_evidence(docs: DataFrame, *more: str) -> DataFrame:
    """Documents as the same rows: the source stands for the host, the lang column is declared."""
    return docs.select("doc_id", *more, "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("suffix"))


def keep_identified(docs: DataFrame, model: TextModel, min_probability: float = 0.5) -> DataFrame:
    """The documents with text in a language of the model, with the columns of ``docs``.

    Rejected are texts without a letter, those in none of its languages, and those whose best language stays below
    ``min_probability``."""
    key = free_name(docs, "row_hash")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text", "lang", "source"))
    judged = identify_languages(document_evidence(rows, key), model)
    rejected = judged.filter(F.col("probability") < min_probability).select(key).distinct()
    return rows.filter(F.col("text").rlike(r"\p{L}")).join(rejected, key, "left_anti").select(*docs.columns)


def identified_texts(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every web page.  The text model is fitted on labelled
    documents; a page adds its markup's declaration and its address."""
    docs = read_table(spark, root, "documents")
    rows = document_evidence(docs).withColumn("page_id", F.lit(None).cast("long")).unionByName(
        page_evidence(read_table(spark, root, "pages")).withColumn("doc_id", F.lit(None).cast("long")))
    judged = identify_languages(rows, fit_text_model(docs))
    return judged.select("doc_id", "page_id", "language", "probability", "text_probability", "declared",
                         (F.col("probability") >= 0.5).alias("accepted"))
