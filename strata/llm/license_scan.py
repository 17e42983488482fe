"""License notices in documents, found by voting on the diagonals of shared word runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WordHashes, mixed
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Notice:
    """A text to look for.  A ``phrase`` only mentions a license; others grant or declare one."""
    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Notice("mit", "MIT License", phrase=True),
    Notice("apache", "Apache License", phrase=True),
    Notice("gpl", "General Public License", phrase=True),
)

#: Opening words of common licenses and the short notices that stand in files and on pages.
NOTICES = (
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("apache", "SPDX-License-Identifier: Apache-2.0"),
    Notice("gpl", "licensed under the GNU General Public License"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
    Notice("cc-by", "Licensed under CC BY 4.0"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

#: Runs of letters and digits; everything beyond ASCII counts as a letter.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: Lower-cases A-Z and turns other ASCII characters than letters and digits into spaces.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Words in a run; notices of fewer words are found by the shorter one.
LONG, SHORT = 4, 2

#: Template positions up to which their table is sent to every task.
BROADCAST_POSITIONS = 1_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS_ONLY).split()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, given the words' hashes."""
    total = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size if len(total) else 0):
        total = mixed(total + words[i:i + len(total)])
    return total


def template_positions(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """(run, template, size, width, at): where each run of words stands in the notices."""
    hashes, rows = WordHashes(), []
    for template, notice in enumerate(notices):
        words = words_of(notice.text.encode())
        width = LONG if len(words) >= LONG else SHORT
        if len(words) < width:
            raise ValueError(f"a notice needs {SHORT} words or more: {notice.text!r}")
        runs = run_hashes(np.array([hashes[w] for w in words], np.uint64), width).view(np.int64)
        rows += [(int(run), template, len(words), width, at) for at, run in enumerate(runs)]
    table = spark.createDataFrame(rows, "run long, template int, size int, width int, at int")
    return F.broadcast(table) if len(rows) <= BROADCAST_POSITIONS else table


def document_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, check, runs): for each document the hashes of its runs in order, a row for each width."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words = [np.fromiter(map(hashes.__getitem__, words_of(t.as_py() or b"")), np.uint64) for t in batch.column(2)]
            for width in (LONG, SHORT):
                runs = [run_hashes(own, width).view(np.int64) for own in words]
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *runs])))], ["doc_id", "check", "runs"])
    return docs.select("doc_id", "check", F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, check long, runs array<long>")


def license_spans(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, least_score: float = 0.8) -> DataFrame:
    """doc_id, n_words and spans (label, phrase, start, end, score) of every document.

    Words are runs of letters and digits without regard to the case of A-Z; start and end count
    them from 0.  Every run of four words (two for notices of up to three) that a document shares
    with a notice votes for the diagonal start - position in the notice.  Diagonals a tenth of the
    notice's length apart or less are merged, so that words put in or left out don't break a match;
    below ten words none may be.  A span is kept when its votes cover ``least_score`` of the
    notice's words, and that share is its score.

    A null text has no words; rows without a doc_id and repeated rows are documents of their own,
    each with its spans; further columns are ignored; an empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("check"), "text")
    row = ["doc_id", "check"]
    hits = (document_runs(docs).select(*row, F.posexplode("runs").alias("position", "run"))
            .join(template_positions(docs.sparkSession, notices), "run"))
    place = [*row, "template", "size", "width"]
    diagonals = hits.groupBy(*place, (F.col("position") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("votes"))
    merged = _neighbours_merged(diagonals, place)
    covered = F.array_distinct(F.flatten(F.transform("votes", lambda at: F.sequence(at, at + F.col("width") - 1))))
    judged = merged.withColumn("score", F.size(covered) / F.col("size")).filter(F.col("score") >= least_score)
    label, phrase = (F.element_at(F.array(*[F.lit(v) for v in values]), F.col("template") + 1)
                     for values in zip(*[(n.label, n.phrase) for n in notices]))
    spans = judged.groupBy(*row).agg(F.array_sort(F.collect_list(F.struct(
        "start", "end", label.alias("label"), phrase.alias("phrase"), "score"))).alias("spans"))
    counted = docs.select(*row, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.alias("d").join(spans.alias("s"), F.expr("d.doc_id <=> s.doc_id AND d.check = s.check"), "left").select(
        "d.doc_id", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def _neighbours_merged(diagonals: DataFrame, place: list[str]) -> DataFrame:
    """One row for each group of neighbouring diagonals, with all their votes and the words they span."""
    in_order = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("size") / 10)
    numbered = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("match", F.sum("apart").over(in_order))
    return numbered.groupBy(*place, "match").agg(
        F.min(F.col("diagonal") + F.array_min("votes")).cast("long").alias("start"),
        F.max(F.col("diagonal") + F.array_max("votes") + F.col("width")).cast("long").alias("end"),
        F.flatten(F.collect_list("votes")).alias("votes"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document mentions (base columns) or declares, and how sure the best match is."""
    found = license_spans(read_table(spark, root, "documents"))
    mentions = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(mentions, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(mentions).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
