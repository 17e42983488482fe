"""From raw documents to packed token rows: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), where the folder holds the tables it needs beside the
documents, and returns a DataFrame that is written as Parquet and read back for the next stage.
All but the last return documents with their own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import drop_contaminated
from strata.llm.language_id import fit_text_model, keep_identified
from strata.llm.mixing import mix_documents
from strata.llm.simhash_dedup import keep_one_per_group
from strata.llm.token_packing import pack_tokens, ranks_file
from strata.session import stored
from strata.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language can be told."""
    return keep_identified(docs, fit_text_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns the mix into rows of token ids."""
    return pack_tokens(docs, ranks_file())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", mix_sources),
    ("token packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
