"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  All but the last
return the columns of ``documents``:

* language: drop texts whose language can't be told;
* exact copies: one row of each distinct text stays;
* near copies: one document of each group of similar texts stays;
* repeated passages: cut what occurs more than once from the texts;
* packing: tokenize the documents and place them in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.llm.exact_dedup import drop_copies
from ridepulse.llm.frames import stored, table
from ridepulse.llm.jaccard_join import drop_similar
from ridepulse.llm.language import drop_undetermined
from ridepulse.llm.packing import pack_documents
from ridepulse.llm.substring_dedup import drop_passages


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_undetermined(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_similar(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", remove_exact_copies),
    ("near-duplicate removal", remove_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents of a table folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
