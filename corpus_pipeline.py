"""Turn the raw documents of a corpus into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder of
tables) and returns a DataFrame; all but the last return documents with their
columns unchanged.  ``run`` writes every step's result to shared storage and
reads it again for the next one, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm.exact_dedup import without_copies
from bazaarflow.llm.language_id import with_known_language
from bazaarflow.llm.near_dedup import without_near_copies
from bazaarflow.llm.packing import pack_documents
from bazaarflow.llm.source_mix import mixed_documents
from bazaarflow.llm.tables import Workspace, read_corpus

#: Word shingles of near copies in this pipeline; documents from a similarity of 0.8 on are linked.
SHINGLE_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language that the corpus is labelled with."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that differ in white space alone."""
    return without_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents linked by a high overlap of word shingles."""
    return without_near_copies(spark, docs, shingle_words=SHINGLE_WORDS)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source up to its share of words, repeating documents where it is short."""
    return mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences; one row per piece."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder of tables: where each piece lies in the packed sequences."""
    ws = Workspace(spark, "corpus_pipeline")
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = ws.store(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
