"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return documents with the same columns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.language import UNKNOWN, fit, language_of
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.packing import pack_documents
from fundlens.llm.pseudonyms import pseudonymize_documents, session_key
from fundlens.llm.quality import judge
from fundlens.llm.tables import keep, read
from fundlens.llm.tokens import default_folder

#: A text that fits none of the learnt languages at least this well is rejected.
LEAST_SCORE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages.

    If no document is labelled, all those with letters stay.
    """
    model = fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language_of(F.col("text"), model)
    return docs.where((named.lang_pred != UNKNOWN) & (named.score >= LEAST_SCORE))


def check_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    return docs.where(judge(F.col("text")).kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = keep(near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonymize_documents(docs, session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of up to 2,048 tokens, one row for each piece of a document."""
    return pack_documents(docs, os.path.join(default_folder(), "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", check_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, writing the result of each."""
    return reduce(lambda docs, stage: keep(stage[1](spark, docs, tables_dir), "stage"),
                  STAGES, read(spark, tables_dir, "documents"))
