"""The corpus pipeline: from raw documents to packed training windows.

Every stage takes (spark, docs, data_dir), works on all that the stage before
it kept, and returns the documents it keeps with their own columns; the last
one returns the packed pieces with their token ids.  ``run`` writes each
stage's result to shared storage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xylem.llm.corpus import read_documents, stored
from xylem.llm.exact_dedup import drop_copies
from xylem.llm.language import keep_known_languages
from xylem.llm.mixing import mix_documents
from xylem.llm.near_dedup import drop_near_copies
from xylem.llm.packing import pack_documents


def language_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the known languages."""
    return keep_known_languages(docs)


def exact_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their target weights."""
    return mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training windows."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", language_stage),
    ("exact-duplicates", exact_stage),
    ("near-duplicates", near_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
