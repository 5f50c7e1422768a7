"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result to the shared checkpoint folder as Parquet and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormline.llm.common import read_documents, write_once
from stormline.llm.exact_dedup import drop_exact_duplicates
from stormline.llm.mixing import mix_documents
from stormline.llm.near_dedup import drop_near_duplicates
from stormline.llm.packing import pack_documents
from stormline.llm.quality import drop_low_quality


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source by its weight and put the documents in training order."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences that follow the training order, token ids included."""
    return pack_documents(docs, with_ids=True, in_order=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
