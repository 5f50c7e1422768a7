"""What the corpus operators share: words, stored intermediates, column hygiene.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return.  ``bytes.split()`` cuts at exactly these characters,
so Python code works on UTF-8 bytes and SQL code uses ``WORD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.session import work_dir

WORD = "[^\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


#: What ``located`` adds to tell rows apart.
PLACE = ["file", "at"]


def located(docs: DataFrame) -> DataFrame:
    """The rows as ``doc``, with a key of their own in ``file`` and ``at``, since identifiers can be null or repeat.

    A row read from Parquet files is known by its place there, so that no
    copy is made.  Any other table is stored first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = write_once(docs, "documents")
    place = docs.metadataColumn("_metadata")
    return docs.select(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"), F.struct("*").alias("doc"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Located rows less those whose place is in ``dropped``, with their own columns again.

    The places are stored first.  So Spark knows their size: it sends a short
    list to all tasks and moves the documents only for a long one.
    """
    places = write_once(dropped.select(PLACE), "dropped-documents")
    return rows.join(places, PLACE, "left_anti").select("doc.*")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table in the shared checkpoint folder and read it from there.

    Later branches read the files instead of recomputing them, also after
    executors are lost.  Each call writes a folder of its own.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
