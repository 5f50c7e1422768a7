"""Exact duplicates by merging sorted runs of text digests in a tree.

Every scan task leaves a run of digests.  In each round, ``fan_in`` runs meet:
the parts that hold the same range of digests come to one task, are merged in
digest order, and of every verified digest only the entry to keep goes on,
with the number of rows it stands for.  The last round leaves one run.  A text
that fills a third of the corpus thus never sends more to one task than
``fan_in`` runs hold of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stormline.llm.common import PLACE, located, read_documents, text_or_empty, without, write_once

#: Two texts count as equal when all three agree: SHA-256, length in bytes, and an unrelated 64-bit hash.
DIGEST = ["text_sha256", "n_bytes", "second_hash"]
#: Leading digits of a digest that name its range: 65,536 ranges.
RANGE_DIGITS = 4


def digest_runs(rows: DataFrame, runs: int) -> DataFrame:
    """Place, ``doc_id``, digest and run (scan task) of every located row; a null text is empty."""
    text = text_or_empty("doc.text")
    return rows.select(
        *PLACE,
        "doc.doc_id",
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
    )


def merge_runs(digests: DataFrame, runs: int, fan_in: int, keep: str = "largest") -> DataFrame:
    """One row per distinct text: its digest, the row to keep (``keep_id``, ``keep_file``, ``keep_at``) and ``group_size``."""
    kept = [F.col(name).alias(f"keep_{name}") for name in PLACE]
    level = digests.select("run", *DIGEST, F.col("doc_id").alias("keep_id"), *kept, F.lit(1).cast("long").alias("group_size"))
    level = level.withColumn("range", F.substring("text_sha256", 1, RANGE_DIGITS))
    first = F.col("keep_id").desc_nulls_last() if keep == "largest" else F.col("keep_id").asc_nulls_last()
    same = W.partitionBy("run", "range", *DIGEST).orderBy(first, "keep_file", "keep_at")
    while runs > 1:
        runs = -(-runs // fan_in)
        # The window sorts what it gets by digest; its partitioning by run and range is already in place.
        met = level.withColumn("run", F.floor(F.col("run") / fan_in)).repartition("run", "range")
        merged = met.withColumn("rank", F.row_number().over(same)).withColumn(
            "group_size", F.sum("group_size").over(same.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
        )
        level = merged.where("rank = 1").drop("rank")
    return level.drop("run", "range")


def _decisions(rows: DataFrame, keep: str, runs: int, fan_in: int) -> DataFrame:
    digests = write_once(digest_runs(rows, runs), "text-digests")
    # Only texts that occur more than once need the way back to their rows.
    groups = merge_runs(digests, runs, fan_in, keep).where("group_size > 1")
    stays = (F.col("file") == F.col("keep_file")) & (F.col("at") == F.col("keep_at"))
    return digests.join(groups, DIGEST, "left").select(
        *PLACE,
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(stays, F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 256, fan_in: int = 16) -> DataFrame:
    """Which row of every group of equal texts stays.

    Reads ``doc_id`` and ``text`` and returns one row per input row with
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Other columns of the input are ignored.  Null and empty texts are equal.
    One row of every group is kept, also where rows repeat both identifier and
    text; a null identifier never wins against another.  An empty table gives
    an empty result.
    """
    return _decisions(located(docs), keep, runs, fan_in).drop(*PLACE)


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 256, fan_in: int = 16) -> DataFrame:
    """The documents with one row of every text, columns unchanged."""
    rows = located(docs)
    return without(rows, _decisions(rows, keep, runs, fan_in).where("not kept"))


def documents_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text: the one with the largest identifier."""
    return exact_duplicates(read_documents(spark, tables_dir), keep="largest")
