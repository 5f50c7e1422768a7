"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes from the start to the end of training.
The area under the weight is the source's share of the mix, limited to a
number of passes over its text.  A document's place in training follows from
inverting the source's cumulative demand: where the mix has asked for as many
of the source's words as stand before the document.

Only DataFrame functions are used.  Running totals inside a source are taken
over hash slots first and inside each slot second, so a source that holds most
of the corpus is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stormline.llm.common import PLACE, WORD, located, read_documents, text_or_empty, write_once

#: Weight at the start and at the end of training, dealt to the sources in order and repeated: 3, 1 and 2 on average.
CURRICULUM = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))


def _cyclic(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, curriculum: Sequence[tuple[float, float]], share: float, passes: float) -> DataFrame:
    """Per source its size, its target in words and how its weight leans over time.

    ``share`` of all words is dealt by weight.  A source gives at most
    ``passes`` times its size; what it cannot give goes to the others by
    weight.  That fixed point is one common level: taking sources by the level
    at which they run dry, each is limited exactly if the level left for it
    and the later ones is higher still.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    start, end = zip(*curriculum, strict=True)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", _cyclic([(a + b) / 2 for a, b in curriculum], F.col("rank")))
        .withColumn("lean", _cyclic([(b - a) / (a + b) for a, b in zip(start, end, strict=True)], F.col("rank")))
        .withColumn("most", passes * F.col("source_size"))
        .withColumn("dry_at", F.col("most") / F.col("weight"))
    )
    before = W.orderBy("dry_at", "rank").rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy("dry_at", "rank").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    onwards = W.orderBy("dry_at", "rank").rowsBetween(0, W.unboundedFollowing)
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("level", level)
        .withColumn("limited", F.col("level") >= F.col("dry_at"))
        .withColumn("common", F.max(F.when(~F.col("limited"), F.col("level"))).over(everything))
        .select("source", "source_size", "lean", F.when(F.col("limited"), F.col("most")).otherwise(F.col("common") * F.col("weight")).alias("target"))
    )


def _place(words_before: Column, target: Column, lean: Column) -> Column:
    """When, from 0 to 1, a source's demand reaches a number of words.

    The weight is linear in time, so cumulative demand is quadratic and has a
    closed inverse.  A source without words is never asked for any.
    """
    reached = F.coalesce(F.least(F.try_divide(words_before, target), F.lit(1.0)), F.lit(0.0))
    return 2 * reached / ((1 - lean) + F.sqrt((1 - lean) * (1 - lean) + 4 * lean * reached))


def mixing_plan(docs: DataFrame, targets: DataFrame, slots: int = 1024, seed: int = 11) -> DataFrame:
    """Add to every row (``doc_id``, ``source``, ``size``, ...) what the mix takes of it.

    The source's documents stand in a fixed random order that is read from
    the start again after each pass.  Adds ``source_size``, ``target``,
    ``taken`` (words over all passes) and ``uses``, one entry per pass that
    reaches the document with its ``words`` and ``position``.
    """
    shuffled = docs.withColumn("_order", F.xxhash64("doc_id", F.lit(seed))).withColumn("_slot", F.pmod("_order", F.lit(slots)))
    offsets = (
        shuffled.groupBy("source", "_slot")
        .agg(F.sum("size").alias("words"))
        .withColumn("_offset", F.sum("words").over(W.partitionBy("source").orderBy("_slot")) - F.col("words"))
        .select(F.col("source").alias("_s"), F.col("_slot").alias("_o"), "_offset")
    )
    targets = targets.withColumnRenamed("source", "_t")
    offsets = offsets.join(targets, F.col("_s").eqNullSafe(F.col("_t"))).drop("_t")
    inside = W.partitionBy("source", "_slot").orderBy("_order", "doc_id", "size")
    placed = shuffled.withColumn("_running", F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")).join(
        offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slot") == F.col("_o"))
    )
    before = F.col("_offset") + F.col("_running")
    whole = F.round("target").cast("long")
    turns = F.sequence(F.lit(0).cast("long"), F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(F.lit(0)))

    def use(turn: Column) -> Column:
        reached = before + turn * F.col("source_size")
        words = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), whole - reached))
        return F.struct(words.alias("words"), _place(reached, F.col("target"), F.col("lean")).alias("position"))

    uses = F.filter(F.transform(turns, use), lambda u: u["words"] > 0)
    return (
        placed.withColumn("uses", uses)
        .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]))
        .drop("_order", "_slot", "_running", "_offset", "_s", "_o", "lean")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"))


def mixing_report(
    docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM, share: float = 1.5, passes: float = 2.0
) -> DataFrame:
    """What the mix takes of every document, in training order.

    Reads ``doc_id``, ``text`` and ``source`` (other columns are ignored) and
    returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` and ``position`` of the first use, null when the mix
    takes nothing.  Sources are ordered by code point, null last; a null or
    empty text has size 0.  An empty table gives an empty result.  Runs agree,
    except that rows which repeat an identifier may trade places.
    """
    sizes = write_once(_sized(docs).select("doc_id", "source", "size"), "document-sizes")
    plan = mixing_plan(sizes, source_targets(sizes, curriculum, share, passes))
    position = F.get("uses", F.lit(0))["position"].alias("position")
    return plan.select("doc_id", "size", "source_size", "target", "taken", position).orderBy("position", "doc_id")


def _first_words(text: str, words: Column) -> Column:
    """The start of a text up to its given number of words, spacing included."""
    pieces = F.split(text, "(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])")
    lead = F.col(text).rlike("^[\\x20\\x09-\\x0D]").cast("int")
    return F.array_join(F.slice(pieces, F.lit(1), (words + lead).cast("int")), "")


def mix_documents(
    docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM, share: float = 1.5, passes: float = 2.0
) -> DataFrame:
    """The mixed corpus in training order, columns unchanged.

    A document appears once per pass that uses it.  Where a source's target
    ends inside a document, that last use holds only the words the mix takes.
    """
    rows = located(docs)
    sizes = write_once(_sized(rows.select(*PLACE, "doc.doc_id", "doc.source", "doc.text")).drop("text"), "document-sizes")
    plan = mixing_plan(sizes, source_targets(sizes, curriculum, share, passes))
    # Texts join the finished plan, so they move once for the join, if at all, and once into training order.
    uses = write_once(plan.select(*PLACE, "size", F.explode("uses").alias("use")), "document-uses")
    cut = rows.join(uses, PLACE).orderBy("use.position", "doc.doc_id", *PLACE)
    words, whole = F.col("use.words"), F.col("doc.text")
    text = F.when(words < F.col("size"), _first_words("doc.text", words)).otherwise(whole)
    return cut.select(*(text.alias(name) if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns))


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: 150% of their words, no source more than twice."""
    return mixing_report(read_documents(spark, tables_dir))
