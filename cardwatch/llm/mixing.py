"""Mix documents of many sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i falls on the point frac(i * golden ratio), which is looked up in the
cumulative slot shares of the sources, so every stretch of the mix holds each source in nearly its share. Each
source's documents are shuffled and cut into blocks of equally many words; the source's r-th slot takes its
r-th block, starting over after the last one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import read_documents, word_count
from cardwatch.session import new_run_dir

GOLDEN = 0.6180339887498949
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: A small source gets shorter blocks, so that it has about this many and comes near its target too.
MIN_BLOCKS = 64
DOCS_PER_STRIPE = 4096
SLOTS_PER_STRIPE = 65536
#: Cells of the unit interval by which a slot's point finds its source.
CELLS = 1024


@dataclass
class Mix:
    """``sizes``: doc_id, source, size. ``sources``: a row per source with its target. ``parts``: the mix itself,
    position, doc_id, first_word and words; parts of one position stand side by side."""

    sizes: DataFrame
    sources: DataFrame
    parts: DataFrame


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number, size, target, block length, blocks and slots, from rows (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share all words by weight. No target
    exceeds three times its source's size; what is cut off is shared again by weight. The sources that are cut
    off come first in order of size per weight, so running sums give the words per weight left for the others:
    the first source that can take its part of them settles that level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("source_no", F.row_number().over(by_name))
           .withColumn("weight", (F.col("source_no") - 1) % 3 + 1))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    onwards, everything = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * float(MAX_REPEATS)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    per = (per.withColumn("place", F.row_number().over(order))
           .withColumn("level", left / F.sum("weight").over(onwards)))
    settled = F.when(F.col("level") * F.col("weight") <= most, F.struct("place", "level"))
    per = per.withColumn("target", F.least(most, F.min(settled).over(everything)["level"] * F.col("weight")))
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / MIN_BLOCKS)))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    return (per.withColumn("block_words", block.cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
            .withColumn("slots", (passes * F.col("blocks") + F.round(
                (F.col("target") - passes * F.col("source_size")) / F.col("block_words"))).cast("long"))
            .select("source_no", "source", "source_size", "target", "block_words", "blocks", "slots"))


def earlier_stripes(rows: DataFrame, size: Column) -> DataFrame:
    """Per source_no and stripe, the sum of ``size`` over the source's earlier stripes."""
    earlier = Window.partitionBy("source_no").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("source_no", "stripe").agg(F.sum(size).alias("_sum"))
            .select("source_no", "stripe", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("before")))


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: position, source_no, block.

    A source to which the points give a slot too many loses its last one; slots that they fail to give follow
    at the end. Slots are ranked per source stripe by stripe, so a large source is not ranked by one task.
    """
    total = sources.agg(F.sum("slots")).first()[0] or 0
    upto = F.sum("slots").over(Window.orderBy("source_no"))
    cells = (sources.where("slots > 0")
             .select("source_no", ((upto - F.col("slots")) / total).alias("low"), (upto / total).alias("high"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    point = (F.col("id") * GOLDEN) % 1.0
    slots = (sources.sparkSession.range(total)
             .select("id", point.alias("point"), F.floor(point * CELLS).alias("cell"),
                     F.floor(F.col("id") / SLOTS_PER_STRIPE).alias("stripe"))
             .join(cells, "cell").where("point >= low and point < high").select("id", "source_no", "stripe"))
    nth = F.row_number().over(Window.partitionBy("source_no", "stripe").orderBy("id")) - 1
    ranked = (slots.withColumn("nth", nth).join(earlier_stripes(slots, F.lit(1)), ["source_no", "stripe"])
              .select("id", "source_no", (F.col("nth") + F.col("before")).alias("turn")))
    given = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    missing = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < slots")
               .select("source_no", F.explode(F.sequence("given", F.col("slots") - 1)).alias("turn"))
               .select((F.col("turn") + total).alias("id"), "source_no", "turn"))
    return (ranked.unionByName(missing).join(sources.select("source_no", "slots", "blocks"), "source_no")
            .where("turn < slots")
            .select(F.col("id").alias("position"), "source_no", (F.col("turn") % F.col("blocks")).alias("block")))


def cut_into_blocks(sizes: DataFrame, sources: DataFrame, stripes: int) -> DataFrame:
    """The parts of each source's shuffled documents by block: source_no, block, doc_id, first_word, words."""
    mixed = F.xxhash64("doc_id", F.lit("shuffle"))
    docs = (sizes.where("size > 0")
            .join(sources.select(F.col("source").alias("_source"), "source_no", "block_words"),
                  F.col("source").eqNullSafe(F.col("_source")))
            .select("source_no", "block_words", "doc_id", "size", mixed.alias("mixed"),
                    F.pmod(mixed, F.lit(stripes)).alias("stripe")))
    inside = Window.partitionBy("source_no", "stripe").orderBy("mixed", "doc_id")
    start = F.col("upto") - F.col("size") + F.col("before")
    block = F.col("block")
    return (docs.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(earlier_stripes(docs, F.col("size")), ["source_no", "stripe"])
            .withColumn("start", start).withColumn("end", F.col("start") + F.col("size"))
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("block_words")),
                                                      F.floor((F.col("end") - 1) / F.col("block_words")))))
            .withColumn("from", F.greatest("start", block * F.col("block_words")))
            .select("source_no", "block", "doc_id", (F.col("from") - F.col("start")).alias("first_word"),
                    (F.least("end", (block + 1) * F.col("block_words")) - F.col("from")).alias("words")))


def mix_documents(docs: DataFrame) -> Mix:
    """Mix documents (doc_id, text, source) so that every source comes near its target.

    A document's size is its number of words, 0 for a null or empty text; such documents are in no part. None is
    taken more than three times. The same rows always give the same mix; rows that repeat a doc_id count as
    documents of their own, but share that id in the parts.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mix")
    docs.select("doc_id", "source", word_count("text").alias("size")).write.parquet(f"{run}/sizes")
    sizes = spark.read.parquet(f"{run}/sizes")
    source_targets(sizes).coalesce(1).write.parquet(f"{run}/sources")
    sources = spark.read.parquet(f"{run}/sources")
    blocks = cut_into_blocks(sizes, sources, sizes.count() // DOCS_PER_STRIPE + 1)
    parts = schedule(sources).join(blocks, ["source_no", "block"])
    return Mix(sizes, sources, parts.select("position", "doc_id", "first_word", "words"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each as often as its first word is taken, whole, columns unchanged."""
    often = (mix_documents(docs).parts.where("first_word = 0").groupBy("doc_id").count()
             .select(F.col("doc_id").alias("_taken_doc_id"), F.col("count").alias("_taken_times")))
    return (docs.join(often.hint("merge"), docs["doc_id"] == often["_taken_doc_id"])
            .withColumn("_taken_times", F.explode(F.sequence(F.lit(1), F.col("_taken_times"))))
            .select(*(docs[name] for name in docs.columns)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mix = mix_documents(read_documents(spark, folder))
    taken = mix.parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    targets = mix.sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (mix.sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
