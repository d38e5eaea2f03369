"""Exact deduplication of documents through keyed streaming state.

A stream reads one small fingerprint row per document and keeps, for every digest ever seen, the smallest
document id, where that document lies, and how many documents share it. The state has no expiry and lives in
RocksDB on the executors' disks, with its snapshots in the run's shared folder, so its size is bounded by
disk, not memory, and a lost executor reloads it. Documents that hit a known digest are then compared by
their full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import SPACES, read_documents, whole_text
from cardwatch.session import new_run_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column | str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(whole_text(text), SPACES, " ")


def digest_state(spark: SparkSession, fingerprints: str, state: str) -> DataFrame:
    """Feed the fingerprint files not seen before into the state; return one row per digest.

    ``fingerprints`` is a Parquet folder with doc_id, digest and locator; ``state`` is the stream's
    checkpoint. Calling it again with more files in the folder goes on from the stored state. A digest that only
    rows without a doc_id have gets no keep_id and no locator.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores share a disk: none sets space aside for its logs.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arriving = session.readStream.schema("doc_id long, digest binary, locator string").parquet(fingerprints)
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "locator"))
    seen = arriving.groupBy("digest").agg(F.min(named).alias("keeper"), F.count(F.lit(1)).alias("copies"))
    query = (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = session.read.format("statestore").load(state)
    keeper, copies = (F.col("value")[name] for name in stored.schema["value"].dataType.names)
    return stored.select(F.col("key.digest").alias("digest"), keeper["doc_id"].alias("keep_id"),
                         keeper["locator"].alias("locator"), copies.alias("group_size"))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after each run of white space is replaced by one space; a null text
    equals an empty one. The smallest doc_id of a group stays; a null one only if the group has no other. Rows that
    repeat a doc_id are each judged by their own text; those with equal texts are counted as copies and share one
    decision. Stops with an error if two different texts had one digest.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "copies")
    texts = docs.select("doc_id", normalised("text").alias("text"), F.input_file_name().alias("locator")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    texts.select("doc_id", "digest", "locator").write.parquet(f"{run}/fingerprints")
    digest_state(spark, f"{run}/fingerprints", f"{run}/state").write.parquet(f"{run}/digests")

    fingerprints = spark.read.parquet(f"{run}/fingerprints").select("doc_id", "digest")
    shared = spark.read.parquet(f"{run}/digests").where("group_size > 1").drop("locator")
    fingerprints.join(shared, "digest", "left").write.parquet(f"{run}/decided")
    decided = spark.read.parquet(f"{run}/decided")

    # Grouping by the text itself compares every byte, and copies collapse before the shuffle.
    hits = decided.where("group_size > 1").select(F.col("doc_id").alias("holder"), F.col("digest").alias("hit")).distinct()
    held = (F.col("digest") == F.col("hit")) & F.col("doc_id").eqNullSafe(F.col("holder"))
    compared = (texts.join(hits.hint("merge"), held).groupBy("digest", "text").count()
                .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")))
    compared.select(F.assert_true(F.col("texts") == 1, F.lit("different texts share a digest")).alias("same"),
                    "digest").write.parquet(f"{run}/compared")

    keep_id = F.coalesce("keep_id", "doc_id")
    return decided.select("doc_id", keep_id.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                          F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts; all columns stay as they are.

    Of rows that share the doc_id and the text, the one with the smallest values stays.
    """
    def row_key(sha256: Column) -> Column:
        return F.concat(sha256, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))

    found = find_copies(docs)
    gone = found.where(~F.col("kept")).select(row_key(F.col("text_sha256")).alias("_gone"))
    left = docs.withColumn("_key", row_key(F.sha2(normalised("text"), 256))).join(
        gone.hint("merge"), F.col("_key") == F.col("_gone"), "left_anti")
    repeated = found.where("kept AND group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return left.drop("_key")
    # The join leaves rows with one key together, so grouping them moves nothing.
    return left.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row")).select("_row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return find_copies(read_documents(spark, folder))
