"""Find secrets in documents, scanning each distinct content once per rule version.

Documents are content-addressed: a blob is one distinct text, whichever documents hold it. A ledger records which
blobs were scanned under which version of which rule, and what was found. A run scans only the pairs that the
ledger lacks, and joins the findings of all versions in force back to every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_documents, whole_text
from cardwatch.session import new_run_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts when its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Kinds that have a fixed frame of their own.
FRAMED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
RULES = BASE_RULES + FRAMED_RULES

SPANS = "array<struct<start:int,end:int>>"
#: Matches that are added up in one go.
CHUNK = 256
LEDGER = f"blob_id binary, scans array<struct<kind:string,version:int,spans:{SPANS}>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, rule: Rule) -> Column:
    """Where the rule's matches lie, in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so running lengths give the places. Matches are
    added up in chunks, as a list that grows by one match is copied each time.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.arrays_zip(F.slice(pieces, 1, F.size(pieces) - 1).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("counted"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["counted"] >= rule.least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def chunked(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.slice(matches, first, CHUNK))

    def located(chunks: Column) -> Column:
        lengths = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda sum_, m: sum_ + m["gap"] + m["size"]))
        return bound(lengths, lambda lengths: F.flatten(F.transform(chunks, lambda chunk, number: F.aggregate(
            chunk, F.struct(F.aggregate(F.slice(lengths, F.lit(1), number), F.lit(0), lambda sum_, length: sum_ + length).alias("at"),
                            F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"]))))

    return F.when(text.rlike(rule.pattern), bound(bound(found, chunked), located)).otherwise(F.array().cast(SPANS))


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the missing scans of ``docs`` to the ledger folder; return the addresses, doc_id and blob_id.

    The ledger is a Parquet folder with a row per blob and run that scanned it, also where nothing was found.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "blobs")
    texts = docs.select("doc_id", whole_text("text").alias("text")).withColumn("blob_id", F.unhex(F.sha2("text", 256)))
    texts.select("doc_id", "blob_id").write.parquet(f"{run}/addresses")
    addresses = spark.read.parquet(f"{run}/addresses")

    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    done = (spark.read.schema(LEDGER).parquet(ledger).select("blob_id", F.explode("scans").alias("scan"))
            .groupBy("blob_id").agg(F.collect_set(F.struct("scan.kind", "scan.version")).alias("done")))
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    unseen = (addresses.groupBy("blob_id").agg(F.min("doc_id").alias("holder")).join(done, "blob_id", "left")
              .withColumn("todo", F.when(F.col("done").isNull(), wanted).otherwise(F.array_except(wanted, "done")))
              .where(F.size("todo") > 0).select(F.col("blob_id").alias("address"), "holder", "todo"))

    def scan(rule: Rule) -> Column:
        key = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        return F.when(F.array_contains("todo", key), F.struct(key["kind"].alias("kind"), key["version"].alias("version"),
                                                              spans(F.col("text"), rule).alias("spans")))

    # A document may have several texts, and the only holder of a text may have no id.
    held = (F.col("address") == F.col("blob_id")) & F.col("holder").eqNullSafe(F.col("doc_id"))
    (unseen.hint("merge").join(texts, held).select("blob_id", F.array_compact(F.array(*map(scan, rules))).alias("scans"))
     .dropDuplicates(["blob_id"]).write.mode("append").parquet(ledger))
    return addresses


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and findings, an array of (start, rule, kind, end) in that order.

    ``rule`` is the rule's place in ``rules``. A null text counts as empty and has no findings. Without a ledger
    folder the run keeps one of its own. Rows that repeat a doc_id each get a row.
    """
    spark = docs.sparkSession
    ledger = ledger or new_run_dir(spark, "ledger")
    addresses = scan_unseen(docs, ledger, rules)
    order = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (f"{r.kind} {r.version}", n)))
    place = order[F.concat_ws(" ", "scan.kind", "scan.version")]
    found = f"{new_run_dir(spark, 'findings')}/found"
    (spark.read.schema(LEDGER).parquet(ledger).select("blob_id", F.explode("scans").alias("scan"))
     .where(place.isNotNull() & (F.size("scan.spans") > 0))
     .select("blob_id", F.explode("scan.spans").alias("span"), place.alias("rule"), F.col("scan.kind").alias("kind"))
     .groupBy("blob_id").agg(F.array_sort(F.collect_set(F.struct("span.start", "rule", "kind", "span.end"))).alias("findings"))
     .write.parquet(found))
    return (addresses.join(spark.read.parquet(found), "blob_id", "left")
            .select("doc_id", F.coalesce("findings", F.array()).alias("findings")))


def listed(findings: Column) -> Column:
    """Findings as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts of the base kinds, a digest of their spans, and all spans."""
    base = F.filter("findings", lambda x: x["rule"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
