"""The fraud report: one row per passport and finding type.

The report is rebuilt from all loaded history on every run, because a new
blacklist entry flags old operations too. ``event_dt`` is the latest
operation time of the findings, ``fio`` and ``phone`` the greatest values in
binary order (each taken on its own), and ``report_dt`` equals ``event_dt``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.rules import document_event_type, sequence_event_type

#: Mart rows that agree in these collapse into one operation.
OPERATION_KEY = ("card_num", "passport_num", "trans_date", "amt", "terminal_city")
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")


def summarise(findings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Report rows for findings: one per passport and finding type, and per value of ``keys``."""
    agg = (findings.groupBy(*keys, "passport_num", "event_type")
           .agg(F.max("trans_date").alias("event_dt"), F.max("fio").alias("fio"), F.max("phone").alias("phone")))
    return agg.select(*keys, "event_dt", F.col("passport_num").alias("passport"), "fio", "phone", "event_type",
                      F.col("event_dt").alias("report_dt"))


def document_findings(flagged: DataFrame) -> DataFrame:
    """Mart rows flagged by rule 2 or rule 1, with their event type."""
    return flagged.withColumn("event_type", document_event_type()).where(F.col("event_type").isNotNull())


def sequence_findings(sequence: DataFrame) -> DataFrame:
    """Collapsed operations flagged by rule 3 or rule 4, with their event type."""
    return sequence.withColumn("event_type", sequence_event_type()).where(F.col("event_type").isNotNull())


def fraud_report(flagged: DataFrame, sequence: DataFrame | None = None, rules: tuple[int, ...] = (1, 2)) -> DataFrame:
    """The report for the chosen rules; by default the two document rules.

    The two rule families are independent: one operation can give a type 1
    or 2 finding and also a type 3 or 4 finding.
    """
    wanted = {str(r) for r in rules}
    doc = document_findings(flagged).where(F.col("event_type").isin(*wanted))
    report = summarise(doc)
    if wanted & {"3", "4"}:
        if sequence is None:
            raise ValueError("rules 3 and 4 need the card operation sequence")
        seq = sequence_findings(sequence).where(F.col("event_type").isin(*wanted))
        report = report.unionByName(summarise(seq))
    return report


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each row of two reports with its ``change``: added, removed, changed or same. A removed row shows its old values."""
    key, other = ("passport", "event_type"), ("event_dt", "fio", "phone", "report_dt")
    old = before.select(F.struct(*key).alias("old_key"), F.struct(*other).alias("old"))
    new = after.select(F.struct(*key).alias("new_key"), F.struct(*other).alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
    rows = old.join(new, F.col("old_key") == F.col("new_key"), "full").select(
        change.alias("change"), F.coalesce("new_key", "old_key").alias("k"), F.coalesce("new", "old").alias("v"))
    return rows.select("change", "v.event_dt", "k.passport", "v.fio", "v.phone", "k.event_type", "v.report_dt")


def changed_report(findings: DataFrame) -> DataFrame:
    """The report over findings marked ``recovered`` or not, and how the recovered ones ``change`` it."""
    before = F.max(F.when(~F.col("recovered"), F.col("trans_date")))
    after = F.max("trans_date")
    change = F.when(before.isNull(), "new").when(after > before, "later").otherwise("same")
    rows = findings.groupBy("passport_num", "event_type").agg(
        after.alias("event_dt"), F.max("fio").alias("fio"), F.max("phone").alias("phone"), change.alias("change"))
    return rows.select("event_dt", F.col("passport_num").alias("passport"), "fio", "phone", "event_type",
                       F.col("event_dt").alias("report_dt"), "change")


def suspicious_clients(flagged: DataFrame, sequence: DataFrame) -> DataFrame:
    """One row per client with operations that break a rule: which rules, on which cards, when and for how much.

    A mart row breaks rule 3 or 4 if the operation does that it collapses into. A row that breaks two rules counts once.
    """
    found = sequence_findings(sequence).select(*[F.col(c).alias(f"_{c}") for c in OPERATION_KEY],
                                               F.col("event_type").alias("sequence_type"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in OPERATION_KEY])
    broken = (flagged.withColumn("document_type", document_event_type()).join(found, same, "left")
              .where("document_type IS NOT NULL OR sequence_type IS NOT NULL"))
    types = [F.max(F.when(F.col(column) == rule, F.lit(rule)))
             for rule, column in (("1", "document_type"), ("2", "document_type"),
                                  ("3", "sequence_type"), ("4", "sequence_type"))]
    return broken.groupBy("client_id").agg(
        F.max("fio").alias("fio"), F.max("passport_num").alias("passport_num"), F.max("phone").alias("phone"),
        F.array_compact(F.array(*types)).alias("event_types"),
        F.sort_array(F.collect_set("card_num")).alias("cards"), F.count(F.lit(1)).alias("operations"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("flagged_amt"),
        F.min("trans_date").alias("first_event"), F.max("trans_date").alias("last_event"))


def daily_report_archive(flagged: DataFrame, batch_dates: DataFrame) -> DataFrame:
    """The report as it stood after each daily load.

    ``flagged`` carries the ``batch_date`` that loaded each fact and the day
    its passport was first stored in the blacklist (``listed_on``). A
    finding counts from its effective day: the load day of the operation, or
    the day its passport was listed if that came later and only the listing
    flags it. The report of day D aggregates the findings effective by D; the
    running maxima per (passport, type) are expanded over the batch days
    until the next change, so each output row is produced once.
    """
    f = document_findings(flagged)
    effective = (F.when(F.col("event_type") == "2", F.col("batch_date"))
                 .when(F.col("expired"), F.col("batch_date"))
                 .otherwise(F.greatest("batch_date", "listed_on")))
    daily = (f.withColumn("effective", effective)
             .groupBy("passport_num", "event_type", "effective")
             .agg(F.max("trans_date").alias("t"), F.max("fio").alias("f"), F.max("phone").alias("p")))
    w = Window.partitionBy("passport_num", "event_type").orderBy("effective")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = batch_dates.agg(F.max("batch_date")).first()[0]
    if last_day is None:
        return summarise(f.withColumn("batch_date", F.col("batch_date")), ("batch_date",)).limit(0)
    spans = daily.select(
        "passport_num", "event_type",
        F.max("t").over(running).alias("trans_date"), F.max("f").over(running).alias("fio"),
        F.max("p").over(running).alias("phone"),
        "effective", F.lead("effective").over(w).alias("until"))
    days = spans.withColumn("batch_date", F.explode(F.sequence(
        F.col("effective"), F.coalesce(F.date_sub("until", 1), F.lit(last_day)))))
    batch_days = F.broadcast(batch_dates.select("batch_date").distinct())  # one row per delivered day
    return days.join(batch_days, "batch_date").select(
        "batch_date", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio",
        "phone", "event_type", F.col("trans_date").alias("report_dt"))


def new_findings_per_day(archive: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report rows present after a day's load but not after the previous day's."""
    prev = F.broadcast(calendar.select("batch_date", "previous_batch_date"))  # one row per day
    before = archive.select(F.col("batch_date").alias("previous_batch_date"), "passport", "event_type")
    return (archive.join(prev, "batch_date")
            .join(before, ["previous_batch_date", "passport", "event_type"], "left_anti")
            .select("batch_date", "passport", "event_type", "event_dt", "fio", "phone"))
