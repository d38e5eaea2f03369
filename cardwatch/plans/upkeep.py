"""Keep the fraud report up to date from one day's data.

A day's operations are newer than all before them, so most of the report follows from little: yesterday's report, and
for each card its last operation and the latest one that its account was still valid for. A passport that is listed
today turns the latter into a finding. No older operation is read for this.

Some cards have to be looked at again from their first operation on: for the rules on sequences, those with earlier
operations at a terminal that is listed only today, which gives these a city; those with an operation that is not newer
than the last one, after a file arrived late; and those whose account or client became known only today. Operations are
kept in buckets by card, so only the buckets of these cards are read, and all cards of their holders' passports are
judged anew.

Each table has one partition per day. A day reads those of the day before and replaces its own, so it can be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import card_key, dimension_card_key, sort_key
from cardwatch.operators import mart, report, rules
from cardwatch.operators.dimensions import terminal_cities
from cardwatch.plans.warehouse import Warehouse, few_rows
from cardwatch.sinks.tables import overwrite_table, replace_day, run_together

#: Parts that the operations of a day are kept in, by card.
BUCKETS = 32
FINDING = ("passport_num", "event_type", "trans_date", "fio", "phone")
CARD = ("card_num", "passport_num")
REVISED = schemas.struct(("card_key", schemas.S), ("card_num", schemas.S), ("passport_num", schemas.S))


def bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class DayUpkeep:
    """The report's tables of one day, built on those of the day before."""

    def __init__(self, wh: Warehouse, day: dt.date, rule_set: tuple[int, ...]):
        self.wh, self.day, self.types = wh, day, [str(rule) for rule in rule_set]
        #: Only the rules on sequences need the cities of earlier operations.
        self.sequences = bool({3, 4} & set(rule_set))
        self.before = wh.day_before(day)
        self.listed = wh.upto("fact_passport_blacklist", day).groupBy("passport_num").agg(
            F.min("batch_date").alias("listed_on"))
        self.holders = self.known_holders()
        self.operations = day_operations(wh, day)

    def today(self, name: str) -> DataFrame:
        return self.wh.day(name, self.day)

    def yesterday(self, name: str) -> DataFrame:
        """A table as the last day before this one left it; empty on the first day."""
        return self.wh.day(name, self.before)

    def known_holders(self, new: str | None = None) -> DataFrame:
        """Holders of all cards known by the end of the day, or of those that rely on today's rows of one dimension."""
        return mart.card_holders(*[self.today(name) if name == new else self.wh.upto(name, self.day)
                                   for name in ("dim_clients", "dim_accounts", "dim_cards")])

    def renewed_dimensions(self) -> list[str]:
        """Which of the cards, accounts and clients got new rows today."""
        names = [self.today(name).select(F.lit(name).alias("name")) for name in ("dim_clients", "dim_accounts", "dim_cards")]
        return [name for (name,) in reduce(DataFrame.unionByName, names).distinct().collect()]

    def in_order(self) -> bool:
        """Whether all of today's operations are newer than all before them."""
        times = self.operations.agg(F.min("trans_date").alias("first")).crossJoin(
            self.yesterday("card_states").agg(F.max("trans_date").alias("last")))
        return times.where("first <= last").isEmpty()

    def reopened_cards(self) -> DataFrame | None:
        """Cards (card_key) whose earlier operations have to be judged again; None where there can't be any."""
        known = {}
        run_together(lambda: known.update(renewed=self.renewed_dimensions()), lambda: known.update(in_order=self.in_order()))
        cards = [self.known_holders(new=name).select("card_key") for name in known["renewed"]]
        if self.sequences:
            listed = self.today("dim_terminals").select(F.col("terminal_id").alias("terminal")).distinct()
            cards.append(self.yesterday("unplaced_cards").join(listed, "terminal").select("card_key"))
        if not known["in_order"]:
            first = self.operations.groupBy("card_key").agg(F.min("trans_date").alias("first"))
            last = self.yesterday("card_states").select(dimension_card_key("card_num").alias("card_key"), "trans_date")
            cards.append(last.join(first, "card_key").where("first <= trans_date").select("card_key"))
        return reduce(DataFrame.unionByName, cards).distinct() if cards else None

    def find_revised(self) -> None:
        """Find the cards of all passports with a reopened card."""
        self.buckets: list[int] = []
        self.revised = few_rows(self.wh.spark, [], REVISED)
        reopened = self.reopened_cards() if self.before else None
        if reopened is None:
            overwrite_table(self.revised, self.wh.path("stg_revised_cards"))
            return
        passports = self.holders.join(reopened, "card_key", "left_semi").select("passport_num").distinct()
        cards = self.holders.join(passports, "passport_num", "left_semi")
        self.revised = overwrite_table(cards.select("card_key", "card_num", "passport_num").distinct(),
                                       self.wh.path("stg_revised_cards"))
        self.buckets = [row[0] for row in self.revised.select(bucket("card_key")).distinct().collect()]

    def flag(self, operations: DataFrame) -> DataFrame:
        """The mart of some operations, with what is known by the end of the day."""
        marked = rules.mark_blacklisted(self.holders, self.listed)
        cities = terminal_cities(self.wh.upto("dim_terminals", self.day))
        return rules.flag_operations(mart.transaction_mart(marked, operations, cities))

    def flag_operations(self) -> None:
        """Write the mart of today's operations."""
        self.flagged = overwrite_table(self.flag(self.operations), self.wh.path("stg_flagged"))

    def flag_earlier(self) -> None:
        """Add all earlier operations of revised cards to the mart."""
        if self.buckets:
            keys = self.revised.select("card_key").distinct()
            earlier = self.wh.before("card_operations", self.day).where(F.col("bucket").isin(self.buckets))
            again = self.flag(earlier.join(keys, "card_key", "left_semi"))
            again.write.mode("append").parquet(self.wh.path("stg_flagged"))
            self.flagged = self.wh.spark.read.schema(again.schema).parquet(self.wh.path("stg_flagged"))

    def newly_listed(self) -> DataFrame:
        """Findings on earlier operations of the passports that are listed today."""
        listed = self.listed.where(F.col("listed_on") == F.lit(self.day)).select("passport_num")
        return (self.yesterday("card_states").where("last_valid IS NOT NULL").join(listed, "passport_num", "left_semi")
                .withColumn("event_type", F.lit("1")).withColumn("trans_date", F.col("last_valid")).select(*FINDING))

    def operation_sequence(self) -> DataFrame:
        """Today's operations compared with the ones before them, the first ones with their card's last one."""
        operations = rules.collapse_operations(self.flagged)
        last = (self.yesterday("card_states").join(self.revised, [*CARD], "left_anti")
                .join(operations.select(*CARD).distinct(), [*CARD], "left_semi"))
        compared = operations.withColumn("earlier", F.lit(False)).unionByName(
            last.select(*CARD, "trans_date", "amt", "terminal_city", F.lit(True).alias("earlier")), allowMissingColumns=True)
        return rules.card_operation_sequence(compared).where("NOT earlier")

    def report(self) -> DataFrame:
        """Yesterday's report with today's findings; what sequences told of revised passports is told anew."""
        old = self.yesterday("rep_fraud_daily").withColumns({"passport_num": F.col("passport"), "trans_date": F.col("event_dt")})
        sequences = old["event_type"].isin("3", "4")
        revised = self.revised.select("passport_num").distinct()
        findings = [old.where(~sequences).select(*FINDING),
                    old.where(sequences).join(revised, "passport_num", "left_anti").select(*FINDING),
                    report.document_findings(self.flagged).select(*FINDING), self.newly_listed()]
        if self.sequences:
            findings.append(report.sequence_findings(self.operation_sequence()).select(*FINDING))
        return report.summarise(reduce(DataFrame.unionByName, findings).where(F.col("event_type").isin(self.types)))

    def card_states(self) -> DataFrame:
        """Per card its last operation, and the latest time of one before its account ended."""
        valid = F.when(~F.col("account_expired"), F.col("trans_date")).alias("last_valid")
        operation = ("trans_date", "amt", "terminal_city")
        columns = (*CARD, "fio", "phone", *operation)
        kept = self.yesterday("card_states").join(self.revised, [*CARD], "left_anti").select(*columns, "last_valid")
        return kept.unionByName(self.flagged.select(*columns, valid)).groupBy(*CARD).agg(
            F.max("fio").alias("fio"), F.max("phone").alias("phone"),
            F.max_by(F.struct(*operation), sort_key(*operation)).alias("last"), F.max("last_valid").alias("last_valid"),
        ).select(*CARD, "fio", "phone", "last.*", "last_valid")

    def unplaced_cards(self) -> DataFrame:
        """Terminals that no file has listed yet, and the cards that were used there."""
        used = self.operations.select("terminal", "card_key").where("terminal IS NOT NULL")
        listed = self.wh.upto("dim_terminals", self.day).select(F.col("terminal_id").alias("terminal"))
        return self.yesterday("unplaced_cards").unionByName(used).distinct().join(listed, "terminal", "left_anti")


def day_operations(wh: Warehouse, day: dt.date) -> DataFrame:
    """The spending operations of a day with their card's key and bucket."""
    facts = wh.day("fact_transactions", day).where(F.col("card_num").isNotNull())
    return mart.spending(facts).withColumn("card_key", card_key("card_num")).withColumn("bucket", bucket("card_key"))


def store_operations(wh: Warehouse, day: dt.date) -> None:
    """Keep the day's operations by card, for later days that judge some cards again."""
    # Rebalancing splits the bucket of a busy card and lets small ones share a file. In order of buckets, a reader skips the
    # parts of a file that hold none of its own; a folder for each would cost a small day more than its operations.
    dealt = day_operations(wh, day).hint("rebalance", "bucket").sortWithinPartitions("bucket")
    replace_day(dealt, wh.path("card_operations"), day)


def update_report(wh: Warehouse, day: dt.date, rule_set: tuple[int, ...], *uses: Callable[[], None]) -> None:
    """Write the report of a day, what it changed, and what the next day needs to know.

    The day's facts, operations by card, dimensions, blacklist and watermark have to be stored. The same rules apply on
    every day. ``uses`` are run as soon as the day's report is there.
    """
    upkeep = DayUpkeep(wh, day, rule_set)
    steps = [upkeep.flag_operations, upkeep.find_revised]
    if upkeep.sequences:
        steps.append(lambda: replace_day(upkeep.unplaced_cards(), wh.path("unplaced_cards"), day))
    run_together(*steps)
    upkeep.flag_earlier()

    def changes():
        changed = report.report_changes(upkeep.yesterday("rep_fraud_daily"), upkeep.today("rep_fraud_daily"))
        replace_day(changed.where("change != 'same'"), wh.path("rep_fraud_changes"), day)

    def report_and_changes():
        replace_day(upkeep.report(), wh.path("rep_fraud_daily"), day)
        run_together(changes, *uses)

    run_together(report_and_changes,
                 lambda: replace_day(upkeep.card_states(), wh.path("card_states"), day))
